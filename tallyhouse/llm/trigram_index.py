"""A trigram inverted index, with Boolean queries derived from regular expressions.

A query specifies the trigrams that every match must contain (following Cox, 2012). It can return
false positives but never false negatives. The index is case-insensitive, and queries use only ASCII
trigrams.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import null_safe_key

# A subpattern is expanded into its exact matches only while there are at most this many.
MAX_EXACT_STRINGS = 32
# Syntax that Java parses differently from Python: nested and intersected character classes,
# vertical whitespace, and the comments and Unicode case flags.
JAVA_ONLY_SYNTAX = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*\[|&&|\\v|\(\?[a-zA-Z]*[xuU]")


@dataclass(frozen=True)
class Query:
    """A Boolean query over trigrams and subqueries: AND if ``every`` is true, otherwise OR."""

    every: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, str) else part.trigrams())
        }

    def holds(self, has_trigram: Callable[[str], Column | bool]) -> Column | bool:
        """Evaluate the query, using ``has_trigram`` to test for each trigram."""
        operands = [
            has_trigram(part) if isinstance(part, str) else part.holds(has_trigram)
            for part in self.parts
        ]
        return reduce(and_ if self.every else or_, operands) if operands else True


MATCH_ALL = Query(True, ())
# A subpattern's exact matches (if few enough to enumerate) and the query its matches must satisfy.
RegexInfo = tuple[set[str] | None, Query]


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Sequence[Query]) -> Query:
    return (
        MATCH_ALL if MATCH_ALL in parts else Query(False, tuple(dict.fromkeys(parts)))
    )


def _query_from_strings(strings: set[str]) -> Query:
    return _any_of(
        [
            _all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in sorted(strings)
        ]
    )


def _expand_char_class(members: list) -> set[str] | None:
    """Expand a class of ASCII literals and ranges to lowercase characters, or else return None."""
    chars = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        low, high = value if opcode is syntax.RANGE else (value, value)
        if high > 127:
            return None
        chars |= {chr(code).lower() for code in range(low, high + 1)}
    return chars


def _analyse_item(opcode: object, value: object) -> RegexInfo:
    if opcode is syntax.LITERAL or opcode is syntax.IN:
        return (
            _expand_char_class(value if opcode is syntax.IN else [(opcode, value)]),
            MATCH_ALL,
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode is syntax.BRANCH:
        exact, queries = zip(*map(_analyse_sequence, value[1]))
        return (None if None in exact else set().union(*exact)), _any_of(queries)
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            exact, _ = _analyse_sequence(body)
            return exact and exact | {""}, MATCH_ALL
        exact, query = _analyse_sequence(list(body) * min(min_repeats, 3))
        return (exact if min_repeats == max_repeats <= 3 else None), query
    return None, MATCH_ALL


def _analyse_sequence(items: Iterable) -> RegexInfo:
    required, expanded, is_exact = [], {""}, True
    for item in items:
        exact, query = _analyse_item(*item)
        if exact and len(expanded) * len(exact) <= MAX_EXACT_STRINGS:
            expanded = {prefix + suffix for prefix in expanded for suffix in exact}
        else:
            required += [_query_from_strings(expanded), query]
            expanded, is_exact = exact or {""}, False
    return (expanded if is_exact else None), _all_of(
        [*required, _query_from_strings(expanded)]
    )


def trigram_query(pattern: str) -> Query:
    """Build the trigram query for a Java regex, or ``MATCH_ALL`` if none can be derived."""
    if JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyse_sequence(syntax.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def trigram_postings(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the distinct (``trigram``, ``key``) postings for the bytes of each lowercased text.

    If persisted and sorted by trigram, the index can be reused for any pattern. If left lazy,
    trigram filters are pushed down to the scan, so only the required postings are shuffled.
    """
    content = F.lower(text).cast("binary").alias("content")
    texts = docs.filter(F.octet_length(text) >= 3).select(
        F.col(key).alias("key"), content
    )
    starts = F.explode_outer(F.sequence(F.lit(1), F.length("content") - 2)).alias(
        "start"
    )
    trigram = F.substring("content", "start", 3).cast("string").alias("trigram")
    return texts.select("*", starts).select(trigram, "key").distinct()


def matching_keys(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each null-safe ``key`` that matches any query, with a flag per query in ``passes``.

    All posting list intersections and unions are evaluated in a single aggregation by key.
    """
    query_trigrams = sorted(set().union(*[query.trigrams() for query in queries]))
    trigrams_by_key = (
        postings.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("key")
        .agg(F.collect_set("trigram").alias("trigrams"))
    )
    predicates = [
        query.holds(lambda trigram: F.array_contains("trigrams", trigram))
        for query in queries
    ]
    evaluated = trigrams_by_key.select(
        null_safe_key("key").alias("key"), F.array(*predicates).alias("passes")
    )
    return evaluated.filter(F.array_contains("passes", True))
