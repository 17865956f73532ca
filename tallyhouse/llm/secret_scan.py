"""Secret detection and masking, using a trigram index to prefilter regex candidates.

Each rule runs only on texts that contain its required trigrams, or on all texts if it has none.
In both cases the spans match those of a full scan. All logic uses column expressions.

Null text has no secrets. Rows are verified individually, so duplicate or null keys can only add
candidates, and duplicate rows are preserved. Empty input returns no rows. Texts are never split,
and memory use is linear in text length.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    bind,
    packed_field_path,
    null_safe_key,
    null_to_empty,
    pack_rows,
    prefix_scan,
)
from tallyhouse.llm.trigram_index import (
    MATCH_ALL,
    matching_keys,
    trigram_postings,
    trigram_query,
)
from tallyhouse.operators.skew import Lookup

SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds the leftmost non-overlapping matches of a Java regex ``pattern``.

    The pattern must not match the empty string. A match whose ``group`` is shorter than
    ``min_length`` is discarded, but still consumes its input.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Regex fragments for an ASCII-armoured private key, in plain text or in quoted, escaped strings.
KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
KEY_SEPARATOR = r"""(?:[\s"',]|\\++[rnt])*+"""
KEY_HEADER = r"(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+"
KEY_BASE64_CHAR = r"(?:[A-Za-z0-9+/=]|\\++[/u])"
KEY_LINE = (
    rf"""{KEY_BASE64_CHAR}{{16,}}+|{KEY_BASE64_CHAR}++(?=[\x20\t]*+(?:[\r\n"'\\]|$))"""
)
# Match through the END line or, if it is missing, all headers and Base64 lines.
KEY_BODY = rf"(?:[^-]|-(?!----))*+-----END {KEY_LABEL}|(?:{KEY_SEPARATOR}(?:{KEY_HEADER}|{KEY_LINE}))*+"
# Published formats for private keys and common access tokens.
FORMAT_RULES = (
    SecretRule("private_key", rf"-----BEGIN {KEY_LABEL}(?:{KEY_BODY})"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def _match_spans(
    text: Column, rule: SecretRule, number: int, is_candidate: Column
) -> Column:
    """Return one rule's match spans. End offsets are cumulative sums of gap and match lengths."""
    pattern = F.lit(rule.pattern)
    values = F.regexp_extract_all(text, pattern, rule.group)

    def to_span(hit: Column) -> Column:
        start = hit["end"] - F.length(hit["match"])
        return F.struct(start, F.lit(number), hit["end"], F.lit(rule.kind))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        hits = F.arrays_zip(matches, values, prefix_scan(offset_deltas, add))
        named_hits = hits.cast("array<struct<match: string, value: string, end: int>>")
        valid_hits = F.filter(
            named_hits, lambda hit: F.length(hit["value"]) >= rule.min_length
        )
        return F.transform(valid_hits, to_span)

    spans = bind(F.regexp_extract_all(text, pattern, 0), locate_matches).cast(
        SPANS_SCHEMA
    )
    return F.when(is_candidate & text.rlike(rule.pattern), spans).otherwise(
        F.array().cast(SPANS_SCHEMA)
    )


def _scan_documents(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    postings: DataFrame | None,
    key: str,
    text: str,
) -> DataFrame:
    """Return each document as a packed ``row`` with its detected ``spans``."""
    packed_df = pack_rows(docs, key=null_safe_key(key))
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in queries if queries[rule] != MATCH_ALL]
    if indexed_rules:
        postings = trigram_postings(docs, key, text) if postings is None else postings
        candidates_df = matching_keys(
            postings, [queries[rule] for rule in indexed_rules]
        )
        packed_df = Lookup.stored(candidates_df).join_to(
            packed_df, ["key"], "left", [packed_field_path(text)]
        )

    def is_candidate(rule: SecretRule) -> Column:
        if rule not in indexed_rules:
            return F.lit(True)
        return F.coalesce(F.col("passes")[indexed_rules.index(rule)], F.lit(False))

    content = null_to_empty(F.col("row")[text])
    spans = [
        _match_spans(content, rule, rule_index, is_candidate(rule))
        for rule_index, rule in enumerate(rules)
    ]
    return packed_df.select(
        "row",
        F.sort_array(F.concat(F.array().cast(SPANS_SCHEMA), *spans)).alias("spans"),
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key and secret ``spans``, sorted by ``start`` and then ``rule`` index.

    Each span also has a ``kind`` and an exclusive ``end``. Offsets are zero-based and in code
    points. Spans from different rules may overlap. ``postings`` is an optional prebuilt trigram
    index of the same documents.
    """
    scanned_df = _scan_documents(docs, rules, postings, key, text)
    return scanned_df.select(F.col("row")[key].alias(key), "spans")


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace spans in the text with ``mask``, merging overlapping spans into one."""

    def apply_mask(utf32_bytes: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.when(
                start <= end,
                F.decode(F.concat(F.lit(BOM_UTF32_BE), gap_bytes), "UTF-32"),
            )

        gap_starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
        gap_ends = F.array_append(spans["start"], F.length(text))
        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), mask)

    # UTF-32 uses four bytes per code point, so slicing does not scan the preceding text.
    return F.when(
        F.size(spans) > 0, bind(F.encode(text, "UTF-32"), apply_mask)
    ).otherwise(text)


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[SECRET]",
    postings: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace every detected secret with ``mask``, preserving all rows, columns and other text."""
    masked_text = _mask_spans(F.col("row")[text], F.col("spans"), mask)
    return _scan_documents(docs, rules, postings, key, text).select(
        *[
            (masked_text if name == text else F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )
