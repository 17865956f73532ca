"""Weighted mixing of sources with exact word budgets.

Each source's documents are ordered by a seeded hash, with a running total of their word counts. A
budget is filled with full epochs, then with documents up to the cutoff where the running total
reaches the remainder. A task needs only that cutoff to decide whether to include a document, so
only duplicates tied at the cutoff are ever sorted.

Null and empty texts have no words and are never selected. Null is treated as a separate source.
Rows with the same source and id, including null, are selected one by one like any others, even if
their texts also match. Empty input gives an empty mix. Very long texts are read whole, and only the
document at a cutoff is split into words.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    array_literal,
    first_words,
    null_safe_key,
    pack_rows,
    word_count,
)
from tallyhouse.llm.prefix_sums import with_prefix_sums
from tallyhouse.operators.skew import Lookup
from tallyhouse.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    A total budget of ``volume`` times the corpus size is split across sources by weight, with each
    source capped at ``max_epochs`` epochs.
    """

    weighting: Weighting
    volume: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    weight = F.lit(float(default))
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights to sources round-robin, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(
            sources, [], [F.isnull("source"), "source"], {"rank": F.lit(1)}
        )
        weight_index = (F.col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", array_literal(weights, "double")[weight_index]
        ).drop("rank")

    return assign_weights


def source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count by weight, redistributing the excess of capped sources.

    Sources reach their caps in order of cap / weight. Capping any prefix of that order gives a
    number of words per unit of weight for the remaining sources, and the maximum is the correct one.
    """
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    weighted = materialize(config.weighting(sources))
    total_words, total_weight = weighted.agg(
        F.sum("source_size"), F.sum(F.when(weight > 0, weight))
    ).first()
    prefix_sums = with_prefix_sums(
        weighted.filter(weight > 0),
        [],
        [cap / weight, "source"],
        {"capped": cap, "spent": weight},
    )
    remaining_words = config.volume * (total_words or 0) - F.col("capped")
    remaining_weight = F.greatest(weight, (total_weight or 0) - F.col("spent"))
    (words_per_weight,) = prefix_sums.agg(
        F.max(remaining_words / remaining_weight)
    ).first()
    return weighted.withColumn(
        "target", F.least(cap, F.greatest(weight, F.lit(0.0)) * (words_per_weight or 0))
    )


def _random_sort_key(key: str, text: str, seed: int) -> Column:
    """Build a seeded pseudo-random sort key, breaking ties by document key and text hash."""
    digest = F.xxhash64(F.lit(seed), text)
    sort_hash = F.when(F.isnull(key), digest).otherwise(F.xxhash64(F.lit(seed), key))
    return F.struct(
        sort_hash.alias("draw"), F.col(key).alias("key"), digest.alias("digest")
    )


def _document_sizes(
    docs: DataFrame, config: MixConfig, key: str, text: str, source: str
) -> DataFrame:
    return materialize(
        docs.select(
            null_safe_key(source).alias("origin"),
            _random_sort_key(key, text, config.seed).alias("place"),
            word_count(text).alias("size"),
        )
    )


def _build_cutoff_lookup(sizes: DataFrame, config: MixConfig) -> Lookup:
    """Build a lookup of each source's full ``epochs`` and the sort key ``cut`` where its budget ends.

    Of the ``copies`` rows tied at the cutoff, those before index ``cut_copy`` are included in full,
    and the row at that index contributes ``cut_words`` words.
    """
    sources = sizes.groupBy(F.col("origin.value").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    budgets = Lookup.stored(
        source_targets(sources, config).select(
            null_safe_key("source").alias("origin"),
            "source_size",
            "target",
            F.call_function("div", budget, epoch_size).alias("epochs"),
            (budget % epoch_size).alias("rest"),
        )
    )
    grouped = sizes.groupBy("origin", "place", "size").agg(F.count("*").alias("copies"))
    group_words = F.col("size") * F.col("copies")
    prefix_sums = with_prefix_sums(
        grouped, ["origin"], ["place"], {"before": group_words}
    )
    remaining_words = F.col("rest") - F.col("before")
    cutoffs = (
        budgets.join_to(prefix_sums, ["origin"], varying=["place"])
        .filter(remaining_words.between(1, group_words))
        .select(
            "origin",
            F.col("place").alias("cut"),
            "copies",
            F.call_function("div", remaining_words, F.col("size")).alias("cut_copy"),
            (remaining_words % F.col("size")).alias("cut_words"),
        )
    )
    return Lookup.stored(budgets.rows.join(cutoffs, "origin", "left"))


def _join_cutoffs(keyed_docs: DataFrame, cutoffs: Lookup) -> DataFrame:
    """Join rows to their source's cutoff. ``copy`` indexes the rows tied at it and is 0 elsewhere."""
    joined = cutoffs.join_to(keyed_docs, ["origin"], varying=["place"])
    has_duplicates = F.col("copies") > 1
    if cutoffs.rows.filter(has_duplicates).isEmpty():
        return joined.withColumn("copy", F.lit(0))
    is_tied = has_duplicates & F.col("place").eqNullSafe(F.col("cut"))
    # Tied rows may differ in other columns. Generated ids only break ties between identical rows, so
    # these can be spread across tasks. Materialize the ids because recomputation could change them.
    row_hash = F.xxhash64(F.struct(*keyed_docs.columns).cast("string"))
    tied_rows = materialize(
        joined.filter(is_tied).withColumn("serial", F.monotonically_increasing_id())
    )
    ranked = with_prefix_sums(
        tied_rows, ["origin"], [row_hash, "serial"], {"copy": F.lit(1)}
    )
    return (
        joined.filter(~is_tied)
        .withColumn("copy", F.lit(0))
        .unionByName(ranked.drop("serial"))
    )


def _assign_epochs(keyed_docs: DataFrame, cutoffs: Lookup) -> DataFrame:
    """Add each row's number of full ``epochs`` and the length ``cut_words`` of any truncated copy."""
    at_cutoff = F.col("place") == F.col("cut")
    before_cutoff = (F.col("place") < F.col("cut")) | (
        at_cutoff & (F.col("copy") < F.col("cut_copy"))
    )
    is_cutoff_row = at_cutoff & (F.col("copy") == F.col("cut_copy"))
    return _join_cutoffs(keyed_docs, cutoffs).withColumns(
        {
            "epochs": F.col("epochs") + F.when(before_cutoff, 1).otherwise(0),
            "cut_words": F.when(is_cutoff_row, F.col("cut_words")).otherwise(0),
        }
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute how many words each row contributes to the mix across all epochs.

    The output columns are the key, ``size``, ``source_size``, ``target``, ``taken`` and the source.
    """
    sizes = _document_sizes(docs, config, key, text, source)
    return _assign_epochs(sizes, _build_cutoff_lookup(sizes, config)).select(
        F.col("place.key").alias(key),
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + F.col("cut_words")).alias("taken"),
        F.col("origin.value").alias(source),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Build the mixed corpus, emitting each row with all its columns once per epoch that selects it.

    In each source, the last copy of at most one document is truncated to meet the word budget.
    """
    cutoffs = _build_cutoff_lookup(
        _document_sizes(docs, config, key, text, source), config
    )
    non_blank_docs = docs.filter(F.col(text).rlike(r"\S"))
    keyed_docs = pack_rows(
        non_blank_docs,
        origin=null_safe_key(source),
        place=_random_sort_key(key, text, config.seed),
    )
    n_repeats = F.col("epochs") + (F.col("cut_words") > 0).cast("int")
    exploded = (
        _assign_epochs(keyed_docs, cutoffs)
        .filter(n_repeats > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), n_repeats)))
    )
    full_text = F.col("row")[text]
    is_truncated = F.col("epoch") > F.col("epochs")
    output_text = F.when(
        is_truncated, first_words(full_text, F.col("cut_words"))
    ).otherwise(full_text)
    return exploded.select(
        *[
            (output_text if name == text else F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )
