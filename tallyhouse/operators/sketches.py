"""Approximate aggregates from fixed-size mergeable sketches, for when exact ones cost too much."""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.calendar import date_spine, fill_gaps
from tallyhouse.operators.quality import hashable_columns, row_hash

# 2^14 registers take about 16 KB and give a standard error below 1%.
SKETCH_BITS = 14
# Matches non-orderable types, whether top-level or nested.
UNSORTABLE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def _sketch(name: str) -> Column:
    """Aggregate a column of any type into a HyperLogLog (HLL) sketch, ignoring nulls."""
    return F.hll_sketch_agg(F.when(F.isnotnull(name), F.xxhash64(name)), SKETCH_BITS)


def daily_sketches(activity_df: DataFrame, key: str) -> DataFrame:
    """Build one HLL ``sketch`` of the distinct keys per ``date``."""
    return activity_df.groupBy("date").agg(_sketch(key).alias("sketch"))


def rolling_estimates(
    sketches_df: DataFrame, window_days: Mapping[str, int]
) -> DataFrame:
    """Estimate the distinct keys for every date over each named trailing window of days."""
    last_date = sketches_df.agg(F.max("date")).scalar()
    end_date = F.least(F.date_add("seen", max(window_days.values()) - 1), last_date)
    spine_df = date_spine(
        sketches_df.withColumnRenamed("date", "seen"), F.col("seen"), end_date
    )

    def estimate_distinct(days: int) -> Column:
        sketch_in_window = F.when(F.datediff("date", "seen") < days, F.col("sketch"))
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_in_window))

    estimates = [
        estimate_distinct(days).alias(name) for name, days in window_days.items()
    ]
    return fill_gaps(spine_df.groupBy("date").agg(*estimates), "date").fillna(0)


def quantile_profile(
    rows: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate quantiles and the exact ``row_count`` and ``maximum`` per group."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return rows.groupBy(group_col).agg(
        F.count(value_col).alias("row_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        F.max(value_col).alias("maximum"),
    )


def heavy_hitters(rows: DataFrame, key: str, share: float) -> DataFrame:
    """Find keys with at least ``share`` of the non-null rows in one pass, without shuffling by key.

    Keys below half that share are never reported, and ``estimate`` is off by less than a quarter
    of it: the sketch error is at most 3.5 divided by the number of counters. ``total`` is exact.
    """
    num_candidates = math.ceil(2 / share)
    num_counters = math.ceil(16 / share)
    top_k = F.call_function(
        "approx_top_k", F.col(key), F.lit(num_candidates), F.lit(num_counters)
    )
    return (
        rows.filter(F.isnotnull(key))
        .agg(top_k.alias("top"), F.count("*").alias("total"))
        .select(F.inline("top").alias(key, "estimate"), "total")
        .filter(F.col("estimate") >= 0.75 * share * F.col("total"))
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Compute the null count and approximate cardinality of every column in one pass.

    ``sort_position`` ranks the columns by ascending cardinality, the sort order that gives the
    longest runs for run-length encoding in a columnar file.
    """
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.hll_sketch_estimate(_sketch(name)).alias("distinct_estimate"),
        )
        for name in rows.columns
    ]
    position = F.row_number().over(Window.orderBy("distinct_estimate", "column_name"))
    profile_df = rows.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )
    return profile_df.withColumn("sort_position", position)


def _estimate_distinct_combinations(
    rows: DataFrame, prefix: Sequence[str], names: Sequence[str]
) -> dict[str, int]:
    """Estimate the cardinality of each named column combined with the ``prefix`` columns."""
    if not names:
        return {}
    columns = hashable_columns(rows)
    projected_df = rows.select(
        row_hash([F.lit(0), *map(columns.get, prefix)]), *map(columns.get, names)
    )
    prefix_col, *value_cols = aliases = [f"c{index}" for index in range(len(names) + 1)]
    # Hash in a projection to get codegen. Inside the sketch aggregate, it would be interpreted.
    hashes_df = projected_df.toDF(*aliases).select(
        [row_hash([prefix_col, name]).alias(name) for name in value_cols]
    )
    sketches = [F.hll_sketch_agg(column, SKETCH_BITS) for column in value_cols]
    estimates = hashes_df.agg(*map(F.hll_sketch_estimate, sketches)).first()
    return dict(zip(names, estimates))


def compressing_order(
    rows: DataFrame, stop_share: float = 0.5, within: Sequence[str] = ()
) -> dict[str, int]:
    """Choose sort columns for run-length encoding, mapped to their estimated prefix cardinality.

    Each step greedily picks the column with the lowest cardinality combined with those already
    chosen, so a functionally dependent column comes early regardless of its own cardinality. Null
    counts as a value. The last column is the one that pushes the cardinality above ``stop_share``
    of the row count, as runs are then too short to matter.

    The ``within`` columns, such as partition columns, lead every prefix. Each chosen column costs
    one scan that shuffles only sketches. Combined cardinality never decreases, so a column that is
    already above the limit is not rescanned until the last column is being chosen.
    """
    row_count, sort_order = rows.count(), {}
    limit = stop_share * row_count
    sortable_cols = [
        name for name, dtype in rows.dtypes if not UNSORTABLE.search(dtype)
    ]
    remaining = {name: 0 for name in sortable_cols if name not in within}
    while remaining and max(sort_order.values(), default=0) <= limit:
        prefix, candidates = [*within, *sort_order], [
            name for name in remaining if remaining[name] <= limit
        ]
        remaining |= _estimate_distinct_combinations(rows, prefix, candidates)
        if min(remaining.values()) > limit:
            remaining |= _estimate_distinct_combinations(
                rows, prefix, [name for name in remaining if name not in candidates]
            )
        best_col = min(remaining, key=remaining.get)
        sort_order[best_col] = min(remaining.pop(best_col), row_count)
    return sort_order
