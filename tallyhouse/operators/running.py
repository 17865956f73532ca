"""Skew-tolerant running totals over ordered rows.

A plain window sends all rows of a key to one task. Here, hot keys are range-partitioned instead.
Each partition is windowed independently and then offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.skew import MAX_KEY_ROWS, as_lookup, hot_keys
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

Order = Sequence[Column | str]


def _window_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, value: Column, recent: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.count("*").over(running_window)
    recent_values = F.array(
        value, *[F.lag(value, lag).over(window) for lag in range(1, recent)]
    )
    return df.withColumns(
        {
            "position": position,
            "running_total": F.coalesce(F.sum(value).over(running_window), F.lit(0)),
            "recent": F.slice(
                recent_values, 1, F.least(position, F.lit(recent)).cast("int")
            ),
        }
    )


def _partitioned_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, value: Column, recent: int
) -> DataFrame:
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order
    )
    # Range bounds are resampled on every evaluation, so materialize to keep partition IDs stable.
    slices_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    slice_key = [*keys, "_slice"]
    local_totals_df = _window_running_totals(slices_df, slice_key, order, value, recent)
    slice_stats_df = local_totals_df.groupBy(*slice_key).agg(
        F.count("*").alias("size"),
        sum_or_zero(value).alias("total"),
        F.max_by("recent", "position").alias("tail"),
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tails = F.collect_list("tail").over(preceding.rowsBetween(-recent, -1))
    offsets_df = slice_stats_df.select(
        *slice_key,
        F.coalesce(F.sum("size").over(preceding), F.lit(0)).alias("_size"),
        F.coalesce(F.sum("total").over(preceding), F.lit(0)).alias("_total"),
        F.flatten(F.reverse(tails)).alias("_tail"),
    )
    adjusted_cols = {
        "position": F.col("position") + F.col("_size"),
        "running_total": F.col("running_total") + F.col("_total"),
        "recent": F.slice(F.concat("recent", "_tail"), 1, recent),
    }
    joined_df = local_totals_df.join(as_lookup(offsets_df), slice_key)
    return joined_df.withColumns(adjusted_cols).drop(
        "_slice", "_size", "_total", "_tail"
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: Column,
    recent: int = 1,
    max_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Add a 1-based ``position``, the ``running_total`` and the ``recent`` values within each key.

    The array holds up to ``recent`` values from the current and preceding rows, newest first.
    Keys should not be null, and ``order`` must be unique within a key.
    """
    hot_df = hot_keys(df, keys, max_rows)
    if hot_df is None:
        return _window_running_totals(df, keys, order, value, recent)
    regular_df = _window_running_totals(
        df.join(hot_df, list(keys), "left_anti"), keys, order, value, recent
    )
    skewed_df = _partitioned_running_totals(
        df.join(hot_df, list(keys), "left_semi"), keys, order, value, recent
    )
    return regular_df.unionByName(skewed_df)


def first_rows(
    df: DataFrame, order: Order, limit: int, max_rows: int = MAX_KEY_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows by a total ``order``, even if they do not fit in one task."""
    if limit <= max_rows:
        return df.orderBy(*order).limit(limit)
    ranked_df = _partitioned_running_totals(df, [], order, F.lit(0), 1)
    return ranked_df.filter(F.col("position") <= limit).select(*df.columns)
