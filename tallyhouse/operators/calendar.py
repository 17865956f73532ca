"""Time bounds, date spines and gap filling for date or integer series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import inclusive_sequence


def time_bounds(events: DataFrame, time_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``first_<time_col>`` and ``last_<time_col>``, either overall or per group."""
    return events.groupBy(*by).agg(
        F.min(time_col).alias(f"first_{time_col}"),
        F.max(time_col).alias(f"last_{time_col}"),
    )


def date_spine(
    ranges: DataFrame, first: Column, last: Column, name: str = "date"
) -> DataFrame:
    """Explode each row into one per date from ``first`` through ``last``, in column ``name``."""
    return ranges.withColumn(name, F.explode(inclusive_sequence(first, last)))


def fill_gaps(
    summary: DataFrame,
    order_col: str,
    by: Sequence[str] = (),
    last: Column | None = None,
) -> DataFrame:
    """Add a row of nulls for each date or integer missing from a group, up to ``last`` if given.

    ``summary`` must already have one row per group and ``order_col`` value. This bounds each window
    partition (the whole summary without ``by``) by the date range, regardless of source data size.
    """
    value_cols = [name for name in summary.columns if name not in {order_col, *by}]
    current = F.col(order_col)
    gap_end = F.lead(current).over(Window.partitionBy(*by).orderBy(current)) - 1
    ranges = summary.withColumn(
        "_until", F.coalesce(gap_end, current if last is None else last)
    )
    is_original = F.col("_at") == current
    return date_spine(ranges, current, F.col("_until"), "_at").select(
        *by,
        F.col("_at").alias(order_col),
        *[F.when(is_original, F.col(name)).alias(name) for name in value_cols],
    )
