"""Daily streaming aggregations whose state is evicted when a day's window closes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_midnight


def aggregate_daily_with_lateness(
    activity_df: DataFrame,
    key: str,
    arrival_column: str,
    agg_expr: Column,
    delay_days: int,
) -> DataFrame:
    """Aggregate by key and ``date``, dropping rows that arrive more than ``delay_days`` days late.

    Rows must arrive in ``arrival_column`` order. Lateness depends only on a row's event and arrival
    dates, never on its micro-batch; the watermark is only used to evict state for closed days.

    A future-dated row would advance the watermark and close windows that should still be open, so
    it is aggregated separately under its arrival date. ``counted_on`` holds that date, and equals
    ``date`` for all other rows.
    """
    arrival_date = F.to_date(arrival_column)
    return (
        activity_df.filter(F.datediff(arrival_date, "date") <= delay_days)
        .withColumn("counted_on", F.least("date", arrival_date))
        .withColumn("_clock", utc_midnight(F.col("counted_on")))
        .withWatermark("_clock", f"{delay_days} days")
        .groupBy(F.window("_clock", "1 day"), key, "date", "counted_on")
        .agg(agg_expr)
        .drop("window")
    )
