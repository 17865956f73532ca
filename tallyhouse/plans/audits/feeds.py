"""Freshness and completeness audits for the event feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.calendar import fill_gaps, time_bounds
from tallyhouse.sources.raw import read_source


def _read_dated_events(spark: SparkSession, source: str) -> DataFrame:
    events = read_source(spark, source, "web_events").filter("event_time IS NOT NULL")
    return events.withColumn("date", F.to_date("event_time"))


@job
def event_time_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Return the earliest and latest event time per host to check feed freshness."""
    return time_bounds(
        read_source(spark, source, "web_events"), "event_time", by=["host"]
    )


@job
def event_calendar_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return daily traffic from the first event to the last, zero-filling dates to expose gaps."""
    by_day = _read_dated_events(spark, source).groupBy("date")
    daily_traffic = by_day.agg(
        F.count("*").alias("hits"),
        F.count_if(F.isnull("user_id")).alias("anonymous_hits"),
        F.count_distinct("user_id").alias("active_users"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return fill_gaps(daily_traffic, "date").fillna(0)


@job
def event_arrival_lag(spark: SparkSession, source: str) -> DataFrame:
    """Return the distribution of arrival lag in days, to size the window for late-arriving data."""
    days_late = F.datediff(F.to_date("received_at"), "date").alias("days_late")
    lag_counts = (
        _read_dated_events(spark, source)
        .groupBy(days_late)
        .agg(F.count("*").alias("hits"))
    )
    cumulative_hits = F.sum("hits").over(Window.orderBy("days_late"))
    return lag_counts.withColumn(
        "share_arrived", cumulative_hits / F.sum("hits").over(Window.partitionBy())
    )


@job
def daily_volume_audit(
    spark: SparkSession, source: str, weeks: int = 4, tolerance: float = 0.5
) -> DataFrame:
    """Flag daily volume anomalies against each host's trailing average for the same weekday.

    A host that stops sending events gets zero-hit rows through the latest date across all hosts.
    """
    daily_hits = (
        _read_dated_events(spark, source)
        .groupBy("host", "date")
        .agg(F.count("*").alias("hits"))
    )
    last_date = daily_hits.filter("hits > 0").agg(F.max("date")).scalar()
    weekday_window = Window.partitionBy("host", F.dayofweek("date")).orderBy("date")
    expected = F.col("expected_hits")
    return (
        fill_gaps(daily_hits, "date", by=["host"], last=last_date)
        .fillna(0)
        .withColumn(
            "expected_hits", F.avg("hits").over(weekday_window.rowsBetween(-weeks, -1))
        )
        .withColumn(
            "is_unusual", F.abs(F.col("hits") - expected) > tolerance * expected
        )
    )
