"""Activity table definitions and the transformations that derive them from page hits."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.calendar import time_bounds
from tallyhouse.operators.metric_arrays import daily_metric, monthly_arrays
from tallyhouse.sources.coverage import Coverage
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Progress, Table, TableSpec

AS_OF = date(2023, 1, 31)

# Each metric is defined by a measure: a SQL aggregate over hits per user and day.
SITE_HITS = "site_hits"
METRICS = {
    SITE_HITS: "count(*)",
    "distinct_urls": "count(DISTINCT url)",
    "distinct_hosts": "count(DISTINCT host)",
    "active_seconds": "cast(max(event_time) - min(event_time) AS decimal(12, 6))",
}

# Lookback window, in days, for each active-user count.
ACTIVITY_SPANS = {"daily_active": 1, "weekly_active": 7, "monthly_active": 31}

USERS_CUMULATED = TableSpec(
    name="users_cumulated",
    columns={"user_id": "string", "dates_active": "array<date>", "date": "date"},
    key=("user_id", "date"),
    partition_by=("date",),
    bucket_by="user_id",
)

ARRAY_METRICS = TableSpec(
    name="array_metrics",
    columns={
        "user_id": "decimal(38,0)",
        "month_start": "date",
        "metric_name": "string",
        "metric_array": "array<double>",
    },
    key=("user_id", "month_start", "metric_name"),
    partition_by=("month_start", "metric_name"),
)


def metric_coverage(arrays: Table) -> dict[str, Coverage]:
    """Return the date coverage of each batch-loaded metric."""
    records = arrays.progress.get("metrics", {})
    return {
        name: Coverage.from_text(days, date.fromisoformat)
        for name, days in records.items()
    }


def metric_progress(coverage: Mapping[str, Coverage]) -> Progress:
    """Serialize ``coverage`` into the progress metadata read by ``metric_coverage``."""
    return {"metrics": {metric: days.as_text() for metric, days in coverage.items()}}


def loaded_metrics(arrays: Table) -> dict[str, date]:
    """Return the high-water mark (last loaded day) of each batch-loaded metric."""
    return {
        metric: days.loaded.last for metric, days in metric_coverage(arrays).items()
    }


def to_dated_hits(events: DataFrame) -> DataFrame:
    """Drop events with a null ``user_id`` or ``event_time``, and add the event ``date``."""
    valid_events = events.filter("user_id IS NOT NULL AND event_time IS NOT NULL")
    return valid_events.withColumn("date", F.to_date("event_time"))


def read_hits(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw web events and return the valid hits with their event date."""
    return to_dated_hits(read_source(spark, source, "web_events"))


def with_string_ids(df: DataFrame) -> DataFrame:
    """Cast ``user_id`` to string to match the date lists. IDs may not fit a bigint or a double."""
    return df.withColumn("user_id", F.col("user_id").cast("string"))


def latest_day(hits: DataFrame) -> date | None:
    """Return the latest ``date`` in ``hits``, or None if there are no hits."""
    return time_bounds(hits, "date").first().last_date


def metric_amounts(
    hits: DataFrame, metric: str, measures: Mapping[str, str] = METRICS
) -> DataFrame:
    """Return rows whose ``value``, summed per user and day, equals the metric."""
    if measures[metric] == METRICS[SITE_HITS]:
        return hits.withColumn("value", F.lit(1))
    return daily_metric(hits, "user_id", F.expr(measures[metric]).cast("double"))


def user_metric(hits: DataFrame, metric: str) -> DataFrame:
    """Aggregate one of the ``METRICS`` per user and day."""
    return daily_metric(metric_amounts(hits, metric), "user_id", F.sum("value"))


def user_arrays(
    hits: DataFrame, metric: str, end_date: date | None = None
) -> DataFrame:
    """Build ``array_metrics`` rows for one metric, through ``end_date`` or for full months."""
    return monthly_arrays(metric_amounts(hits, metric), "user_id", metric, end_date)
