"""Exact site activity reports. Reports read the stored tables when ``warehouse`` is provided."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.datelist import (
    MONTH_DAYS,
    WEEK_DAYS,
    activity_flags,
    activity_streaks,
    datelist_snapshot,
)
from tallyhouse.operators.engagement import (
    experiment_readout,
    frequency_histogram,
    growth_accounting,
    retention_cohorts,
    rolling_distinct,
)
from tallyhouse.operators.metric_arrays import (
    array_lengths,
    arrays_to_daily,
    month_over_month,
    monthly_arrays,
    sum_arrays,
)
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.activity.model import (
    ACTIVITY_SPANS,
    ARRAY_METRICS,
    AS_OF,
    SITE_HITS,
    USERS_CUMULATED,
    latest_day,
    read_hits,
    user_arrays,
    user_metric,
    with_string_ids,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Warehouse


def _get_snapshot(
    spark: SparkSession, source: str, as_of: date, warehouse: str | None
) -> DataFrame:
    if warehouse:
        return Warehouse(spark, warehouse).stored(USERS_CUMULATED).partition(as_of)
    return datelist_snapshot(
        with_string_ids(read_hits(spark, source)), "user_id", as_of
    )


def _arrays(
    spark: SparkSession,
    source: str,
    warehouse: str | None,
    end_date: date | None = None,
) -> DataFrame:
    if warehouse:
        return Warehouse(spark, warehouse).stored(ARRAY_METRICS).read()
    return user_arrays(read_hits(spark, source), SITE_HITS, end_date)


def _hit_arrays(spark: SparkSession, source: str, warehouse: str | None) -> DataFrame:
    return _arrays(spark, source, warehouse).filter(F.col("metric_name") == SITE_HITS)


@job
def user_activity_flags(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    include_today: bool = True,
    warehouse: str | None = None,
) -> DataFrame:
    """Encode each user's date list as a 32-bit bitmap, with monthly, weekly and daily flags."""
    return activity_flags(
        _get_snapshot(spark, source, as_of, warehouse), "user_id", include_today
    )


@job
def user_activity_streaks(
    spark: SparkSession, source: str, as_of: date = AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Compute each user's longest and current activity streaks, and days since last active."""
    return activity_streaks(_get_snapshot(spark, source, as_of, warehouse), "user_id")


@job
def active_days_histogram(
    spark: SparkSession, source: str, as_of: date = AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Count users by number of active days in the trailing week and month."""
    return frequency_histogram(
        _get_snapshot(spark, source, as_of, warehouse), [WEEK_DAYS, MONTH_DAYS]
    )


@job
def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for every day."""
    active_users = rolling_distinct(read_hits(spark, source), "user_id", ACTIVITY_SPANS)
    return active_users.withColumn(
        "stickiness", F.try_divide("daily_active", "monthly_active")
    )


@job
def user_growth_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Count the new, retained, resurrected, churned and stale users for each day."""
    return growth_accounting(read_hits(spark, source), "user_id")


@job
def user_retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily retention rates for cohorts of users grouped by first active date."""
    return retention_cohorts(read_hits(spark, source), "user_id")


@job
def array_metrics_daily_totals(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Sum the monthly hit arrays across all users, and explode the totals into daily rows."""
    arrays = _hit_arrays(spark, source, warehouse)
    daily_totals = arrays_to_daily(
        sum_arrays(arrays, ["metric_name", "month_start"]), ["metric_name"]
    )
    active_date = F.when(F.col("value") > 0, F.col("date"))
    last_active_date = F.max(active_date).over(Window.partitionBy("metric_name"))
    return (
        daily_totals.withColumn("latest", last_active_date)
        .filter("date <= latest")
        .drop("latest")
    )


@job
def array_length_audit(
    spark: SparkSession,
    source: str,
    as_of: date = date(2023, 1, 4),
    warehouse: str | None = None,
) -> DataFrame:
    """Count the monthly arrays by length. Multiple lengths within a month indicate a faulty load.

    All stored metrics are audited as is; ``as_of`` only applies to arrays derived from hits.
    """
    return array_lengths(_arrays(spark, source, warehouse, as_of), ["month_start"])


@job
def host_metric_arrays(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Aggregate each host's traffic into monthly arrays of daily hits and unique known visitors.

    The arrays run through ``as_of``, by default the latest day with a hit on any host.
    """
    events = read_source(spark, source, "web_events").withColumn(
        "date", F.to_date("event_time")
    )
    hits = events.filter(
        F.col("date") <= as_of if as_of else F.col("event_time").isNotNull()
    )
    visits = hits.groupBy("host", "date", "user_id").count()
    daily_totals = materialize(
        visits.groupBy("host", "date").agg(
            F.sum("count").alias(SITE_HITS), F.count("user_id").alias("unique_visitors")
        )
    )
    end_date = as_of or latest_day(daily_totals)
    return union_all(
        monthly_arrays(
            daily_totals.withColumnRenamed(metric, "value"), "host", metric, end_date
        )
        for metric in (SITE_HITS, "unique_visitors")
    )


@job
def user_month_over_month(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each user's monthly hits with the previous month, and find their peak day."""
    monthly_stats = month_over_month(_hit_arrays(spark, source, warehouse), "user_id")
    return monthly_stats.selectExpr(
        "user_id",
        "month_start",
        "bigint(total) AS hits",
        "peak_date",
        "bigint(peak) AS peak_hits",
        "bigint(previous_total) AS previous_hits",
        "try_divide(total, previous_total) AS ratio_to_previous",
    )


@job
def experiment_metric_readout(
    spark: SparkSession, source: str, first: date = date(2023, 1, 1), last: date = AS_OF
) -> DataFrame:
    """Compare the activity of two experiment groups, with means and standard errors.

    All users seen before ``first`` are enrolled. User ID parity determines the variant, as a
    placeholder until an assignment table exists.
    """
    in_experiment_period = F.col("date").between(first, last)
    subjects = (
        user_metric(read_hits(spark, source).filter(F.col("date") <= last), SITE_HITS)
        .groupBy("user_id")
        .agg(
            F.min("date").alias("first_seen"),
            sum_or_zero(F.when(in_experiment_period, F.col("value"))).alias(
                "site_hits"
            ),
            F.count_if(in_experiment_period).alias("active_days"),
            F.bool_or(in_experiment_period).cast("long").alias("returned"),
        )
        .filter(F.col("first_seen") < first)
        .withColumn("variant", F.expr("if(user_id % 2 = 0, 'control', 'treatment')"))
    )
    return experiment_readout(
        subjects, ["site_hits", "active_days", "returned"], "control"
    )
