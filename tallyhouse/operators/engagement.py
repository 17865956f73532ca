"""Engagement metrics over activity rows with a user key and a ``date``.

Users are never cross joined with the calendar. Each metric classifies a user's distinct active
days, aggregates them to user counts, and only then expands those counts over dates. Unpartitioned
windows run only on these aggregates, which have one row per day.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.calendar import date_spine, fill_gaps
from tallyhouse.operators.datelist import active_days
from tallyhouse.operators.rows import union_all


def rolling_distinct(
    activity: DataFrame, key: str, spans: Mapping[str, int]
) -> DataFrame:
    """Return exact distinct user counts per date for each named trailing window in ``spans``.

    On any date, a user is represented by their latest active day, which is valid until their next.
    A user's intervals never overlap, so interval counts are additive, unlike distinct user counts.
    """
    max_span = max(spans.values())
    next_date = F.lead("date").over(Window.partitionBy(key).orderBy("date"))
    intervals = (
        active_days(activity, key)
        .select(
            F.col("date").alias("seen"),
            F.least(next_date - 1, F.date_add("date", max_span - 1)).alias("until"),
        )
        .groupBy("seen", "until")
        .agg(F.count("*").alias("users"))
    )
    age = F.datediff("date", "seen")
    counts = [
        sum_or_zero(F.when(age < days, F.col("users"))).alias(name)
        for name, days in spans.items()
    ]
    daily = (
        date_spine(intervals, F.col("seen"), F.col("until"))
        .groupBy("date")
        .agg(F.max("seen").alias("seen"), *counts)
        .withColumn("last_date", F.max("seen").over(Window.partitionBy()))
        .filter("date <= last_date")
    )
    return fill_gaps(daily.select("date", *spans), "date").fillna(0)


def growth_accounting(activity: DataFrame, key: str) -> DataFrame:
    """Count the users seen by each date as new, retained, resurrected, churned or stale."""
    gap = F.datediff(
        "date", F.lag("date").over(Window.partitionBy(key).orderBy("date"))
    )
    active_counts = (
        active_days(activity, key)
        .withColumn("gap", gap)
        .groupBy("date")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.isnull("gap")).alias("new_users"),
            F.count_if(F.col("gap") == 1).alias("retained_users"),
            F.count_if(F.col("gap") > 1).alias("resurrected_users"),
        )
    )
    date_window = Window.orderBy("date")
    churned = F.lag("active", default=0).over(date_window) - F.col("retained_users")
    stale = F.sum("new_users").over(date_window) - F.col("active") - churned
    daily = fill_gaps(active_counts, "date").fillna(0)
    return daily.withColumns({"churned_users": churned, "stale_users": stale}).drop(
        "active"
    )


def retention_cohorts(activity: DataFrame, key: str) -> DataFrame:
    """Compute daily retention for the users first seen on each ``cohort_date``."""
    counts = (
        active_days(activity, key)
        .withColumn("cohort_date", F.min("date").over(Window.partitionBy(key)))
        .groupBy("cohort_date", "date")
        .agg(F.count("*").alias("active_users"))
    )
    last_date = counts.filter("active_users > 0").agg(F.max("date")).scalar()
    cohort_size = F.first("active_users").over(
        Window.partitionBy("cohort_date").orderBy("date")
    )
    return (
        fill_gaps(counts, "date", by=["cohort_date"], last=last_date)
        .fillna(0)
        .select(
            "cohort_date",
            F.datediff("date", "cohort_date").alias("days_since"),
            cohort_size.alias("cohort_size"),
            "active_users",
            (F.col("active_users") / cohort_size).alias("retention"),
        )
    )


def frequency_histogram(snapshot: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Count the users in a date-list snapshot by number of active days in each trailing window."""

    def to_bin(span: int) -> Column:
        recent = F.filter("dates_active", lambda day: F.datediff("date", day) < span)
        return F.struct(
            F.lit(span).alias("span_days"), F.array_size(recent).alias("days_active")
        )

    user_bins = snapshot.select(
        F.inline(F.array(*map(to_bin, spans))), F.lit(1).alias("users")
    )
    empty_bins = [
        snapshot.sparkSession.range(0, span + 1, numPartitions=1).select(
            F.lit(span).alias("span_days"),
            F.col("id").cast("int").alias("days_active"),
            F.lit(0).alias("users"),
        )
        for span in spans
    ]
    total_users = F.sum("users").over(Window.partitionBy("span_days"))
    return (
        union_all([user_bins, *empty_bins])
        .groupBy("span_days", "days_active")
        .agg(F.sum("users").alias("users"))
        .withColumn("share", F.try_divide("users", total_users))
    )


def experiment_readout(
    subjects: DataFrame, metrics: Sequence[str], control: str
) -> DataFrame:
    """Compute each metric's mean, standard error and ratio to ``control``, per variant.

    ``subjects`` has one row per subject, with its experiment group in the ``variant`` column.
    """
    values = subjects.unpivot("variant", list(metrics), "metric_name", "value")
    variant_stats = values.groupBy("metric_name", "variant").agg(
        F.count("*").alias("users"),
        F.avg("value").alias("mean_value"),
        (F.stddev_samp("value") / F.sqrt(F.count("*"))).alias("standard_error"),
    )
    control_mean = F.max(F.when(F.col("variant") == control, F.col("mean_value")))
    baseline = control_mean.over(Window.partitionBy("metric_name"))
    return variant_stats.withColumn(
        "ratio_to_control", F.try_divide("mean_value", baseline)
    )
