"""Skew-handling jobs for web events, where a single crawler can produce a large share of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.skew import outlier_split_join, salted_aggregate, skew_profile
from tallyhouse.plans.activity.model import read_hits
from tallyhouse.scratch import materialize_and_measure
from tallyhouse.sources.raw import read_source


@job
def user_skew_profile(
    spark: SparkSession, source: str, key: str = "user_id", top: int = 20
) -> DataFrame:
    """Find the most frequent keys in the events and their share of all rows."""
    return skew_profile(read_source(spark, source, "web_events"), [key], top)


@job
def skewed_user_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact per-user event aggregates, regardless of skew.

    Distinct counts make Spark shuffle by user and value first, so dates and URLs act as a salt
    for hot users. The final aggregation receives only one partial row per user from each task.
    """
    return (
        read_source(spark, source, "web_events")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct(F.to_date("event_time")).alias("active_days"),
            F.count_distinct("url").alias("distinct_urls"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


@job
def salted_host_totals(
    spark: SparkSession, source: str, salts: int = 1024
) -> DataFrame:
    """Aggregate traffic per host with salting. There are so few hosts that each is a hot key."""
    delay_seconds = F.timestamp_diff("SECOND", "event_time", "received_at")
    return salted_aggregate(
        read_source(spark, source, "web_events"),
        ["host"],
        salt=F.pmod(F.xxhash64("user_id"), F.lit(salts)),
        aggregates={
            "hits": (F.count("*"), F.sum),
            "users": (F.count_distinct("user_id"), F.sum),
            "longest_delay_seconds": (F.max(delay_seconds), F.max),
        },
    )


@job
def skewed_hit_enrichment(
    spark: SparkSession, source: str, outlier_share: float = 0.01
) -> DataFrame:
    """Join every hit to its user's profile, without shuffling the hits of outlier users."""
    hits = read_hits(spark, source).select("user_id", "event_time", "date")
    user_stats = hits.groupBy("user_id").agg(
        F.count("*").alias("user_hits"), F.min("date").alias("first_day")
    )
    profiles, total_hits = materialize_and_measure(
        user_stats, sum_or_zero(F.col("user_hits"))
    )
    is_outlier = F.col("user_hits") > outlier_share * total_hits
    return outlier_split_join(hits, profiles, ["user_id"], is_outlier).select(
        "user_id",
        "event_time",
        "user_hits",
        "first_day",
        F.datediff("date", "first_day").alias("tenure_days"),
        is_outlier.alias("is_outlier"),
    )
