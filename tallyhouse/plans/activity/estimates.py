"""Low-cost approximations of site activity metrics."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import job
from tallyhouse.operators.sketches import (
    column_profile,
    daily_sketches,
    heavy_hitters,
    quantile_profile,
    rolling_estimates,
)
from tallyhouse.plans.activity.model import (
    ACTIVITY_SPANS,
    SITE_HITS,
    read_hits,
    user_metric,
)
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import TableSpec, Warehouse

USER_SKETCHES = TableSpec(
    "user_sketches", {"date": "date", "sketch": "binary"}, key=("date",)
)


@job
def approx_rolling_active_users(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active users from one small stored sketch per day."""
    sketch_table = Warehouse(spark, warehouse).table(USER_SKETCHES)
    sketch_table.overwrite(daily_sketches(read_hits(spark, source), "user_id"))
    return rolling_estimates(sketch_table.read(), ACTIVITY_SPANS)


@job
def approx_daily_hits_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of hits per user, to set outlier thresholds."""
    hits_df = user_metric(read_hits(spark, source), SITE_HITS)
    profile_df = quantile_profile(
        hits_df, "date", "value", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return profile_df.withColumnsRenamed({"row_count": "users", "maximum": "max_hits"})


@job
def approx_heavy_users(
    spark: SparkSession, source: str, share: float = 0.01
) -> DataFrame:
    """Find the users with a large share of all hits, without counting every user."""
    heavy_users_df = heavy_hitters(
        read_source(spark, source, "web_events"), "user_id", share
    )
    return heavy_users_df.withColumnsRenamed(
        {"estimate": "estimated_hits", "total": "total_hits"}
    )


@job
def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Profile null counts and cardinality of the event columns, to choose a sort order."""
    return column_profile(read_source(spark, source, "web_events"))
