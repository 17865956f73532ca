"""Detection and backfill of days missing from the activity tables."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.operators.metric_arrays import arrays_to_daily
from tallyhouse.operators.rows import union_labelled
from tallyhouse.plans.activity.loads import Write
from tallyhouse.plans.activity.model import (
    ARRAY_METRICS,
    METRICS,
    SITE_HITS,
    USERS_CUMULATED,
    metric_amounts,
    metric_coverage,
    read_hits,
)
from tallyhouse.plans.activity.steps import (
    ONE_DAY,
    advance_datelists,
    advance_metrics,
    bootstrap_tables,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.coverage import get_coverage
from tallyhouse.sources.raw import check_sources
from tallyhouse.sources.tables import LoadOrderError, Table, Warehouse
from tallyhouse.spans import Spans


def backfill_missing_days(
    users_table: Table,
    metrics_table: Table,
    hits_df: DataFrame,
    days: Spans,
    measures: Mapping[str, str] = METRICS,
) -> list[Write]:
    """Backfill the ``days`` missing from each existing table and return the writes performed."""

    def backfill_datelists() -> Spans:
        if missing_days := get_coverage(users_table).due(days, hits_df, "date"):
            advance_datelists(users_table, hits_df, missing_days)
        return missing_days

    backfills = {
        users_table: backfill_datelists,
        metrics_table: partial(advance_metrics, metrics_table, hits_df, days, measures),
    }
    if not (existing_tables := [table for table in backfills if table.exists]):
        raise LoadOrderError(
            f"neither {users_table.spec.name} nor {metrics_table.spec.name} has been loaded"
        )
    results = zip(
        existing_tables,
        run_concurrently(users_table.spark, *map(backfills.get, existing_tables)),
    )
    return [
        (table.spec.name, day) for table, loaded_days in results for day in loaded_days
    ]


def repair_days(
    spark: SparkSession,
    source: str,
    warehouse: str,
    first: date,
    last: date,
    measures: Mapping[str, str] = METRICS,
) -> list[Write]:
    """Backfill the missing days in a date range and rebuild the data that depends on them.

    Only hits for those days are read. Every stored metric has its skipped array slots filled, and
    each later snapshot is written once, regardless of how many days were missing. An interrupted
    repair is completed by the next run.
    """
    check_sources(spark, source, ["web_events"])
    tables = Warehouse(spark, warehouse)
    users_table = tables.table(USERS_CUMULATED)
    metrics_table = tables.table(ARRAY_METRICS)
    return backfill_missing_days(
        users_table,
        metrics_table,
        read_hits(spark, source),
        Spans.between(first, last),
        measures,
    )


def stored_days_report(
    users_table: Table, metrics_table: Table, days: Spans
) -> DataFrame:
    """Report each day's load status and its activity counts from the stored tables."""
    date_col = F.col("date")
    loaded_days = (
        get_coverage(users_table).loaded
        & metric_coverage(metrics_table)[SITE_HITS].loaded
    )
    is_loaded = (loaded_days & days).holds(date_col)
    monthly_df = metrics_table.read([day.replace(day=1), SITE_HITS] for day in days)
    hits_df = (
        arrays_to_daily(monthly_df, [])
        .groupBy(date_col)
        .agg(F.sum("value").cast("long").alias("hits"))
    )
    active_dates_df = users_table.partition(days.last).select(
        F.explode("dates_active").alias("date")
    )
    snapshot_stats_df = (
        users_table.read(zip(days))
        .groupBy(date_col)
        .agg(F.count("*").alias("users"), F.sum(F.size("dates_active")).alias("dates"))
    )
    return (
        users_table.spark.range(1)
        .select(F.explode(F.lit(list(days))).alias("date"))
        .join(hits_df, "date", "left")
        .join(active_dates_df.groupBy(date_col).count(), "date", "left")
        .join(snapshot_stats_df, "date", "left")
        .select(
            date_col,
            is_loaded.alias("is_loaded"),
            F.zeroifnull("hits").alias("site_hits"),
            F.zeroifnull("count").alias("active_users"),
            F.when(is_loaded, F.zeroifnull("users")).alias("snapshot_users"),
            F.when(is_loaded, F.zeroifnull("dates")).alias("listed_dates"),
        )
    )


@load_job
def daily_gap_repair(
    spark: SparkSession,
    source: str,
    through: date = date(2023, 1, 14),
    then: tuple[date, ...] = (date(2023, 1, 16), date(2023, 1, 17), date(2023, 1, 19)),
    warehouse: str | None = None,
) -> DataFrame:
    """Load non-consecutive days, backfill the gaps, and report each day before and after.

    Empty tables are bootstrapped ``through`` the given date. Days in ``then`` are loaded one by one.
    """
    hits_df = read_hits(spark, source)
    tables = Warehouse(spark, warehouse)
    users_table = tables.table(USERS_CUMULATED)
    metrics_table = tables.table(ARRAY_METRICS)
    bootstrap_tables(
        users_table, metrics_table, metric_amounts(hits_df, SITE_HITS), through
    )
    for day in then:
        backfill_missing_days(
            users_table,
            metrics_table,
            hits_df.filter(F.col("date") == day),
            Spans.of(day),
        )

    days = Spans.between(through + ONE_DAY, max(then))
    before_df = materialize(stored_days_report(users_table, metrics_table, days))
    repair_days(spark, source, tables.folder, days.first, days.last)
    after_df = stored_days_report(users_table, metrics_table, days)
    return union_labelled({"gaps": before_df, "filled": after_df}, "stage")
