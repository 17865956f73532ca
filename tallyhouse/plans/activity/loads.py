"""Load jobs for the date lists and the monthly metric arrays.

Only bootstraps and backfills read the full history. All other loads are incremental: they build on
the stored rows and read only the missing days, so the source only needs to contain those days.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.operators.datelist import datelist_backfill
from tallyhouse.operators.layout import cluster_for_write
from tallyhouse.operators.metric_arrays import monthly_arrays
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.activity.model import (
    ARRAY_METRICS,
    AS_OF,
    METRICS,
    SITE_HITS,
    USERS_CUMULATED,
    latest_day,
    loaded_metrics,
    metric_amounts,
    metric_progress,
    read_hits,
    with_string_ids,
)
from tallyhouse.plans.activity.steps import (
    ONE_DAY,
    advance_datelists,
    advance_metric,
    advance_metrics,
    rebuild_metric,
    require_full_arrays,
    bootstrap_datelists,
    bootstrap_metric,
    bootstrap_tables,
)
from tallyhouse.sources.coverage import (
    Coverage,
    backfill_progress,
    get_coverage,
    require_loaded,
    list_snapshot_periods,
)
from tallyhouse.sources.raw import check_sources
from tallyhouse.sources.tables import LoadOrderError, Table, Warehouse
from tallyhouse.spans import Spans

FIRST_METRICS = {
    SITE_HITS: date(2023, 1, 16),
    "active_seconds": date(2023, 1, 16),
    "distinct_urls": date(2023, 1, 14),
}

# Identifies a write as (table name, day loaded).
Write = tuple[str, date]


def _load_datelists(users: Table, hits: DataFrame, day: date) -> bool:
    """Load a day's date lists if the day or its snapshot is missing. Return True if written."""
    snapshot_dates = list_snapshot_periods(users)
    is_snapshot_missing = day not in snapshot_dates and day > min(
        snapshot_dates, default=day
    )
    if not is_snapshot_missing and not get_coverage(users).due(
        Spans.of(day), hits, "date"
    ):
        return False
    require_loaded(users, day - ONE_DAY)
    advance_datelists(users, hits, Spans.of(day))
    return True


def load_days(
    spark: SparkSession,
    source: str,
    warehouse: str,
    first: date,
    last: date,
    bootstrap: bool = False,
    stop_after: Write | None = None,
    measures: Mapping[str, str] = METRICS,
) -> list[Write]:
    """Load each day into ``users_cumulated``, then ``array_metrics``, and return the writes made.

    Days already loaded are skipped, so rerunning resumes an interrupted load. Every stored metric
    is advanced, and a previously missed day is merged into the data loaded after it. A day is
    rejected unless the previous day is loaded, but ``bootstrap`` initializes an empty table from
    the full history. ``stop_after`` stops the run after the given write.
    """
    check_sources(spark, source, ["web_events"])
    hits = read_hits(spark, source)
    tables = Warehouse(spark, warehouse)
    users = tables.table(USERS_CUMULATED)
    arrays = tables.table(ARRAY_METRICS)
    if bootstrap:
        bootstrap_tables(
            users, arrays, metric_amounts(hits, SITE_HITS), first - ONE_DAY
        )

    loaders = {
        users: partial(_load_datelists, users, hits),
        arrays: lambda day: advance_metrics(arrays, hits, Spans.of(day), measures),
    }
    writes: list[Write] = []
    for day, table in product(Spans.between(first, last), loaders):
        if not loaders[table](day):
            continue
        writes.append((table.spec.name, day))
        if writes[-1] == stop_after:
            break
    return writes


@load_job
def users_cumulated_daily_load(
    spark: SparkSession, source: str, day: date = AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Add one day of hits to the stored lists of each user's active dates.

    After a gap, the latest snapshot is carried forward with the hits since then. A day loaded out
    of order is also merged into all later snapshots.
    """
    hits = read_hits(spark, source)
    users = Warehouse(spark, warehouse).table(USERS_CUMULATED)
    bootstrap_datelists(users, hits, day - ONE_DAY)
    if day < (first := list_snapshot_periods(users)[0]):
        raise LoadOrderError(f"the snapshots of {users.spec.name} start on {first}")
    advance_datelists(users, hits, Spans.of(day))
    return users.partition(day)


@load_job
def users_cumulated_backfill(
    spark: SparkSession,
    source: str,
    first: date = date(2023, 1, 1),
    last: date = AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the daily date-list snapshots for a date range in a single pass."""
    hits = read_hits(spark, source)
    users = Warehouse(spark, warehouse).table(USERS_CUMULATED)
    snapshots = datelist_backfill(with_string_ids(hits), "user_id", first, last)
    progress = partial(
        backfill_progress, users, hits, "date", Spans.between(first, last)
    )
    users.replace_partitions(cluster_for_write(snapshots, ["date"]), [[last]], progress)
    return users.read().filter(F.col("date").between(first, last))


@load_job
def array_metrics_daily_upsert(
    spark: SparkSession,
    source: str,
    day: date = date(2023, 1, 4),
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert one day's hit counts into the stored monthly arrays, and return the whole table."""
    amounts = metric_amounts(read_hits(spark, source), SITE_HITS)
    arrays = Warehouse(spark, warehouse).table(ARRAY_METRICS)
    bootstrap_metric(arrays, amounts, SITE_HITS, day - ONE_DAY)
    advance_metric(arrays, amounts, SITE_HITS, Spans.of(day))
    return arrays.read()


@load_job
def array_metrics_backfill(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill all monthly hit arrays through the latest day with a hit."""
    hits = read_hits(spark, source)
    arrays = Warehouse(spark, warehouse).table(ARRAY_METRICS)
    if end_date := latest_day(hits):
        rebuild_metric(arrays, metric_amounts(hits, SITE_HITS), SITE_HITS, end_date)
    return arrays.read()


@load_job
def array_metrics_add_metric(
    spark: SparkSession,
    source: str,
    metric: str = "distinct_urls",
    as_of: date = AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Add another metric to the stored arrays, without changing the schema or the hit counts.

    If the metric already exists, it is only advanced to ``as_of``.
    """
    hits = read_hits(spark, source)
    arrays = Warehouse(spark, warehouse).table(ARRAY_METRICS)
    for name in (SITE_HITS, metric):
        bootstrap_metric(arrays, metric_amounts(hits, name), name, as_of)
    if loaded_metrics(arrays).get(metric, date.min) < as_of:
        advance_metric(arrays, metric_amounts(hits, metric), metric, Spans.of(as_of))
    return arrays.read()


@load_job
def array_metrics_advance_all(
    spark: SparkSession,
    source: str,
    day: date = date(2023, 1, 18),
    measures: Mapping[str, str] = METRICS,
    start: Mapping[str, date] = FIRST_METRICS,
    warehouse: str | None = None,
) -> DataFrame:
    """Advance each stored metric from its high-water mark to ``day``, and validate array lengths.

    ``measures`` maps each metric to its SQL aggregate over hits per user and day. A new table is
    first bootstrapped with the metrics in ``start``, each through its own date.
    """
    hits = read_hits(spark, source)
    arrays = Warehouse(spark, warehouse).table(ARRAY_METRICS)
    if not arrays.exists:
        initial_arrays = union_all(
            monthly_arrays(
                metric_amounts(hits, metric, measures), "user_id", metric, end_date
            )
            for metric, end_date in start.items()
        )
        history = Coverage.of_history(hits, "date", max(start.values()))
        coverage = {
            metric: history.through(end_date) for metric, end_date in start.items()
        }
        arrays.overwrite(initial_arrays, metric_progress(coverage))
    min_high_water_mark = min(loaded_metrics(arrays).values(), default=day)
    advance_metrics(arrays, hits, Spans.of(day), measures)
    require_full_arrays(arrays, min_high_water_mark)
    return arrays.read()


@load_job
def daily_loads_resume(
    spark: SparkSession,
    source: str,
    first: date = date(2023, 1, 30),
    last: date = date(2023, 2, 2),
    pause_on: date = date(2023, 2, 1),
    warehouse: str | None = None,
) -> DataFrame:
    """Load a date range, pausing and resuming between two writes, and return each user's state.

    The hit arrays for the months of ``first`` and ``last`` are returned as ``<month>_hits``.
    """
    tables = Warehouse(spark, warehouse)
    stop_after = (USERS_CUMULATED.name, pause_on)
    load_days(
        spark, source, tables.folder, first, last, bootstrap=True, stop_after=stop_after
    )
    load_days(spark, source, tables.folder, first, last)

    users = tables.table(USERS_CUMULATED).partition(last).drop("date")
    for month in sorted({first.replace(day=1), last.replace(day=1)}):
        arrays = with_string_ids(tables.table(ARRAY_METRICS).read([[month, SITE_HITS]]))
        hits_col = F.col("metric_array").alias(f"{month:%B}_hits".lower())
        users = users.join(arrays.select("user_id", hits_col), "user_id", "left")
    return users
