"""Incrementally maintain the activity tables from files batched by ingestion time.

Each file mixes the current day's hits with late and early ones, and contains no complete day. Files
are therefore loaded into the hit fact table first, and the activity tables are computed from it.
This also supports non-additive metrics, such as distinct pages. Regardless of file order or
redelivery, every stored metric and snapshot matches a full rebuild from all rows received.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.functions.dates import month_start
from tallyhouse.plans.activity.gaps import backfill_missing_days
from tallyhouse.plans.activity.journeys import HIT_FACT, HIT_FIELDS, load_hits
from tallyhouse.plans.activity.late import (
    USER_DAY,
    require_complete_days,
    restate_datelists,
    restate_slots,
)
from tallyhouse.plans.activity.model import (
    ARRAY_METRICS,
    AS_OF,
    METRICS,
    SITE_HITS,
    USERS_CUMULATED,
    to_dated_hits,
    latest_day,
    loaded_metrics,
    metric_amounts,
    user_metric,
)
from tallyhouse.plans.activity.steps import (
    ONE_DAY,
    require_measures,
    bootstrap_metric,
    bootstrap_tables,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.coverage import find_periods_with_data, list_snapshot_periods
from tallyhouse.sources.raw import check_sources, read_source
from tallyhouse.sources.tables import LoadOrderError, Table, Warehouse
from tallyhouse.spans import Spans

# Duplicate deliveries of a hit are exploded in blocks of this size to keep array sizes bounded.
BLOCK_COPIES = 2**16


def received_hits(fact: Table) -> DataFrame:
    """Expand fact rows with a non-null user into one row per delivery, with the event ``date``."""
    user_hits = fact.read().filter("user_id IS NOT NULL")
    blocks = user_hits.selectExpr(
        "*", f"explode(sequence(m_deliveries, 1, -{BLOCK_COPIES})) AS rest"
    )
    copies = F.expr(
        f"array_repeat(first_received_at, int(least(rest, {BLOCK_COPIES})))"
    )
    return blocks.select(
        *HIT_FIELDS,
        F.explode(copies).alias("received_at"),
        F.col("dim_event_date").alias("date"),
    )


def _high_water_marks(users: Table, arrays: Table) -> list[date]:
    return [*loaded_metrics(arrays).values(), *list_snapshot_periods(users)[-1:]]


def _restate(
    users: Table,
    arrays: Table,
    hits: DataFrame,
    new_hits: DataFrame,
    measures: Mapping[str, str],
) -> None:
    """Recompute the already loaded user-days in ``new_hits``, reading only the affected days."""
    loaded_days = Spans.through(max(_high_water_marks(users, arrays)))
    affected_keys = materialize(
        new_hits.filter(loaded_days.holds(F.col("date"))).select(USER_DAY).distinct()
    )
    if not (days := find_periods_with_data(affected_keys, "date", loaded_days)):
        return
    hits = hits.filter(days.holds(F.col("date")))
    counts = materialize(user_metric(hits, SITE_HITS))
    require_complete_days(arrays, counts, days, growing=days)
    recounts = counts.join(affected_keys, USER_DAY, "left_semi")
    steps = {
        partial(restate_slots, arrays, hits, recounts, measures): loaded_metrics(
            arrays
        ),
        partial(restate_datelists, users, affected_keys): users.partitions,
    }
    run_concurrently(users.spark, *filter(steps.get, steps))


def ingest_received_events(
    events: DataFrame,
    tables: Warehouse,
    through: date,
    metrics: tuple[str, ...] = (),
    measures: Mapping[str, str] = METRICS,
) -> None:
    """Ingest newly received events into the hit fact table, the metric arrays and the date lists.

    Loaded days are restated, then the tables are advanced to ``through``. Later hits stay in the
    fact table for a future load. New ``metrics`` are bootstrapped from the fact table. To resume an
    interrupted load, rerun it with the same events. Tables that count hits missing from the fact
    table are left unchanged.
    """
    fact, users, arrays = map(tables.table, (HIT_FACT, USERS_CUMULATED, ARRAY_METRICS))
    require_measures(loaded_metrics(arrays) | dict.fromkeys(metrics), measures)
    if (users.exists or arrays.exists) and not fact.exists:
        raise LoadOrderError(
            f"{HIT_FACT.name} has to be loaded with the hits counted so far"
        )
    load_hits(events, tables)
    hits = received_hits(fact)
    if _high_water_marks(users, arrays):
        _restate(users, arrays, hits, to_dated_hits(events), measures)
    bootstrap_tables(users, arrays, metric_amounts(hits, SITE_HITS), through)
    for metric in metrics:
        bootstrap_metric(
            arrays, metric_amounts(hits, metric, measures), metric, through
        )
    if pending_days := Spans.between(
        min(_high_water_marks(users, arrays)) + ONE_DAY, through
    ):
        backfill_missing_days(users, arrays, hits, pending_days, measures)


def _monthly_state(tables: Warehouse) -> DataFrame:
    users = tables.stored(USERS_CUMULATED)
    arrays = tables.stored(ARRAY_METRICS)
    datelists = users.partition(list_snapshot_periods(users)[-1]).withColumnRenamed(
        "user_id", "id"
    )
    dates_in_month = F.filter(
        "dates_active", lambda day: month_start(day) == F.col("month_start")
    )
    joined = arrays.read().join(
        datelists, F.col("user_id").cast("string") == F.col("id"), "left"
    )
    return joined.select(*ARRAY_METRICS.columns, dates_in_month.alias("dates_active"))


def load_receipts(
    spark: SparkSession,
    source: str,
    warehouse: str,
    through: date,
    metrics: tuple[str, ...] = (),
) -> DataFrame:
    """Load newly received hits for any event date, and return each metric's high-water mark."""
    check_sources(spark, source, ["web_events"])
    tables = Warehouse(spark, warehouse)
    ingest_received_events(
        read_source(spark, source, "web_events"), tables, through, metrics
    )
    high_water_marks = loaded_metrics(tables.stored(ARRAY_METRICS))
    return spark.createDataFrame(
        list(high_water_marks.items()), "metric_name string, last_day date"
    )


@load_job
def activity_receipts_load(
    spark: SparkSession,
    source: str,
    cutoff: date | None = None,
    metrics: tuple[str, ...] = ("distinct_urls",),
    warehouse: str | None = None,
) -> DataFrame:
    """Incrementally update the metric arrays and date lists from new hits, including late ones.

    Rows received before ``cutoff`` (default: the latest day with a hit) are loaded as one batch,
    and the rest as a second. Return each stored array with that month's active dates from the
    latest snapshot.
    """
    events = read_source(spark, source, "web_events")
    tables = Warehouse(spark, warehouse)
    end_date = latest_day(to_dated_hits(events)) or AS_OF
    cutoff = cutoff or end_date
    is_before_cutoff = F.to_date("received_at") < cutoff
    ingest_received_events(
        events.filter(is_before_cutoff),
        tables,
        min(cutoff - ONE_DAY, end_date),
        metrics,
    )
    ingest_received_events(events.filter(~is_before_cutoff), tables, end_date, metrics)
    return _monthly_state(tables)
