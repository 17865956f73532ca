"""Streaming jobs over page hits."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.catalog import load_job
from tallyhouse.operators.layout import cluster_for_write
from tallyhouse.operators.rows import upsert
from tallyhouse.plans.activity.model import (
    ARRAY_METRICS,
    to_dated_hits,
    with_string_ids,
)
from tallyhouse.sources.changelog import ChangeLog, ChangelogSpec
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import TableSpec, Warehouse
from tallyhouse.streaming.hit_counts import HitCounter, read_current_arrays
from tallyhouse.streaming.replay import (
    DELIVERY_COUNT,
    Writer,
    assign_delivery_by_time,
    replay,
)
from tallyhouse.streaming.sightings import DEDUP_WINDOW, deduplicate_stream
from tallyhouse.streaming.sinks import ORIGIN_COLUMN, batch_writer
from tallyhouse.streaming.windows import aggregate_daily_with_lateness

# One row per user and event date, plus one for each earlier date on which its hits were received.
DAILY_SITE_HITS = TableSpec(
    name="daily_site_hits",
    columns={
        "user_id": "decimal(38,0)",
        "date": "date",
        "counted_on": "date",
        "site_hits": "bigint",
    },
    key=("user_id", "date", "counted_on"),
    partition_by=("date",),
)

DAILY_ACTIVE = TableSpec(
    name="daily_active",
    columns={"user_id": "string", "date_active": "date"},
    key=("user_id", "date_active"),
    partition_by=("date_active",),
)

USER_DATELISTS = ChangelogSpec(
    name="user_datelists",
    columns={"user_id": "string", "dates_active": "array<date>", "last_active": "date"},
    key=("user_id",),
    combined={
        "dates_active": "sort_array(array_distinct(flatten(collect_list(dates_active))), false)",
        "last_active": "max(last_active)",
    },
)


def daily_site_hits_writer(
    events: DataFrame, warehouse: Warehouse, delay_days: int = 1
) -> DataStreamWriter:
    """Count hits per user and day as they arrive, accepting hits up to ``delay_days`` late.

    Counts for open days are stored in the checkpoint, so a new checkpoint needs their hits replayed.
    """
    table = warehouse.table(DAILY_SITE_HITS)
    hit_count = F.count("*").alias("site_hits")
    counts_df = aggregate_daily_with_lateness(
        to_dated_hits(events), "user_id", "received_at", hit_count, delay_days
    )

    return batch_writer(
        counts_df,
        warehouse,
        DAILY_SITE_HITS.name,
        prepare=lambda batch_df: batch_df,
        store=lambda changes: table.merge(
            changes, partial(upsert, keys=DAILY_SITE_HITS.key)
        ),
    ).outputMode("update")


def _deduplicate_user_days(events: DataFrame, memory: timedelta) -> DataFrame:
    return deduplicate_stream(
        with_string_ids(to_dated_hits(events)).select("user_id", "date"), memory
    )


def daily_active_writer(
    events: DataFrame, warehouse: Warehouse, memory: timedelta = DEDUP_WINDOW
) -> DataStreamWriter:
    """Append each (user, day) pair exactly once, regardless of how late its hits arrive.

    A day stays *open* for the ``memory`` duration after this stream first writes it. While open, all
    its pairs are in the state store, so deduplication needs no table read. Pairs for other stored
    days are anti-joined against the table, as are all pairs after a crash or with a new checkpoint.
    """
    table = warehouse.table(DAILY_ACTIVE)
    ttl_seconds = memory.total_seconds()

    def append_new_user_days(batch_df: DataFrame) -> None:
        metadata_df = batch_df.selectExpr(
            "string(date_active)", ORIGIN_COLUMN, "unix_millis(seen_at) / 1000"
        )
        if not (metadata_rows := metadata_df.distinct().collect()):
            return
        days, (_, origin, now) = [day for day, *_ in metadata_rows], metadata_rows[0]
        query_id, batch_id = origin.split("/")
        stream_key = [query_id, ttl_seconds]
        bookmarks = table.progress
        is_state_in_sync = bookmarks.get("stream") == stream_key and bookmarks[
            "batch"
        ] < int(batch_id)
        previous_expiries = bookmarks["open_days"] if is_state_in_sync else {}
        expiry_by_day = {
            day: expiry for day, expiry in previous_expiries.items() if now < expiry
        }
        expiry_by_day |= {
            day: now + ttl_seconds for day in days if not table.has_partition(day)
        }
        if closed_partitions := [[day] for day in days if day not in expiry_by_day]:
            batch_df = batch_df.join(
                table.read(closed_partitions), list(DAILY_ACTIVE.key), "left_anti"
            )
        progress = {
            "stream": stream_key,
            "batch": int(batch_id),
            "open_days": expiry_by_day,
        }
        table.append(cluster_for_write(batch_df, DAILY_ACTIVE.partition_by), progress)

    user_days_df = _deduplicate_user_days(events, memory).withColumnRenamed(
        "date", "date_active"
    )
    return batch_writer(
        user_days_df,
        warehouse,
        DAILY_ACTIVE.name,
        lambda batch_df: batch_df,
        append_new_user_days,
    )


def user_datelist_writer(
    events: DataFrame, warehouse: Warehouse, memory: timedelta = DEDUP_WINDOW
) -> DataStreamWriter:
    """Track each user's active dates in streaming state and append updated lists to a changelog.

    Batches never read or rewrite stored rows. The changelog view unions all of a user's lists, so
    writes are idempotent: neither a replayed batch nor a lost checkpoint changes the result.
    """
    changelog = ChangeLog.open(warehouse, USER_DATELISTS)
    datelists_df = (
        _deduplicate_user_days(events, memory)
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_set("date"), asc=False).alias("dates_active"),
            F.max("date").alias("last_active"),
        )
    )
    writer = batch_writer(
        datelists_df,
        warehouse,
        USER_DATELISTS.name,
        lambda batch_df: batch_df,
        changelog.append,
    )
    return writer.outputMode("update")


def array_metrics_writer(
    events: DataFrame, warehouse: Warehouse, hold_back: float = 0.0
) -> DataStreamWriter:
    """Add each file's hits to the monthly arrays exactly once, even with a new checkpoint.

    Hit counts loaded by a batch job are rejected, because the stream could double-count them.
    Batches that change less than the ``hold_back`` fraction of a month's arrays are deferred to a
    later batch. Until then they are only visible through ``read_current_arrays``.
    """

    def count_hits(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(ORIGIN_COLUMN, "user_id", "date").agg(
            F.count("*").alias("value")
        )

    counter = HitCounter(warehouse, hold_back)
    return batch_writer(
        to_dated_hits(events), warehouse, ARRAY_METRICS.name, count_hits, counter.add
    )


def _replay_into_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str | None,
    name: str,
    writer: Writer,
    deliveries: int,
    idle_batches: bool = False,
) -> Warehouse:
    events = read_source(spark, source, "web_events").select(
        "user_id", "event_time", "received_at"
    )
    tables = Warehouse(spark, warehouse)
    delivery = assign_delivery_by_time(events, "received_at", deliveries)
    replay(events, delivery, tables, name, writer, idle_batches)
    return tables


@load_job
def stream_daily_site_hits(
    spark: SparkSession,
    source: str,
    delay_days: int = 1,
    deliveries: int = DELIVERY_COUNT,
    warehouse: str | None = None,
) -> DataFrame:
    """Count hits per user and day from a stream, finalizing each day after the allowed lateness."""
    writer = partial(daily_site_hits_writer, delay_days=delay_days)
    name = DAILY_SITE_HITS.name
    tables = _replay_into_warehouse(
        spark, source, warehouse, name, writer, deliveries, idle_batches=True
    )
    counts_df = tables.table(DAILY_SITE_HITS).read()
    return counts_df.groupBy("user_id", "date").agg(
        F.sum("site_hits").alias("site_hits")
    )


@load_job
def stream_daily_active(
    spark: SparkSession,
    source: str,
    deliveries: int = DELIVERY_COUNT,
    warehouse: str | None = None,
) -> DataFrame:
    """Emit one row per user and active day from a stream, including arbitrarily late hits."""
    tables = _replay_into_warehouse(
        spark, source, warehouse, DAILY_ACTIVE.name, daily_active_writer, deliveries
    )
    return tables.table(DAILY_ACTIVE).read()


@load_job
def stream_user_datelist(
    spark: SparkSession,
    source: str,
    deliveries: int = DELIVERY_COUNT,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain each user's sorted list of active dates from a stream, including late arrivals."""
    name = USER_DATELISTS.name
    tables = _replay_into_warehouse(
        spark, source, warehouse, name, user_datelist_writer, deliveries
    )
    return ChangeLog.stored(tables, USER_DATELISTS).read()


@load_job
def stream_array_metrics_upsert(
    spark: SparkSession,
    source: str,
    deliveries: int = DELIVERY_COUNT,
    hold_back: float = 0.0,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain the monthly hit arrays from a stream, applying each batch exactly once."""
    writer = partial(array_metrics_writer, hold_back=hold_back)
    tables = _replay_into_warehouse(
        spark, source, warehouse, ARRAY_METRICS.name, writer, deliveries
    )
    return read_current_arrays(tables)
