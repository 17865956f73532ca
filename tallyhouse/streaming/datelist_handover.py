"""Migrate the user date lists from daily batch loads to a stream without replaying all history.

The stream's view unions all date lists of a user, so history is backfilled as one more commit and
never passes through the state store. Batch loads and the stream may overlap, because dates present
in both are deduplicated.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.functions.arrays import concat_arrays
from tallyhouse.plans.activity.model import USERS_CUMULATED, to_dated_hits
from tallyhouse.plans.activity.steps import ONE_DAY, bootstrap_datelists
from tallyhouse.scratch import materialize_and_count
from tallyhouse.sources.changelog import ChangeLog
from tallyhouse.sources.coverage import get_coverage, list_snapshot_periods
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.activity import USER_DATELISTS, user_datelist_writer
from tallyhouse.streaming.replay import DELIVERY_COUNT, assign_delivery_by_time, replay


def adopt_datelists(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill the stream's date lists with dates found only in the latest daily snapshot.

    Run this while the stream is stopped, either before its first start or after repairing the
    snapshots. Only missing dates are written, so the operation is idempotent.
    """
    tables = Warehouse(spark, warehouse)
    dates_active = F.col("dates_active")
    users_table = tables.stored(USERS_CUMULATED)
    changelog = ChangeLog.open(tables, USER_DATELISTS)
    streamed_df = changelog.read().select("user_id", dates_active.alias("streamed"))
    joined_df = users_table.read(zip(list_snapshot_periods(users_table)[-1:])).join(
        streamed_df, "user_id", "left"
    )
    missing_dates = F.array_except(
        dates_active, concat_arrays(F.col("streamed"))
    ).alias("dates_active")
    missing_df = joined_df.select("user_id", missing_dates).filter(
        F.size(dates_active) > 0
    )
    backfill_df, row_count = materialize_and_count(missing_df)
    if row_count:
        changelog.append(
            backfill_df.withColumn("last_active", F.array_max(dates_active))
        )
    return changelog.read()


@load_job
def user_datelist_stream_handover(
    spark: SparkSession,
    source: str,
    cutoff: date = date(2023, 2, 1),
    deliveries: int = DELIVERY_COUNT,
    warehouse: str | None = None,
) -> DataFrame:
    """Bootstrap the date list stream from the latest daily snapshot instead of the full history.

    An empty table is first seeded with the snapshot for the day before ``cutoff``, built from the
    rows received by then. The stream processes everything a snapshot may be missing: late-arriving
    hits and days that the snapshot does not cover.
    """
    events_df = read_source(spark, source, "web_events").select(
        "user_id", "event_time", "received_at"
    )
    tables = Warehouse(spark, warehouse)
    event_date = F.to_date("event_time")
    users_table = tables.table(USERS_CUMULATED)
    received_date = F.to_date("received_at")
    bootstrap_datelists(
        users_table,
        to_dated_hits(events_df.filter(received_date < cutoff)),
        cutoff - ONE_DAY,
    )
    adopt_datelists(spark, tables.folder)

    remaining_df = events_df.filter(
        (received_date > event_date)
        | ~get_coverage(users_table).filled.holds(event_date)
    )
    delivery = assign_delivery_by_time(remaining_df, "received_at", deliveries)
    replay(
        remaining_df,
        delivery,
        tables,
        USER_DATELISTS.name,
        user_datelist_writer,
        idle_batches=False,
    )
    return ChangeLog.stored(tables, USER_DATELISTS).read()
