"""Streams recover from failures and produce the same table however the input is batched."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.catalog import all_jobs
from tallyhouse.filesystem import FileSystem
from tallyhouse.plans.activity.model import ARRAY_METRICS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.publishing import TableFolder
from tallyhouse.sources.raw import SOURCE_COLUMNS, to_ddl
from tallyhouse.sources.tables import LoadOrderError, Warehouse
from tallyhouse.streaming.activity import array_metrics_writer, stream_daily_site_hits
from tallyhouse.streaming.replay import read_file_stream
from tests.support import (
    assert_same_rows,
    data_files,
    run_sql,
    get_reference_sql,
    write_inputs,
)

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}


@pytest.mark.parametrize(
    ("name", "fatal_write"),
    [
        *[(name, 2) for name in STREAMING_JOBS if name != "stream_teammate_edges"],
        ("stream_array_metrics_upsert", 3),
        ("stream_teammate_edges", 3),
        ("stream_teammate_edges", 4),
    ],
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_source, warehouse, monkeypatch, name, fatal_write
):
    original_publish, writes = TableFolder.publish, []

    def publish_then_crash(table, *args):
        original_publish(table, *args)
        writes.append(table.path)
        if len(writes) == fatal_write:
            raise RuntimeError("power cut")

    monkeypatch.setattr(TableFolder, "publish", publish_then_crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        STREAMING_JOBS[name](spark, awkward_source, deliveries=2, warehouse=warehouse)
    result = STREAMING_JOBS[name](
        spark, awkward_source, deliveries=2, warehouse=warehouse
    )

    assert_same_rows(
        result, run_sql(awkward_source, get_reference_sql(STREAMING_JOBS[name]))[1]
    )


def test_future_events_do_not_close_days_and_closed_days_are_evicted(
    spark, tmp_path, warehouse
):
    def hit(event_day, received_day):
        event_time = datetime(2023, 1, event_day)
        received_at = datetime(2023, 1, received_day, 23)
        return {
            "user_id": Decimal(1),
            "event_time": event_time,
            "received_at": received_at,
        }

    hits = [hit(1, 1), hit(30, 1), hit(1, 2), hit(1, 3), hit(30, 3), hit(3, 3)]
    source = write_inputs(tmp_path / "hits", web_events=hits)

    counts_df = stream_daily_site_hits(spark, source, warehouse=warehouse).drop(
        "user_id"
    )

    assert_same_rows(
        counts_df, [(date(2023, 1, day), n) for day, n in [(1, 2), (3, 1), (30, 2)]]
    )
    checkpoint_dir = Path(warehouse, "streams", "daily_site_hits", "progress")
    state_df = spark.read.format("statestore").load(str(checkpoint_dir))
    assert {row.key.date.day for row in state_df.collect()} == {3, 30}


def _make_hit(user_id, day=1):
    timestamp = datetime(2023, 1, day, 12)
    return {
        "user_id": Decimal(user_id),
        "event_time": timestamp,
        "received_at": timestamp,
    }


def _make_line(game_id, player_id):
    return {"game_id": game_id, "team_id": 1, "player_id": player_id}


def test_incremental_run_adds_new_rows_without_rewriting_existing_files(
    spark, tmp_path
):
    inputs = {
        "web_events": [_make_hit(1), _make_hit(1), _make_hit(2)],
        "game_details": [_make_line(1, 1), _make_line(1, 2), _make_line(2, 3)],
        "games": [
            {"game_id": game_id, "game_date_est": date(2023, 1, 1)}
            for game_id in (1, 2)
        ],
    }
    old_source = write_inputs(tmp_path / "first", **inputs)
    inputs["web_events"].append(_make_hit(3))
    inputs["game_details"].append(_make_line(2, 4))
    new_source = write_inputs(tmp_path / "second", **inputs)

    def check_job(name):
        STREAMING_JOBS[name](spark, old_source, deliveries=1, warehouse=tmp_path / name)
        files_before = data_files(tmp_path / name)
        result = STREAMING_JOBS[name](
            spark, new_source, deliveries=1, warehouse=tmp_path / name
        )
        assert_same_rows(
            result, run_sql(new_source, get_reference_sql(STREAMING_JOBS[name]))[1]
        )
        assert files_before.items() < data_files(tmp_path / name).items()

    run_concurrently(spark, *[partial(check_job, name) for name in STREAMING_JOBS])


def test_recovers_from_crash_during_first_file_delivery(
    spark, tmp_path, warehouse, monkeypatch
):
    source = write_inputs(tmp_path / "hits", web_events=[_make_hit(1), _make_hit(1)])
    run = partial(
        STREAMING_JOBS["stream_array_metrics_upsert"],
        spark,
        source,
        warehouse=warehouse,
    )

    def crash(*_):
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(FileSystem, "move", crash)
        run()
    assert [row.metric_array[0] for row in run().collect()] == [2]


@pytest.mark.parametrize("from_files", [True, False])
def test_checkpoint_reset_causes_no_data_loss_or_duplicates(
    spark, tmp_path, warehouse, from_files
):
    tables = Warehouse(spark, warehouse)
    schema = to_ddl(SOURCE_COLUMNS["web_events"])
    for day in (1, 2):
        path = str(tmp_path / ("inbox" if from_files else f"inbox{day}"))
        spark.createDataFrame([_make_hit(1, day)], schema).coalesce(1).write.parquet(
            f"{path}/{day}"
        )
        stream_df = read_file_stream(spark, path, schema)
        writer = array_metrics_writer(
            stream_df if from_files else stream_df.drop("origin"), tables
        )
        writer.option("checkpointLocation", str(tmp_path / f"checkpoint{day}"))
        writer.trigger(availableNow=True).start().awaitTermination()
    assert tables.stored(ARRAY_METRICS).read().first().metric_array[:3] == [1, 1, 0]


@pytest.mark.parametrize(
    "jobs",
    [
        ("array_metrics_backfill", "stream_array_metrics_upsert"),
        ("stream_array_metrics_upsert", "array_metrics_daily_upsert"),
    ],
)
def test_rejects_mixing_batch_and_streaming_metric_loads(
    spark, tmp_path, warehouse, jobs
):
    source = write_inputs(tmp_path / "hits", web_events=[_make_hit(1)])
    first, second = (
        partial(all_jobs()[name], spark, source, warehouse=warehouse) for name in jobs
    )
    expected_rows = first().collect()
    with pytest.raises(LoadOrderError):
        second()
    assert_same_rows(
        Warehouse(spark, warehouse).stored(ARRAY_METRICS).read(), expected_rows
    )
