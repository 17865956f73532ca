"""Streaming I/O scales with micro-batch size, and target tables survive state loss."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import all_jobs
from tallyhouse.plans.activity.model import ARRAY_METRICS
from tallyhouse.plans.games.loads import load_games
from tallyhouse.plans.games.model import GAME_FACT
from tallyhouse.plans.games.sql import GAME_FACT_LOAD
from tallyhouse.plans.warehouse.upkeep import fold_logs
from tallyhouse.plans.warehouse.views import register_tables
from tallyhouse.sources.changelog import (
    ChangeLog,
    ChangelogSpec,
    first_value_aggregates,
)
from tallyhouse.sources.tables import Table, Warehouse
from tallyhouse.streaming.activity import (
    DAILY_ACTIVE,
    USER_DATELISTS,
    array_metrics_writer,
    daily_active_writer,
    user_datelist_writer,
)
from tallyhouse.streaming.hit_counts import read_current_arrays
from tallyhouse.streaming.replay import read_file_stream
from tests.support import assert_same_rows, data_files, run_sql, write_inputs


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Append (user, day of January) hits to a named stream's input and run one micro-batch."""

    def run(writer, visits, stream="first"):
        rows = [(user, datetime(2023, 1, day)) for user, day in visits]
        hits = spark.createDataFrame(
            rows, "user_id long, event_time timestamp_ntz"
        ).coalesce(1)
        hits.write.parquet(path := str(tmp_path / stream), mode="append")
        sink = writer(
            read_file_stream(spark, path, hits.schema), Warehouse(spark, warehouse)
        )
        sink.option("checkpointLocation", f"{path}-progress").trigger(once=True)
        sink.start().awaitTermination()

    return run


def test_micro_batch_writes_only_users_with_new_dates(spark, warehouse, feed):
    feed(user_datelist_writer, [(user * 7919**3, 5) for user in range(20_000)])
    log = ChangeLog.stored(Warehouse(spark, warehouse), USER_DATELISTS)
    log.register()
    before = data_files(warehouse)
    sample_ids = [user * 7919**3 for user in range(0, 20_000, 1000)]

    feed(user_datelist_writer, [(user, 2) for user in sample_ids] + [(7919**3, 5)])
    after = data_files(warehouse)
    old_size, new_size = (
        sum(size for size, _ in files.values()) for files in (before, after)
    )
    assert before.items() < after.items() and new_size - old_size < 0.05 * old_size
    active_dates = [date(2023, 1, 5), date(2023, 1, 2)]
    expected_changes = [
        (str(user), active_dates, active_dates[0], 2) for user in sample_ids
    ]
    assert_same_rows(log.table.partition(2), expected_changes)

    feed(user_datelist_writer, [(0, 3)], stream="after-the-loss")
    (user_row,) = (
        spark.table("default.user_datelists").filter("user_id = '0'").collect()
    )
    assert [day.day for day in user_row.dates_active] == [5, 3, 2]
    assert [row[:2] for row in fold_logs(spark, warehouse).collect()] == [
        (log.spec.name, 20_000)
    ]
    assert log.read().filter("user_id = '0'").collect() == [user_row]


def test_reads_only_partitions_not_covered_by_state(
    spark, warehouse, feed, monkeypatch
):
    original_read, partitions_read = Table.read, []

    def spy_read(table, partitions=None):
        partitions_read.extend(partitions or ())
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_read)
    feed(daily_active_writer, [(1, 20), (1, 20), (2, 21)])
    feed(daily_active_writer, [(1, 20), (2, 20), (1, 1)])
    assert partitions_read == []

    feed(daily_active_writer, [(1, 20), (3, 20), (3, 22)], stream="after-the-loss")
    feed(daily_active_writer, [(3, 20), (4, 20)])
    assert partitions_read == [["2023-01-20"]] * 2
    expected_pairs = [(1, 1), (1, 20), (2, 20), (3, 20), (4, 20), (2, 21), (3, 22)]
    actual_df = Warehouse(spark, warehouse).stored(DAILY_ACTIVE).read()
    assert_same_rows(
        actual_df, [(str(user), date(2023, 1, day)) for user, day in expected_pairs]
    )


def test_deduplicates_after_state_eviction(spark, tmp_path, warehouse, feed):
    short_ttl_writer = partial(daily_active_writer, memory=timedelta(milliseconds=1))
    for user in (1, 2, 3):
        feed(short_ttl_writer, [(user, 5)])
    state_df = spark.read.format("statestore").load(str(tmp_path / "first-progress"))
    assert "1" not in {row.key.user_id for row in state_df.collect()}

    feed(short_ttl_writer, [(1, 5), (4, 5)])
    actual_df = Warehouse(spark, warehouse).stored(DAILY_ACTIVE).read()
    assert_same_rows(actual_df.select("user_id"), list(zip("1234")))


def test_compaction_skips_base_partition_until_deltas_are_large(spark, warehouse):
    spec = ChangelogSpec(
        "tallies", {"id": "bigint", "n": "bigint"}, ["id"], {"n": "sum(n)"}
    )
    log = ChangeLog(spec, Warehouse(spark, warehouse).table(spec.table), max_turns=2)
    log.append(spark.range(100).withColumn("n", F.lit(1)))
    base_files = data_files(warehouse)

    for batch_size, expected_partitions in [(2, 2), (3, 2), (50, 1)]:
        log.append(spark.range(batch_size).withColumn("n", F.lit(1)))
        assert len(log.table.partitions) == expected_partitions
        assert (base_files.items() < data_files(warehouse).items()) == (
            expected_partitions == 2
        )
    assert_same_rows(
        log.read(), [(n, 1 + (n < 2) + (n < 3) + (n < 50)) for n in range(100)]
    )


def test_upsert_preserves_first_value_columns_and_updates_others(spark, warehouse):
    columns = {"id": "int", "born": "int", "score": "int"}
    spec = ChangelogSpec("scores", columns, ["id"], first_value_aggregates("born"))
    log = ChangeLog.open(Warehouse(spark, warehouse), spec)
    for values in ("(1, 1, 1), (2, NULL, 1)", "(2, 2, NULL), (3, 2, 2)"):
        log.append(spark.sql(f"VALUES {values}").toDF(*columns))
    assert_same_rows(log.read(), [(1, 1, 1), (2, None, None), (3, 2, 2)])


def test_small_batches_are_buffered_until_upsert_threshold(spark, warehouse, feed):
    writer = partial(array_metrics_writer, hold_back=0.05)
    tables = Warehouse(spark, warehouse)

    def get_totals(df):
        return df.selectExpr(
            "count(*)", "sum(metric_array[0])", "sum(metric_array[1])"
        ).first()

    feed(writer, [(user, 1) for user in range(2000)])
    files_before = data_files(f"{warehouse}/array_metrics")
    feed(writer, [(0, 2), (1999, 2), (2000, 1)])
    assert data_files(f"{warehouse}/array_metrics") == files_before
    assert get_totals(read_current_arrays(tables)) == (2001, 2001, 2)

    feed(writer, [(user, 2) for user in range(100)])
    assert get_totals(tables.stored(ARRAY_METRICS).read()) == (2001, 2001, 102)
    assert get_totals(read_current_arrays(tables)) == (2001, 2001, 102)


def test_batch_and_streaming_loads_share_fact_table_and_views(
    spark, tmp_path, warehouse
):
    def make_row(game_id, player_id, comment, assists):
        keys = {"game_id": game_id, "team_id": 1, "player_id": player_id}
        return keys | {"comment": comment, "pts": 10, "ast": assists}

    games = [
        {"game_id": n, "game_date_est": date(2023, 1, 1), "season": n} for n in (1, 2)
    ]
    batch_rows = [
        make_row(1, 1, "b", 9),
        make_row(2, 1, "b", 9),
        make_row(2, 2, "b", 9),
    ]
    stream_rows = [
        make_row(1, 1, "a", 1),
        make_row(2, 1, "c", 1),
        make_row(2, 3, None, 1),
    ]
    batch_source, stream_source, combined_source = (
        write_inputs(tmp_path / str(index), games=games, game_details=rows)
        for index, rows in enumerate(
            [batch_rows, stream_rows, batch_rows + stream_rows]
        )
    )
    load_games(spark, batch_source, warehouse, season=1)
    reader = spark.newSession()
    register_tables(reader, warehouse)
    assert_same_rows(reader.table("player_totals"), [(1, 10)])
    load_games(spark, batch_source, warehouse)
    assert_same_rows(reader.table("player_totals"), [(1, 20), (2, 10)])

    fact_df = all_jobs()["stream_game_fact_upsert"](spark, stream_source, 1, warehouse)
    assert_same_rows(fact_df, run_sql(combined_source, GAME_FACT_LOAD)[1])
    df = reader.table(GAME_FACT.name).select(
        "dim_game_id", "dim_player_id", "m_ast", "load_no"
    )
    assert_same_rows(df, [(1, 1, 9, 1), (2, 1, 1, 2), (2, 2, 9, 2), (2, 3, 1, 3)])
    all_jobs()["game_fact_load"](spark, stream_source, warehouse=warehouse)
    assert_same_rows(reader.table("player_totals"), [(1, 20), (3, 10)])
