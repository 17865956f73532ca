"""Tests for table rebucketing and sort order selection."""

import random
from dataclasses import replace
from operator import attrgetter

import pyarrow.parquet as pq
import pytest

from tallyhouse.filesystem import FileSystem
from tallyhouse.operators.quality import DataQualityError, require_same_rows
from tallyhouse.plans.players.loads import load_seasons
from tallyhouse.plans.players.model import PLAYER_SCD, PLAYERS, read_seasons
from tallyhouse.plans.players.steps import backfill_snapshots, backfill_versions
from tallyhouse.plans.tuning.buckets import compute_snapshot_stats
from tallyhouse.plans.tuning.sorting import auto_sorted_write, write_sorted
from tallyhouse.plans.tuning.storage import bucketed_game_join
from tallyhouse.plans.warehouse.upkeep import rebucket_table
from tallyhouse.sources.bucketed import (
    BUCKET_BYTES_SETTING,
    BucketSpec,
    coalescing_buckets,
    bucket_count_for_size,
)
from tallyhouse.sources.tables import TableSpec, Warehouse
from tests.support import (
    assert_same_rows,
    data_files,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

SORT_POSITION_KEY = attrgetter("sort_position")


@pytest.fixture
def players(spark, awkward_source, warehouse):
    table = Warehouse(spark, warehouse).table(replace(PLAYERS, buckets=4))
    backfill_snapshots(
        table, read_seasons(spark, awkward_source).filter("season > 2018"), 2021
    )
    return table


def test_tables_with_different_bucket_counts_join_without_shuffle(
    spark, awkward_source, warehouse, players
):
    scd = Warehouse(spark, warehouse).table(PLAYER_SCD)
    expected_rows = players.read().collect()
    backfill_versions(
        scd, read_seasons(spark, awkward_source).filter("season > 2018"), 2021
    )
    rebucket_table(spark, warehouse, "player_scd", 8, "player_name")

    for num_buckets in (4, 32, 1):
        assert players.rebucket(BucketSpec("player_name", num_buckets)) == (
            num_buckets != 4
        )
        assert_same_rows(players.read(), expected_rows)
        with players.bucketed() as snapshots_df, coalescing_buckets(
            spark, num_buckets, 8
        ):
            stats_df = compute_snapshot_stats(snapshots_df, scd.partition(2021))
            _, join_node, child_plan = get_physical_plan(stats_df).partition(
                "SortMergeJoin"
            )
            assert (
                join_node and "Coalesced" in child_plan and "Exchange" not in child_plan
            )
            assert sum(row.players for row in stats_df.collect()) == len(expected_rows)

    load_seasons(spark, awkward_source, warehouse, 2022, 2022)
    assert (players.buckets.count, scd.buckets.count) == (1, 8)
    assert len(players.partition(2022).inputFiles()) == 1


def test_interrupted_rebucket_preserves_rows(spark, warehouse, players, monkeypatch):
    expected_rows = players.read().collect()
    original_move = FileSystem.move

    def fail_on_move_to_table(fs, source, target):
        if target == players.folder.path:
            raise RuntimeError("power cut")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(FileSystem, "move", fail_on_move_to_table)
        rebucket_table(spark, warehouse, "players", bucket_bytes=500)
    assert_same_rows(Warehouse(spark, warehouse).stored(PLAYERS).read(), expected_rows)

    reopened = Warehouse(spark, warehouse).table(PLAYERS)
    assert reopened.buckets.count > 4 and reopened.progress["attributes"] == "first"
    assert_same_rows(reopened.read(), expected_rows)


def test_bucketed_game_join_supports_different_bucket_counts(spark, awkward_source):
    totals_df = bucketed_game_join(spark, awkward_source, buckets=2, line_buckets=16)
    assert_same_rows(
        totals_df, run_sql(awkward_source, get_reference_sql(bucketed_game_join))[1]
    )


def test_bucket_counts_are_powers_of_two():
    assert [bucket_count_for_size(size, 10) for size in (0, 10, 11, 40, 41)] == [
        1,
        1,
        2,
        4,
        8,
    ]
    with pytest.raises(ValueError, match="power of two"):
        BucketSpec("player_name", 12)


def test_sort_order_prefers_correlated_column_over_lower_cardinality(spark, warehouse):
    rng = random.Random(4)
    samples = [(n, rng.randrange(5), rng.randrange(12)) for n in range(20_000)]
    countries = [None, "", "x"]
    rows = [
        (n, size, f"town {town}", countries[town % 3], {"n": 1})
        for n, size, town in samples
    ]
    columns = ["id", "si.ze", "to`wn", "land", "tags"]
    df = spark.createDataFrame(
        rows, "a long, b int, c string, d string, e map<string, int>"
    )
    report_df = write_sorted(
        df.coalesce(2).toDF(*columns), Warehouse(spark, warehouse), "places"
    )

    *prefix_stats, id_stats, tags_stats = report_df.orderBy(
        report_df.sort_position.asc_nulls_last()
    ).collect()
    assert [row[:3] for row in prefix_stats] == [
        ("land", 1, 3),
        ("to`wn", 2, 12),
        ("si.ze", 3, 60),
    ]
    assert id_stats[:2] == ("id", 4) and tags_stats[:4] == ("tags", None, None, 20_000)
    assert tags_stats.sorted_bytes == sum(
        size for size, _ in data_files(warehouse).values()
    )
    assert tags_stats.bytes_saved == tags_stats.unsorted_bytes - tags_stats.sorted_bytes


def test_sort_keys_have_near_minimal_prefix_cardinality_and_files_are_sorted(
    spark, small_source, warehouse
):
    auto_sorted_write(spark, small_source, ("teams",), warehouse=warehouse)
    table_names = ("teams", "player_seasons", "web_events")
    report = auto_sorted_write(
        spark, small_source, table_names, warehouse=warehouse
    ).collect()

    for name in table_names:
        columns, sort_keys = (
            pq.read_table(f"{small_source}/{name}.parquet").to_pydict(),
            [],
        )
        column_stats = [row for row in report if row.table_name == name]
        sort_key_stats = sorted(
            filter(SORT_POSITION_KEY, column_stats), key=SORT_POSITION_KEY
        )
        for row in sort_key_stats:
            candidates = columns.keys() - sort_keys
            distinct_counts = {
                col: len(set(zip(*map(columns.get, [*sort_keys, col]))))
                for col in candidates
            }
            sort_keys.append(row.column_name)
            assert (
                distinct_counts[row.column_name] <= min(distinct_counts.values()) * 1.05
            )
            assert row.prefix_distinct == pytest.approx(
                distinct_counts[row.column_name], rel=0.03
            )
            is_last = row.prefix_distinct > row.row_count / 2 or len(candidates) == 1
            assert is_last == (row == sort_key_stats[-1])
        paths = data_files(f"{warehouse}/{name}_sorted")
        arrow_tables = [pq.read_table(path, columns=sort_keys) for path in paths]
        assert (
            len(column_stats) == len(columns)
            and sum(map(len, arrow_tables)) == column_stats[0].row_count
        )
        for arrow_table in arrow_tables:
            sort_order = [(column, "ascending") for column in sort_keys]
            assert arrow_table == arrow_table.sort_by(
                sort_order, null_placement="at_start"
            )


def test_partition_columns_sort_first_and_smaller_unsorted_copy_is_kept(
    spark, warehouse
):
    columns = [
        "int(id / 10000) AS day",
        "int(id / 10000) * 7 AS label",
        "hash(id) & 31 AS dice",
    ]
    # Sorting by `dice` breaks up the long runs of repeated values in these two columns.
    columns += ["int(id / 50) AS minute", "int(id / 25) AS half"]
    df = spark.range(50_000, numPartitions=1).selectExpr(*columns)
    tables = Warehouse(spark, warehouse)
    report_df = write_sorted(
        df, tables, "ticks", partition_by=["day"], only_if_smaller=True
    )

    sort_key_stats = report_df.dropna().orderBy("sort_position").collect()
    assert [row.column_name for row in sort_key_stats] == ["label", "dice", "minute"]
    assert sort_key_stats[0].bytes_saved < 0
    file_sizes = [size for size, _ in data_files(warehouse).values()]
    assert len(file_sizes) == 5 and sum(file_sizes) == sort_key_stats[0].unsorted_bytes


def test_require_same_rows_detects_duplicate_and_nested_null_differences(spark):
    df = spark.sql("VALUES (array(1, NULL)), (array(1, NULL)), (array(2))")
    assert require_same_rows(df, df.repartition(2), "differs") == 3
    for modified_df in (df.distinct(), df.selectExpr("reverse(col1)")):
        with pytest.raises(DataQualityError, match="differs"):
            require_same_rows(df, modified_df, "differs")


def test_initial_load_derives_bucket_count_from_largest_partition(spark, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(BUCKET_BYTES_SETTING, 150_000)
    spec = TableSpec(
        "draws", {"key": "bigint", "day": "int"}, ("key",), ("day",), bucket_by="key"
    )
    tables = Warehouse(session, warehouse)
    auto_table = tables.table(spec)
    fixed_table = tables.table(replace(spec, name="fixed", buckets=2))
    # Hashes do not compress, so the larger partition takes a little over 800,000 bytes.
    df = session.range(160_000).selectExpr(
        "xxhash64(id) AS key", "int(id < 100000) AS day"
    )
    for table in (auto_table, fixed_table):
        table.replace_partitions(df)
        require_same_rows(df, table.read(), "rows have changed")
    assert (auto_table.buckets.count, fixed_table.buckets.count) == (8, 2)
    assert len(auto_table.partition(1).inputFiles()) == 8 and not data_files(
        f"{warehouse}/_staging"
    )

    session.conf.set(BUCKET_BYTES_SETTING, 10_000)
    auto_table.overwrite(df)
    assert auto_table.buckets.count == 8
