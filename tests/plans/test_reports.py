"""Tests for behavior beyond row equality: ordering, parameters, strict modes, plans and files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import all_jobs
from tallyhouse.functions.measures import PythonMeasure
from tallyhouse.operators.quality import DataQualityError
from tallyhouse.plans.games.sql import LINE_POINTS
from tallyhouse.plans.tuning.sql import BUCKETED_GAME_JOIN
from tallyhouse.plans.tuning.storage import (
    BUCKETED_GAMES,
    BUCKETED_LINES,
    EVENT_SORT_ORDER,
    EVENTS_BY_DAY,
)
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Warehouse
from tests.support import assert_same_rows, data_files, get_physical_plan, run_sql

JOBS = all_jobs()


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("player_first_last_ratio", lambda row: (row[-1] is not None, -(row[-1] or 0))),
        ("player_absence_report", lambda row: -row.bail_pct),
        (
            "player_change_streaks",
            lambda row: (row.player_name.encode(), row.current_season),
        ),
    ],
)
def test_reports_are_sorted(spark, awkward_source, name, order):
    sort_keys = [order(row) for row in JOBS[name](spark, awkward_source).collect()]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "name",
    [
        "primary_key_audit",
        "start_position_enum_audit",
        "orphan_reference_audit",
        "box_score_rule_audit",
    ],
)
def test_strict_audits_raise_only_on_violations(
    spark, awkward_source, empty_source, name
):
    JOBS[name](spark, empty_source, strict=True)
    with pytest.raises(DataQualityError):
        JOBS[name](spark, awkward_source, strict=True)


def test_player_lookup_matches_exact_name(spark, awkward_source):
    result_df = JOBS["players_snapshot_lookup"](
        spark, awkward_source, 2023, None, "ada"
    )
    assert [row.player_name for row in result_df.collect()] == ["ada"]


def test_custom_measure_is_aggregated_by_player(spark, awkward_source):
    half_points = PythonMeasure(lambda lines: lines["pts"] / 2, ["pts"], "double")
    sql = f"WITH {LINE_POINTS} SELECT player_id, sum(pts) / 2 FROM lines GROUP BY ALL"

    df = JOBS["custom_measure_by_player"](spark, awkward_source, half_points)

    assert_same_rows(
        df.select("player_id", "measure_total"), run_sql(awkward_source, sql)[1]
    )


def test_activity_reports_push_down_date_filter_and_prune_columns(
    spark, small_source, capsys
):
    JOBS["user_activity_flags"](spark, small_source).explain("formatted")
    plan = capsys.readouterr().out

    assert "LessThan(event_time,2023-02-01T00:00)" in plan
    assert "ReadSchema: struct<user_id:decimal(38,0),event_time:timestamp_ntz>" in plan


@pytest.mark.parametrize("buckets", [1, 16])
def test_bucketed_join_avoids_shuffle(spark, awkward_source, buckets):
    joined_df = JOBS["bucketed_game_join"](spark, awkward_source, buckets)

    assert "Exchange" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, run_sql(awkward_source, BUCKETED_GAME_JOIN)[1])


def test_bucketing_persists_across_reruns_and_sessions(
    spark, awkward_source, warehouse
):
    for buckets in (2, 4):
        totals_df = JOBS["bucketed_game_join"](
            spark, awkward_source, buckets, "default", warehouse
        )

    session = spark.newSession()
    Warehouse(session, warehouse).stored(BUCKETED_GAMES).register("later_games")
    Warehouse(session, warehouse).stored(BUCKETED_LINES).register("later_lines")
    df = session.table("later_lines").join(
        session.table("later_games").hint("merge"), "game_id"
    )
    assert "Exchange" not in get_physical_plan(df)
    assert df.count() == sum(row.line_count for row in totals_df.collect())


def test_incremental_scd_does_not_recompute_join(spark, awkward_source):
    assert "Join" not in get_physical_plan(
        JOBS["player_scd_incremental"](spark, awkward_source)
    )


def test_all_events_are_written_to_one_sorted_file_per_day(
    spark, awkward_source, warehouse
):
    JOBS["events_sorted_partitioned_write"](spark, awkward_source, warehouse)

    stored_df = (
        Warehouse(spark, warehouse).table(EVENTS_BY_DAY).read().drop("event_date")
    )
    assert_same_rows(stored_df, read_source(spark, awkward_source, "web_events"))
    files = list(data_files(warehouse))
    assert len({file.parent for file in files}) == len(files)
    for file in files:
        rows = pq.ParquetFile(file).read().to_pylist()
        keys = [
            [(row[name] is not None, row[name]) for name in EVENT_SORT_ORDER]
            for row in rows
        ]
        assert keys == sorted(keys)


def _file_sizes(directory, pattern):
    return [
        file.stat().st_size for file in Path(directory).glob(f"{pattern}/*.parquet")
    ]


def test_layout_report_matches_files_on_disk(spark, awkward_source, warehouse):
    report_df = JOBS["file_layout_report"](spark, awkward_source, warehouse)
    sql = "SELECT season, count(*) FROM game_details LEFT JOIN games USING (game_id) GROUP BY ALL"

    expected = []
    for season, row_count in run_sql(awkward_source, sql)[1]:
        sizes = _file_sizes(
            warehouse, f"*/season={season or '__HIVE_DEFAULT_PARTITION__'}"
        )
        expected.append(
            (season, row_count, len(sizes), sum(sizes), min(sizes), max(sizes))
        )
    assert_same_rows(report_df, expected)


def test_size_comparison_matches_files_on_disk(spark, small_source, warehouse):
    report_df = JOBS["sort_order_size_comparison"](spark, small_source, warehouse)
    (counts,) = run_sql(
        small_source, "SELECT count(*), count(DISTINCT user_id) FROM web_events"
    )[1]

    layouts = ("unsorted", "local_sort", "global_sort")
    sizes_by_layout = {
        layout: _file_sizes(warehouse, f"events_{layout}/*") for layout in layouts
    }
    expected = [
        (
            layout,
            *counts,
            len(sizes),
            sum(sizes),
            sum(sizes) / sum(sizes_by_layout["unsorted"]),
        )
        for layout, sizes in sizes_by_layout.items()
    ]
    assert_same_rows(report_df, expected)
