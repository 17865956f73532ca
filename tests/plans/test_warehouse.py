"""Tests for a fully built warehouse: table contents, reports and subsequent incremental loads."""

import shutil
from datetime import date

import pytest

from tallyhouse.catalog import all_jobs
from tallyhouse.operators.quality import DataQualityError
from tallyhouse.plans.activity.loads import load_days
from tallyhouse.plans.activity.sql import ARRAY_METRICS_BACKFILL
from tallyhouse.plans.games.sql import GAME_FACT_LOAD
from tallyhouse.plans.players.loads import load_seasons
from tallyhouse.plans.warehouse.build import build_warehouse
from tallyhouse.plans.warehouse.sql import TABLE_CONTENTS
from tallyhouse.plans.warehouse.views import register_views
from tallyhouse.sources.tables import LoadOrderError
from tests.awkward_inputs import generate_edge_case_inputs
from tests.support import (
    assert_same_rows,
    data_files,
    run_sql,
    get_reference_sql,
    write_inputs,
)

LAST_SEASON, LAST_DAY = 2022, date(2023, 1, 31)


@pytest.fixture(scope="module")
def built(spark, awkward_source, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("built"))
    build_warehouse(spark, awkward_source, warehouse_dir, LAST_SEASON, LAST_DAY)
    return warehouse_dir


def test_failed_build_leaves_all_tables_unchanged(
    spark, awkward_source, built, tmp_path
):
    duplicate_source = write_inputs(
        tmp_path, games=generate_edge_case_inputs()["games"][:1] * 2
    )
    with pytest.raises(DataQualityError, match="vertices"):
        build_warehouse(spark, duplicate_source, built, LAST_SEASON, LAST_DAY)

    register_views(spark, built)
    for table_name, sql in TABLE_CONTENTS.items():
        assert_same_rows(spark.table(table_name), run_sql(awkward_source, sql)[1])


def test_incremental_loads_resume_from_relocated_warehouse(
    spark, awkward_source, built, warehouse
):
    shutil.copytree(built, warehouse)

    assert (
        len(load_days(spark, awkward_source, warehouse, LAST_DAY, date(2023, 2, 1)))
        == 2
    )
    assert len(load_seasons(spark, awkward_source, warehouse, LAST_SEASON, 2023)) == 2
    audit_df = all_jobs()["array_length_audit"](
        spark, awkward_source, warehouse=warehouse
    )
    assert [
        row.array_length for row in audit_df.filter("month(month_start) = 2").collect()
    ] == [1]


@pytest.mark.parametrize(
    "name",
    [
        "player_first_last_ratio",
        "player_history_unnest",
        "player_absence_report",
        "player_season_shooting",
        "player_efficiency_ratings",
        "player_rolling_form",
        "shared_fact_rollups",
        "top_scoring_lines_preview",
        "game_lines_by_scd_version",
        "graph_neighbour_report",
        "graph_dangling_ends",
        "user_activity_flags",
        "user_activity_streaks",
        "active_days_histogram",
    ],
)
def test_reports_read_the_stored_tables(spark, awkward_source, built, warehouse, name):
    report = all_jobs()[name]
    actual_df = report(spark, awkward_source, warehouse=built)

    assert_same_rows(actual_df, run_sql(awkward_source, get_reference_sql(report))[1])
    with pytest.raises(LoadOrderError):
        report(spark, awkward_source, warehouse=warehouse)


def test_published_tables_are_externally_readable_and_drop_deletes_data_files(
    spark, awkward_source, warehouse
):
    stats = all_jobs()["warehouse_publish"](
        spark, awkward_source, warehouse=warehouse
    ).collect()
    sql_by_table = TABLE_CONTENTS | {
        "array_metrics": ARRAY_METRICS_BACKFILL,
        "player_totals": f"SELECT DISTINCT dim_player_id FROM ({GAME_FACT_LOAD})",
    }

    assert len({row[:2] for row in stats}) == len(stats) == 8
    for stage, table_name, count_by_name, count_by_path, size in stats:
        expected_count = len(run_sql(awkward_source, sql_by_table[table_name])[1])
        if (stage, table_name) == ("maintained", "players"):
            assert (count_by_name, count_by_path, size) == (None, 0, 0)
        elif table_name == "player_totals":
            assert (count_by_name, count_by_path, size) == (expected_count, None, None)
        else:
            assert count_by_name == count_by_path == expected_count and size > 0
    retained_bytes = sum(
        row.stored_bytes or 0 for row in stats if row.stage == "maintained"
    )
    assert retained_bytes == sum(size for size, _ in data_files(warehouse).values())
