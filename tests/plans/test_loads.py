"""Tests for warehouse loads: idempotency, resuming, rejected loads and preserving unrelated data."""

from datetime import date

import pytest

from tallyhouse.catalog import all_jobs
from tallyhouse.plans.activity import sql as activity_sql
from tallyhouse.plans.activity.loads import load_days
from tallyhouse.plans.activity.model import ARRAY_METRICS, USERS_CUMULATED
from tallyhouse.plans.graph.model import EDGES, VERTICES
from tallyhouse.plans.ingest.api import REJECTED_RESPONSES, fetch_and_store_responses
from tallyhouse.plans.ingest.logs import REJECTED_LINES
from tallyhouse.plans.players import sql as players_sql
from tallyhouse.plans.players.loads import load_seasons
from tallyhouse.plans.players.model import PLAYER_SCD, PLAYERS
from tallyhouse.plans.warehouse.sql import TABLE_CONTENTS
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import LoadOrderError, Warehouse
from tests.awkward_inputs import LOG_LINES, generate_edge_case_inputs
from tests.support import assert_same_rows, data_files, run_sql, write_inputs

JOBS = all_jobs()


@pytest.fixture
def run(spark, awkward_source, warehouse):
    return lambda name, **options: JOBS[name](
        spark, awkward_source, warehouse=warehouse, **options
    )


@pytest.fixture
def stored(spark, warehouse):
    return lambda spec: Warehouse(spark, warehouse).table(spec)


@pytest.fixture
def expected(awkward_source):
    return lambda sql: run_sql(awkward_source, sql)[1]


def test_loads_are_idempotent(spark, awkward_source, tmp_path):
    def make_rerun_check(name):
        def check_rerun():
            first_run_rows = JOBS[name](
                spark, awkward_source, warehouse=tmp_path / name
            ).collect()
            assert_same_rows(
                JOBS[name](spark, awkward_source, warehouse=tmp_path / name),
                first_run_rows,
            )

        return check_rerun

    job_names = [
        "players_cumulate_recency",
        "players_snapshot_backfill",
        "player_scd_incremental",
        "player_scd_restatement",
        "graph_player_edges_load",
        "game_fact_load",
        "users_cumulated_daily_load",
        "array_metrics_daily_upsert",
        "array_metrics_add_metric",
        "event_log_ingest",
        "events_sorted_partitioned_write",
        "season_partition_maintenance",
        "array_metrics_advance_all",
        "fact_reports_refresh",
        "game_fact_incremental_load",
        "hit_fact_load",
        "players_history_restatement",
        "user_sessions_load",
    ]
    run_concurrently(spark, *map(make_rerun_check, job_names))


def test_incremental_load_reads_only_previous_snapshot_and_current_season(
    spark, run, stored, expected, tmp_path, warehouse
):
    run("players_cumulate_active", season=2000)
    previous_snapshot = stored(PLAYERS).partition(2000).collect()
    season_rows = [
        row
        for row in generate_edge_case_inputs()["player_seasons"]
        if row["season"] == 2001
    ]
    source = write_inputs(tmp_path / "2001", player_seasons=season_rows)

    snapshot_df = JOBS["players_cumulate_active"](spark, source, warehouse=warehouse)

    assert_same_rows(snapshot_df, expected(players_sql.PLAYERS_CUMULATE_ACTIVE))
    assert_same_rows(stored(PLAYERS).partition(2000), previous_snapshot)


def test_season_loads_resume_after_interruption(
    spark, awkward_source, warehouse, stored, expected
):
    def load(**options):
        return load_seasons(spark, awkward_source, warehouse, 2021, 2022, **options)

    with pytest.raises(LoadOrderError, match="2020"):
        load()
    assert load(bootstrap=True, stop_after=("players", 2021)) == [("players", 2021)]
    assert load() == [("player_scd", 2021), ("players", 2022), ("player_scd", 2022)]

    files_before = data_files(warehouse)
    assert load(bootstrap=True) == [] and data_files(warehouse) == files_before
    assert_same_rows(
        stored(PLAYER_SCD).partition(2022), expected(players_sql.PLAYER_SCD_BACKFILL)
    )


def test_daily_loads_resume_after_interruption(
    spark, awkward_source, warehouse, stored
):
    start_date = date(2023, 1, 31)
    end_date = date(2023, 2, 1)

    def load(**options):
        return load_days(
            spark, awkward_source, warehouse, start_date, end_date, **options
        )

    with pytest.raises(LoadOrderError, match="2023-01-30"):
        load()
    assert len(load(bootstrap=True, stop_after=("users_cumulated", end_date))) == 3
    prior_month_files = set(stored(ARRAY_METRICS).read().inputFiles())

    assert load() == [("array_metrics", end_date)]
    assert load() == []
    assert prior_month_files < set(stored(ARRAY_METRICS).read().inputFiles())


def test_late_hit_merge_matches_rebuild_and_is_idempotent(run, stored, expected):
    assert run("late_events_restatement").count() > 0
    assert run("late_events_restatement").isEmpty()

    expected_date_lists = expected(activity_sql.USERS_CUMULATED_DAILY_LOAD)
    assert_same_rows(stored(USERS_CUMULATED).read(), expected_date_lists)
    assert_same_rows(
        stored(ARRAY_METRICS).read(), expected(TABLE_CONTENTS["array_metrics"])
    )


def test_late_hit_merge_fails_when_later_days_are_loaded(run):
    run("array_metrics_backfill")
    with pytest.raises(LoadOrderError, match="later days"):
        run("late_events_restatement")


def test_graph_loads_preserve_other_vertex_and_edge_types(run, stored, expected):
    run("graph_vertices_load", types=("game", "team"))
    run("graph_vertices_load", types=("player",))
    run("graph_membership_edges_load")
    run("graph_player_edges_load")

    assert_same_rows(stored(VERTICES).read(), expected(TABLE_CONTENTS["vertices"]))
    assert_same_rows(stored(EDGES).read(), expected(TABLE_CONTENTS["edges"]))


def test_absence_flags_can_be_null_when_comment_is_missing(run):
    nullable_df = materialize(run("game_fact_load", null_flags=True))
    default_df = run("game_fact_load")
    flag_columns = ["dim_did_not_play", "dim_did_not_dress", "dim_not_with_team"]

    assert not nullable_df.filter("dim_did_not_play IS NULL").isEmpty()
    assert_same_rows(nullable_df.fillna(False, flag_columns), default_df)


@pytest.mark.parametrize("game", [1, 2])
def test_duplicate_keys_are_counted_with_or_without_matching_game(
    spark, tmp_path, caplog, game
):
    lines = [
        {"game_id": 1, "team_id": 1, "player_id": player_id}
        for player_id in (1, 1, 1, 2, 2, 3)
    ]
    games = [{"game_id": game, "game_date_est": date(2023, 1, 1)}]
    with caplog.at_level("INFO", "tallyhouse"):
        JOBS["game_fact_load"](
            spark, write_inputs(tmp_path, game_details=lines, games=games)
        )
    assert "2 keys of game_details repeat" in caplog.text


def test_api_upsert_is_idempotent(run):
    first_run_df = materialize(run("games_upsert_from_api"))
    rerun_df = run("games_upsert_from_api")

    assert {row.action for row in first_run_df.collect()} == {
        "kept",
        "updated",
        "inserted",
    }
    assert_same_rows(rerun_df.drop("action"), first_run_df.drop("action"))


def test_quarantine_tables_preserve_raw_text(run, stored):
    run("event_log_ingest")
    run("api_box_scores_flatten")

    rejected_lines = stored(REJECTED_LINES).read().collect()
    assert rejected_lines and all(
        line.raw_line == LOG_LINES[line.line_id] for line in rejected_lines
    )
    rejected_responses = {
        (row.reject_reason, row.body)
        for row in stored(REJECTED_RESPONSES).read().collect()
    }
    assert {reason for reason, _ in rejected_responses} == {
        "no_reply",
        "bad_status",
        "bad_body",
    }
    assert ("bad_body", "<html>") in rejected_responses


def test_refetch_skips_successfully_fetched_pages(spark, warehouse):
    def fetch_with_failure(request):
        return 404 if request["response_id"] == 1 else 200, "first"

    pages_df = spark.range(3).toDF("response_id")
    fetch_and_store_responses(
        pages_df.filter("response_id < 2"), fetch_with_failure, warehouse
    )
    responses_df = fetch_and_store_responses(
        pages_df, lambda _: (200, "second"), warehouse
    )

    bodies_df = responses_df.select("response_id", "body")
    assert_same_rows(bodies_df, [(0, "first"), (1, "second"), (2, "second")])
