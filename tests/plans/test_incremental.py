"""Incremental loads into an existing warehouse: delta-only sources, gaps and corrections."""

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from tallyhouse.catalog import all_jobs
from tallyhouse.operators.cumulative import cumulate_step
from tallyhouse.plans.activity.journeys import REJECTED_HITS
from tallyhouse.plans.activity.loads import load_days
from tallyhouse.plans.games.loads import load_games
from tallyhouse.plans.games.sql import GAME_FACT_LOAD
from tallyhouse.plans.ingest.api import REJECTED_RESPONSES
from tallyhouse.plans.players.model import CAREER, PLAYERS, read_seasons
from tallyhouse.sources.tables import LoadOrderError, Warehouse
from tests.support import (
    assert_same_rows,
    data_files,
    get_physical_plan,
    run_sql,
    write_inputs,
)

JOBS = all_jobs()
DECEMBER = date(2022, 12, 1)
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


def make_hit(user_id, event_date, received=None, url="/"):
    event_time = event_date and datetime.fromisoformat(event_date)
    received_at = datetime.fromisoformat(received or event_date)
    return {
        "user_id": Decimal(user_id),
        "event_time": event_time,
        "received_at": received_at,
        "url": url,
    }


def season(name, year, points):
    return {"player_name": name, "season": year, "pts": points, "country": "Stead"}


EARLY_HITS = [
    make_hit(1, "2022-12-30"),
    make_hit(1, "2023-01-02"),
    make_hit(2, "2023-01-16"),
]
EARLY_SEASONS = [season("ada", 2020, 5), season("bo", 2021, 16)]


@pytest.fixture
def source(tmp_path):
    source_ids = count()
    return lambda **tables: write_inputs(
        tmp_path / f"source{next(source_ids)}", **tables
    )


@pytest.fixture
def run(spark, warehouse):
    return lambda name, source_dir, *args: JOBS[name](
        spark, source_dir, *args, warehouse=warehouse
    )


def test_array_metrics_preserve_history_across_skipped_days(run, source, warehouse):
    job_name = "array_metrics_daily_upsert"
    run(job_name, source(web_events=EARLY_HITS), date(2023, 1, 16))
    december_files = data_files(f"{warehouse}/array_metrics/month_start=2022-12-01")
    run(job_name, source(web_events=[make_hit(3, "2023-01-18")]), date(2023, 1, 18))
    metrics_df = run(
        job_name, source(web_events=[make_hit(2, "2023-02-02")]), date(2023, 2, 2)
    )

    actual = [
        (*row[:2], len(row[3]), row[3].index(1) + 1, sum(row[3]))
        for row in metrics_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            (1, DECEMBER, 31, 30, 1.0),
            (1, JANUARY, 31, 2, 1.0),
            (2, JANUARY, 31, 16, 1.0),
            (3, JANUARY, 31, 18, 1.0),
            (2, FEBRUARY, 2, 2, 1.0),
        ],
    )
    assert december_files and december_files.items() < data_files(warehouse).items()


def test_date_lists_preserve_users_across_skipped_days(run, source):
    job_name = "users_cumulated_daily_load"
    run(job_name, source(web_events=EARLY_HITS), date(2023, 1, 16))
    users = run(
        job_name, source(web_events=[make_hit(2, "2023-01-18")]), date(2023, 1, 18)
    ).collect()

    active_days = {row.user_id: [day.day for day in row.dates_active] for row in users}
    assert active_days == {"1": [2, 30], "2": [18, 16]}
    with pytest.raises(LoadOrderError):
        run(job_name, source(), date(2023, 1, 5))

    run(job_name, source(web_events=[make_hit(2, "2023-01-17")]), date(2023, 1, 17))
    latest = run(job_name, source(), date(2023, 1, 19)).filter("user_id = '2'").first()
    assert [day.day for day in latest.dates_active] == [18, 17, 16]


def test_all_stored_metrics_are_advanced_and_audited(spark, run, source, warehouse):
    initial_source = source(web_events=EARLY_HITS)
    run("array_metrics_add_metric", initial_source, "distinct_urls", date(2023, 1, 15))
    run("array_metrics_daily_upsert", initial_source, date(2023, 1, 16))
    assert_same_rows(
        run("array_length_audit", initial_source),
        [(DECEMBER, 31, 2), (JANUARY, 15, 1), (JANUARY, 16, 2)],
    )

    load_days(
        spark,
        initial_source,
        warehouse,
        date(2023, 1, 17),
        date(2023, 1, 17),
        bootstrap=True,
    )
    assert_same_rows(
        run("array_length_audit", initial_source), [(DECEMBER, 31, 2), (JANUARY, 17, 4)]
    )


def test_advancing_custom_metric_requires_its_aggregate_expression(run, source):
    job_name = "array_metrics_advance_all"
    measures = {"longest_url": "max(length(url))"}
    initial_source = source(web_events=[make_hit(1, "2023-01-01")])
    run(job_name, initial_source, JANUARY, measures, {"longest_url": JANUARY})
    incremental_source = source(web_events=[make_hit(1, "2023-01-03", url="/abc")])
    with pytest.raises(LoadOrderError, match="longest_url"):
        run(job_name, incremental_source, date(2023, 1, 3))
    assert run(
        job_name, incremental_source, date(2023, 1, 3), measures
    ).first().metric_array == [1, 0, 4]


def test_players_are_carried_forward_across_skipped_season(
    spark, run, source, warehouse
):
    run("player_scd_incremental", source(player_seasons=EARLY_SEASONS), 2021)
    incremental_source = source(player_seasons=[season("cy", 2023, 30)])
    versions_df = run("player_scd_incremental", incremental_source, 2023).filter(
        "end_season = 2023"
    )
    assert_same_rows(
        versions_df.select("player_name", "scoring_class", "start_season"),
        [("ada", "bad", 2021), ("bo", "good", 2022), ("cy", "star", 2023)],
    )
    assert run("players_cumulate_active", source(), 2025).count() == 3

    snapshot_df = Warehouse(spark, warehouse).stored(PLAYERS).partition(2022)
    next_snapshot_df = cumulate_step(
        snapshot_df, read_seasons(spark, incremental_source), CAREER, 2023
    )
    assert (
        "Exchange"
        not in get_physical_plan(next_snapshot_df).partition("Bucketed: true")[0]
    )


def test_snapshot_bootstrap_rejects_source_missing_scd_history(run, source):
    run("player_scd_backfill", source(player_seasons=EARLY_SEASONS), 2021)
    with pytest.raises(LoadOrderError, match="lacks old seasons"):
        run(
            "player_scd_incremental",
            source(player_seasons=[season("cy", 2022, 30)]),
            2022,
        )


def test_restatement_persists_after_next_season_load(spark, run, source):
    corrected_rows = [season("ada", 2020, 25), season("new", 2019, 11)]
    corrections = [
        row | {"correction_id": index} for index, row in enumerate(corrected_rows)
    ]
    raw_source = source(player_seasons=EARLY_SEASONS, season_corrections=corrections)
    run("player_scd_restatement", raw_source, 2022)

    incremental_df = run("player_scd_incremental", raw_source, 2023).drop("branch")
    corrected_source = source(player_seasons=[*corrected_rows, EARLY_SEASONS[1]])
    assert_same_rows(
        incremental_df, JOBS["player_scd_backfill"](spark, corrected_source, 2023)
    )


def test_lookup_is_read_only_and_mixed_attribute_modes_are_rejected(
    run, source, warehouse
):
    seasons_source = source(player_seasons=EARLY_SEASONS)
    with pytest.raises(LoadOrderError):
        run("players_snapshot_lookup", seasons_source, 2021)
    run("players_cumulate_recency", seasons_source, 2021)
    files_before = data_files(warehouse)

    assert run("players_snapshot_lookup", source(), 2021).count() == 2
    with pytest.raises(LoadOrderError, match="newest"):
        run("players_cumulate_active", seasons_source, 2022)
    assert data_files(warehouse) == files_before == data_files(f"{warehouse}/players")


def test_event_append_preserves_existing_days_and_is_idempotent(run, source, warehouse):
    job_name = "events_append_and_compact"
    run(job_name, source(web_events=EARLY_HITS))
    incremental_source = source(
        web_events=[make_hit(3, "2023-01-02", "2023-01-16")] * 2
        + [make_hit(3, "2023-01-20")]
    )
    daily_counts = {
        date(2022, 12, 30): 1,
        date(2023, 1, 2): 3,
        date(2023, 1, 16): 1,
        date(2023, 1, 20): 1,
    }

    assert_same_rows(
        run(job_name, incremental_source),
        [(day, n, n == 3) for day, n in daily_counts.items()],
    )
    files_before = data_files(warehouse)
    assert_same_rows(
        run(job_name, incremental_source),
        [(day, n, False) for day, n in daily_counts.items()],
    )
    assert data_files(warehouse) == files_before


def test_hit_load_deduplicates_across_loads_and_quarantines_invalid_rows(
    spark, run, source, warehouse
):
    null_time_hits = [make_hit(1, None, "2023-01-03")] * 2
    run(
        "hit_fact_load",
        source(web_events=[make_hit(1, "2023-01-02")] * 2 + null_time_hits),
    )
    duplicate_source = source(web_events=[make_hit(1, "2023-01-02", "2023-03-01")])
    (fact_row,) = run("hit_fact_load", duplicate_source).collect()

    assert (fact_row.m_deliveries, fact_row.first_received_at) == (
        3,
        datetime(2023, 1, 2),
    )
    rejected_df = Warehouse(spark, warehouse).stored(REJECTED_HITS).read()
    assert [row.reject_reason for row in rejected_df.collect()] == ["no_event_time"] * 2


def test_two_partial_fact_loads_match_full_load(
    spark, awkward_source, source, warehouse
):
    load_games(spark, awkward_source, warehouse, season=2021)
    season_files = data_files(warehouse)
    load_games(spark, awkward_source, warehouse)
    fact_df = load_games(spark, source(), warehouse)

    assert_same_rows(
        fact_df.drop("load_no"), run_sql(awkward_source, GAME_FACT_LOAD)[1]
    )
    loads_df = fact_df.select("dim_season", "load_no").distinct()
    assert_same_rows(loads_df, [(2021, 1), (2022, 2), (None, 2)])
    assert (
        len(data_files(warehouse)) == 3
        and season_files.items() < data_files(warehouse).items()
    )


def test_responses_exceeding_spark_json_parser_limits_are_fully_parsed(
    spark, run, source, warehouse
):
    def make_response(response_id, body_suffix):
        lines = [
            {"pts": 7, "player_name": "Žed", "min": 31},
            {"pts": "7", "player_id": 7.0},
            None,
        ]
        game = {
            "game_id": response_id,
            "game_date_est": "2023-01-05",
            "pts_home": 2**31,
            "lines": lines,
        }
        body = json.dumps({"games": [game]})[:-1] + body_suffix + "}"
        return {
            "response_id": response_id,
            "fetched_at": datetime.max,
            "http_status": 200,
            "body": body,
        }

    body_suffixes = [
        "",
        ',"x":1,"x":2',
        f',"x":{"9" * 1200}',
        f',"x":"{"y" * 21_000_000}"',
        ',"x":NaN',
    ]
    api_source = source(
        api_responses=[make_response(*case) for case in enumerate(body_suffixes)]
    )

    lines_df = run("api_box_scores_flatten", api_source).drop(
        "response_id", "game_no", "team_id"
    )
    expected_lines = [(1, None, "Žed", "31", 7), (2, *[None] * 4), (3, *[None] * 4)]
    assert_same_rows(
        lines_df,
        [
            (line_no, game_id, *rest)
            for game_id in range(4)
            for line_no, *rest in expected_lines
        ],
    )
    games_df = run("games_upsert_from_api", api_source).select(
        "game_id", "game_date_est", "pts_home"
    )
    assert_same_rows(
        games_df, [(game_id, date(2023, 1, 5), None) for game_id in range(4)]
    )
    rejected_df = Warehouse(spark, warehouse).stored(REJECTED_RESPONSES).read()
    assert_same_rows(
        rejected_df.select("response_id", "reject_reason"), [(4, "bad_body")]
    )
