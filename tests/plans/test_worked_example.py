"""Tests on two games and four careers, using hand-computed results instead of reference SQL."""

from datetime import date

import pytest

from tallyhouse.plans.games.loads import game_fact_load
from tallyhouse.plans.graph.loads import graph_player_edges_load, graph_vertices_load
from tallyhouse.plans.players.loads import player_scd_incremental
from tests.support import assert_same_rows, write_inputs

POINTS = {
    "ada": {2000: 21, 2001: 20, 2003: 10.5},
    "bo": {2000: 10},
    "cy": {2001: 15, 2002: 12, 2003: 0},
    "di": {2003: None},
}
GAME_COLUMNS = (
    "game_id",
    "game_date_est",
    "home_team_id",
    "visitor_team_id",
    "home_team_wins",
)
GAMES = [(1, date(2024, 1, 1), 10, 20, 1), (2, date(2024, 1, 3), 20, 10, 0)]
LINE_COLUMNS = (
    "game_id",
    "team_id",
    "team_abbreviation",
    "player_id",
    "pts",
    "min",
    "comment",
)
LINES = [
    (1, 10, "AAA", 1, 10, "30:30", None),
    (1, 10, "AAA", 1, 10, "30:30", None),
    (1, 10, "AAA", 2, None, None, "NWT - travel"),
    (1, 20, "BBB", 3, 7, "12:15", None),
    (2, 10, "AAA", 1, 20, "12", None),
    (2, 20, "BBB", 3, 0, None, "DNP - rest"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("example"),
        games=[dict(zip(GAME_COLUMNS, game)) for game in GAMES],
        game_details=[dict(zip(LINE_COLUMNS, line)) for line in LINES],
        player_seasons=[
            {"player_name": name, "season": season, "pts": points}
            for name, points_by_season in POINTS.items()
            for season, points in points_by_season.items()
        ],
    )


def test_player_scd_versions(spark, source):
    assert_same_rows(
        player_scd_incremental(spark, source, season=2003).drop("current_season"),
        [
            ("ada", "star", True, 2000, 2000, "historical"),
            ("ada", "good", True, 2001, 2001, "historical"),
            ("ada", "good", False, 2002, 2002, "closed"),
            ("ada", "average", True, 2003, 2003, "changed"),
            ("bo", "bad", True, 2000, 2000, "historical"),
            ("bo", "bad", False, 2001, 2003, "unchanged"),
            ("cy", "average", True, 2001, 2002, "closed"),
            ("cy", "bad", True, 2003, 2003, "changed"),
            ("di", "bad", True, 2003, 2003, "new"),
        ],
    )


def test_vertices_count_duplicates_and_include_winning_team(spark, source):
    vertices = {
        row[:2]: row.properties for row in graph_vertices_load(spark, source).collect()
    }

    assert (
        vertices["2", "game"] == '{"pts_home":null,"pts_away":null,"winning_team":10}'
    )
    assert vertices["1", "player"] == (
        '{"player_name":null,"number_of_games":3,"total_points":40,"teams":[10]}'
    )


def test_edges_deduplicate_box_score_lines(spark, source):
    assert_same_rows(
        graph_player_edges_load(spark, source).drop("subject_type", "object_type"),
        [
            (
                "2",
                "1",
                "shares_team",
                '{"num_games":1,"subject_points":null,"object_points":10}',
            ),
            (
                "3",
                "1",
                "plays_against",
                '{"num_games":2,"subject_points":7,"object_points":30}',
            ),
            (
                "3",
                "2",
                "plays_against",
                '{"num_games":1,"subject_points":7,"object_points":null}',
            ),
        ],
    )


def test_fact_flags_and_minutes(spark, source):
    flags = ["dim_is_playing_at_home", "dim_did_not_play", "dim_not_with_team"]
    assert_same_rows(
        game_fact_load(spark, source).select(
            "dim_game_id", "dim_player_id", *flags, "m_minutes"
        ),
        [
            (1, 1, True, False, False, 30.5),
            (1, 2, True, False, True, None),
            (1, 3, False, False, False, 12.25),
            (2, 1, False, False, False, 12.0),
            (2, 3, True, True, False, None),
        ],
    )
