"""Report tests on a few hits and games, using hand-computed results instead of reference SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.catalog import all_jobs
from tests.support import assert_same_rows, write_inputs


def day(number):
    return date(2023, 1, number)


def at(number, hour=0, minute=0):
    return datetime(2023, 1, number, hour, minute)


HIT_COLUMNS = ("user_id", "host", "url", "event_time", "received_at")
HITS = [
    (Decimal(1), "a", "/", at(1, 9), at(1, 9)),
    (Decimal(1), "a", "/signup", at(1, 9, 30), at(1, 10)),
    (Decimal(1), "a", "/login", at(2, 9), at(2, 9)),
    (Decimal(2), "a", "/", at(1, 23, 50), at(3, 23, 50)),
    (Decimal(2), "b", "/login", at(4, 8), at(4, 8)),
    (Decimal(3), "b", "/signup", at(2, 7), at(2, 7, 1)),
    (None, "a", "/", at(2, 12), at(2, 12)),
    (Decimal(3), "b", "/", None, at(4, 1)),
]
GAME_COLUMNS = (
    "game_id game_date_est season home_team_id visitor_team_id pts_home pts_away home_team_wins"
).split()
GAMES = [
    (1, day(1), 2022, 10, 20, 90, 80, 1),
    (2, day(2), 2022, 20, 10, 70, 75, 0),
    (3, day(3), 2022, 10, 20, 60, None, 0),
    (4, day(4), 2022, 10, 20, None, None, None),
]
LINE_COLUMNS = "game_id team_id team_abbreviation player_id player_name min pts reb fgm fga fta".split()
LINES = [
    (1, 10, "A", 1, "ada", "12", 10, 2, 5, 4, 0),
    (1, 10, "A", 2, "bo", "18", 4, 1, 2, 2, 0),
    (2, 10, "A", 1, "ada", "6:00", 8, 1, 4, 5, 25),
    (2, 20, "B", 2, "bo", "18", 6, 1, 3, 3, 0),
    (3, 20, "B", 2, "bo", None, None, None, None, None, None),
    (9, 20, "B", 3, "cy", None, None, None, None, None, None),
]

EXPECTED = {
    "rolling_active_users": [
        (day(1), 2, 2, 2, 1.0),
        (day(2), 2, 3, 3, 2 / 3),
        (day(3), 0, 3, 3, 0.0),
        (day(4), 1, 3, 3, 1 / 3),
    ],
    "user_growth_accounting": [
        (day(1), 2, 0, 0, 0, 0),
        (day(2), 1, 1, 0, 1, 0),
        (day(3), 0, 0, 0, 2, 1),
        (day(4), 0, 0, 1, 0, 2),
    ],
    "user_retention_cohorts": [
        *[
            (day(1), offset, 2, users, users / 2)
            for offset, users in enumerate([2, 1, 0, 1])
        ],
        *[
            (day(2), offset, 1, users, users / 1)
            for offset, users in enumerate([1, 0, 0])
        ],
    ],
    "user_sessions_load": [
        (1, 1, at(1, 9), at(1, 9, 30), "/", "/signup", 2),
        (1, 2, at(2, 9), at(2, 9), "/login", "/login", 1),
        (2, 1, at(1, 23, 50), at(1, 23, 50), "/", "/", 1),
        (2, 2, at(4, 8), at(4, 8), "/login", "/login", 1),
        (3, 1, at(2, 7), at(2, 7), "/signup", "/signup", 1),
    ],
    "signup_funnel": [
        (day(1), 1, "/", 2, 1.0, 0.0),
        (day(1), 2, "/signup", 1, 0.5, 1800.0),
        (day(1), 3, "/login", 1, 0.5, 86_400.0),
    ],
    "event_time_bounds": [("a", at(1, 9), at(2, 12)), ("b", at(2, 7), at(4, 8))],
    "event_arrival_lag": [(0, 6, 6 / 7), (2, 1, 1.0)],
    "salted_host_totals": [("a", 5, 2, 2 * 86_400), ("b", 3, 2, 60)],
    "host_metric_arrays": [
        ("a", day(1), "site_hits", [3.0, 2.0, 0.0, 0.0]),
        ("a", day(1), "unique_visitors", [2.0, 1.0, 0.0, 0.0]),
        ("b", day(1), "site_hits", [0.0, 1.0, 0.0, 1.0]),
        ("b", day(1), "unique_visitors", [0.0, 1.0, 0.0, 1.0]),
    ],
    "events_append_and_compact": [
        (day(1), 3, True),
        (day(2), 3, False),
        (day(4), 1, False),
        (None, 1, False),
    ],
    "team_season_standings": [
        (10, 2022, 2, 1, 225, 150, 2),
        (20, 2022, 1, 2, 150, 225, 1),
    ],
    "player_team_stints": [
        (1, 10, day(1), day(2)),
        (2, 10, day(1), day(1)),
        (2, 20, day(2), day(3)),
    ],
    "player_efficiency_ratings": [
        (1, 2022, 18.0, 36.0, 6.0, None, 18 / (2 * (9 + 11))),
        (2, 2022, 36.0, 10.0, 2.0, None, 1.0),
    ],
    "box_score_rule_audit": [
        ("field_goals_were_attempted", 4, 1),
        ("three_pointers_were_attempted", 0, 0),
        ("free_throws_were_attempted", 0, 0),
        ("three_pointers_are_field_goals", 0, 0),
        ("rebounds_add_up", 0, 0),
        ("points_add_up", 0, 0),
    ],
    "graph_dangling_ends": [("9", "game", 1), ("20", "team", 2)],
    "graph_outgoing_totals": [
        (2, "shares_team", 1, 4, 10),
        (2, "plays_against", 1, 6, 8),
    ],
}
OPTIONS = {
    "host_metric_arrays": {"as_of": day(4)},
    "events_append_and_compact": {"since": day(3)},
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("worked"),
        web_events=[dict(zip(HIT_COLUMNS, hit)) for hit in HITS],
        games=[dict(zip(GAME_COLUMNS, game)) for game in GAMES],
        game_details=[dict(zip(LINE_COLUMNS, line)) for line in LINES],
        teams=[{"team_id": 10}],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, source, name):
    assert_same_rows(
        all_jobs()[name](spark, source, **OPTIONS.get(name, {})), EXPECTED[name]
    )


def test_host_arrays_include_all_timestamped_hits_by_default(spark, tmp_path):
    february = date(2023, 2, 1)
    february_hits = [
        (Decimal(1), "a", "/", datetime(2023, 2, 1), datetime(2023, 2, 1)),
        (None, None, "/", datetime(2023, 2, 3), datetime(2023, 2, 3)),
    ]
    hits = [dict(zip(HIT_COLUMNS, hit)) for hit in [*HITS, *february_hits]]
    source = write_inputs(tmp_path, web_events=hits)
    rows = all_jobs()["host_metric_arrays"](spark, source).collect()

    total_hits = sum(
        sum(row.metric_array) for row in rows if row.metric_name == "site_hits"
    )
    assert total_hits == sum(hit["event_time"] is not None for hit in hits)
    assert_same_rows(
        [row for row in rows if row.month_start == february],
        [
            ("a", february, "site_hits", [1.0, 0.0, 0.0]),
            ("a", february, "unique_visitors", [1.0, 0.0, 0.0]),
            (None, february, "site_hits", [0.0, 0.0, 1.0]),
            (None, february, "unique_visitors", [0.0, 0.0, 0.0]),
        ],
    )


def test_volume_audit_flags_anomalies_against_same_weekday_baseline(spark, tmp_path):
    sundays = {1: 4, 8: 2, 15: 5}
    hits = [
        {"event_time": at(number)}
        for number, count in sundays.items()
        for _ in range(count)
    ]
    df = all_jobs()["daily_volume_audit"](
        spark, write_inputs(tmp_path, web_events=hits)
    )
    assert_same_rows(
        df.filter("hits > 0 OR is_unusual").select(
            "date", "hits", "expected_hits", "is_unusual"
        ),
        [(day(1), 4, None, None), (day(8), 2, 4.0, False), (day(15), 5, 3.0, True)],
    )


def test_crawl_follows_first_valid_responses_through_cycles_and_merges(
    spark, awkward_source
):
    assert_same_rows(
        all_jobs()["api_crawl_audit"](spark, awkward_source),
        [
            ("p0", 0, "fetched", "p1", 1),
            ("p1", 1, "fetched", "p2", 5),
            ("p2", 2, "fetched", "p3", 1),
            ("p3", 3, "fetched", "p4", 1),
            ("p4", 1, "fetched", "p5", 1),
            ("p5", 2, "fetched", "p2", 1),
            ("side", 0, "fetched", "p4", 1),
            ("to failed", 0, "fetched", "failed", 1),
            ("failed", 1, "failed", None, 4),
            ("to unanswered", 0, "fetched", "unanswered", 1),
            ("unanswered", 1, "unanswered", None, 0),
        ],
    )
