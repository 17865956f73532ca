"""Small raw inputs covering edge cases. All data, including the corrupt text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.sources.raw import BOX_SCORE_COUNTS, PLAYER_ATTRIBUTES, SOURCE_COLUMNS

NAMES = [
    "ada",
    "Ada",
    "ada ",
    "bo",
    "Žed",
    "😀 cy",
    "￮ di",
    'e"d',
    "",
    "fay",
    "gus",
    "hal",
]
POINTS = [None, 0.0, 9.9, 10.0, 10.5, 15.0, 15.1, 20.0, 21.0]
COMMENTS = [
    *[None] * 6,
    *[
        "",
        " ",
        "DNP - rest",
        "dnp",
        "NWT, DND",
        'said "NWT"\\',
        "a\r\nb\n",
        "#é😀",
        "\\N",
        "null",
    ],
]
MINUTES = [
    *["31:05", "31", "31.0:05", "7:5.5"],
    *[None, "", ":30", "12:", "1:2:3", "-5", "٣", "9\n", "1e2"],
]
ATTRIBUTES = [None, None, "", "Sta", "sta", " Sta"]
USERS = [None, 0, 7, 2**63, 2**63 + 1, 10**38 - 1, 10**38 - 2, -3, 44, 45, 46]

LOG_LINES = [
    None,
    "",
    "user_id,event_time,host,url,referrer",
    "1,2023-01-04 10:15:00.250000,h,/a,r",
    "1,2023-01-04 10:15:00.250000,h,/a,r",
    ",2023-01-04 10:15:00,,,",
    '"007","2023-09-24 02:30:00.5", h ,"/a,""b""",""',
    "9" * 38 + ',2024-02-29 23:59:59.999999,é,"line\nbreak",""""',
    '1,2023-01-04 10:15:00,h,"' + 'x,""' * 20_000 + '",r',
    " ",
    ",,,,",
    "1,2023-01-04 10:15:00,h,/a",
    "1,2023-01-04 10:15:00,h,/a,r,extra",
    '1,2023-01-04 10:15:00,h,/a"b,r',
    '1,2023-01-04 10:15:00,h,"/a"b,r',
    '1,2023-01-04 10:15:00,h,/a,"cut',
    f"{'9' * 39},2023-01-04 10:15:00,h,/a,r",
    "-1,2023-01-04 10:15:00,h,/a,r",
    "٣,never,h,/a,r",
    "1 ,2023-01-04 10:15:00,h,/a,r",
    "1,2023-02-29 10:15:00,h,/a,r",
    "1,2023-01-04 24:00:00,h,/a,r",
    "1,2023-01-04 10:15:60,h,/a,r",
    "1,2023-01-04T10:15:00,h,/a,r",
    "1,2023-1-4 10:15:00,h,/a,r",
    "1,2023-01-04 10:15:00.1234567,h,/a,r",
    "1,2023-01-04 10:15:00.,h,/a,r",
    "1,0000-01-04 10:15:00,h,/a,r",
]


def _generate_seasons(rng):
    years = [1995, 1996, 1999, 2000, 2001, 2002, *range(2018, 2024)]
    rows = [
        {
            "player_name": name,
            "season": season,
            "gp": rng.choice([None, 82]),
            "weight": rng.choice([None, 200]),
            **{key: rng.choice(POINTS) for key in ("pts", "reb", "ast")},
            **{key: rng.choice(ATTRIBUTES) for key in PLAYER_ATTRIBUTES},
        }
        for name in NAMES
        for season in rng.sample(years, rng.randint(1, 8))
    ]
    rows += [
        {"player_name": f"since {year}", "season": year}
        for year in (2001, 2021, 2022, 2023)
    ]
    return rows + rng.choices(rows, k=10) + rows[:1] * 40


def _generate_corrections(rng):
    return [
        {
            "correction_id": correction_id,
            "player_name": rng.choice([*NAMES[:6], "unknown"]),
            "season": rng.choice([1990, 2000, 2021, 2021, 2022, 2024]),
            "gp": rng.choice([None, 5]),
            "pts": rng.choice(POINTS),
        }
        for correction_id in rng.sample(range(1000), 30)
    ]


def _generate_teams(rng):
    text_values = [None, "", "AAA", "aaa", 'The "Kettle", Ž', "back\\slash\ttab"]
    return [
        {
            "team_id": team_id,
            "yearfounded": rng.choice([None, 1950]),
            **{
                key: rng.choice(text_values)
                for key in ("abbreviation", "nickname", "city", "arena")
            },
        }
        for team_id in (1, 1, 1, 2, 2, 3, 9)
    ]


def _generate_games(rng):
    return [
        {
            "game_id": game_id,
            "game_date_est": date(2021, 12, 25) + timedelta(days=rng.randrange(9)),
            "season": rng.choice([None, 2021, 2021, 2022, 2022]),
            "home_team_id": rng.choice([None, 1, 1, 1, 2, 4]),
            "visitor_team_id": rng.choice([None, 1, 2, 3, 3, 4]),
            "pts_home": rng.choice([None, 0, 10]),
            "pts_away": rng.choice([None, 0, 10]),
            "home_team_wins": rng.choice([None, 2, 0, 0, 1, 1, 1, 1]),
        }
        for game_id in range(1, 41)
    ]


def _generate_game_details(rng):
    def make_line(game_id, team_id, player_id):
        return {
            "game_id": game_id,
            "team_id": team_id,
            "player_id": player_id,
            "team_abbreviation": rng.choice([None, "AAA", "AAA", "aaa", "BBB"]),
            "player_name": rng.choice([None, *NAMES]),
            "start_position": rng.choice([None, "G", "F", "C", "g", "G ", ""]),
            "comment": rng.choice(COMMENTS),
            "min": rng.choice(MINUTES),
            **{stat: rng.choice([None, *[0, 5, 10] * 4]) for stat in BOX_SCORE_COUNTS},
        }

    player_ids = [-4, 1, 2, 9, 10, 11, 99, 100, 2**40]
    rows = [
        make_line(rng.randint(0, 12), rng.randint(1, 4), rng.choice(player_ids))
        for _ in range(160)
    ]
    rows += [
        make_line(13, team_id, player_id)
        for team_id in (1, 2, 3)
        for player_id in (9, 10)
    ]
    rows += [
        make_line(20 + edge, 1, 500 + edge + endpoint)
        for edge in range(6)
        for endpoint in (0, 1)
    ]
    rows += [make_line(14, 1, 700) | {"pts": None}, make_line(14, 2, 701) | {"pts": 0}]
    rows += [make_line(20, 1, 500) | {"pts": 70}]
    return rows + rng.choices(rows, k=20) + rows[:1] * 90


def _generate_events(rng):
    def make_event(user_id, day_offset):
        event_time = datetime(2023, 1, 1) + timedelta(
            days=day_offset, microseconds=rng.choice([0, -1, 10**10])
        )
        delay = timedelta(hours=rng.choice([0, 0, 0, 0, 1, 24, 47, 48, 900, -30, -900]))
        return {
            "user_id": None if user_id is None else Decimal(user_id),
            "event_time": event_time,
            "received_at": event_time + delay,
            "host": rng.choice([None, "a", "A"]),
            "url": rng.choice([None, None, "", "/é", "/É"]),
            "referrer": rng.choice([None, ""]),
        }

    day_offsets = [
        -110,
        -20,
        -1,
        0,
        1,
        2,
        3,
        4,
        10,
        23,
        24,
        25,
        28,
        29,
        30,
        31,
        32,
        33,
        40,
    ]
    rows = [make_event(rng.choice(USERS), rng.choice(day_offsets)) for _ in range(130)]
    rows += [
        make_event(100, -110),
        make_event(101, -110),
        make_event(101, 12),
        make_event(102, 3.5),
        make_event(103, 32.5),
    ]
    rows += [
        make_event(7, 5) | {"event_time": None},
        make_event(104, 5) | {"event_time": None},
        make_event(None, 45),
    ]
    return rows + rng.choices(rows, k=10) + [make_event(44, 29.5)] * 70


def _generate_responses(rng):
    numbers = [None, 0, 7, 7, 7, -1, "7", 7.0, 7.5, "n/a", True, 2**31, 2**63, [], {}]
    dates = [
        "2022-01-05",
        "2022-01-06",
        "2022-02-30",
        "2022-1-5",
        "2022-01-05 ",
        20220105,
        None,
    ]

    def sample_fields(fields):
        return {key: value for key, value in fields.items() if rng.random() < 0.9}

    def make_line():
        numeric_fields = {
            key: rng.choice(numbers)
            for key in ("player_id", "team_id", "pts", "unknown")
        }
        return sample_fields(
            {
                **numeric_fields,
                "player_name": rng.choice([None, *NAMES]),
                "min": rng.choice(MINUTES),
            }
        )

    def make_game():
        lines = rng.choice(
            [
                [make_line(), None, make_line(), 5],
                [make_line()],
                [make_line()],
                [],
                None,
                make_line(),
                "[]",
            ]
        )
        choices = {"game_id": [1, 2, 3, 77, 78, "2", None], "game_date_est": dates}
        fields = {
            key: rng.choice(choices.get(key, numbers))
            for key in SOURCE_COLUMNS["games"]
        }
        return sample_fields({**fields, "lines": lines})

    def make_body():
        return json.dumps(
            {"games": [make_game(), make_game(), None, [], make_game()]}, indent=1
        )

    valid_body = json.dumps({"games": [make_game() for _ in range(8)], "next": None})
    bodies = [make_body() for _ in range(20)]
    bodies += [
        None,
        "",
        "<html>",
        "null",
        "{}",
        '{"games": {}}',
        '{"games": []}',
        f"[{valid_body}]",
    ]
    bodies += [
        f" \n{valid_body}\n",
        valid_body[:-1],
        valid_body + "x",
        valid_body + valid_body,
        f"{valid_body},1",
        f"{valid_body}]",
    ]
    bodies += [valid_body.replace('"', "'")]
    responses = [(200, body) for body in bodies] + [(503, valid_body), (None, None)]
    return [
        {
            "response_id": response_id,
            "fetched_at": datetime(2022, 2, rng.randint(1, 3)),
            "http_status": status,
            "body": body,
        }
        for response_id, (status, body) in enumerate(responses)
    ]


def _paginated_responses():
    """Return a long pagination chain with a cycle, one that merges into it, and two broken ones."""
    next_links = {f"p{page}": f"p{page + 1}" for page in range(5)} | {
        "p5": "p2",
        "side": "p4",
    }
    next_links |= {
        "to failed": "failed",
        "to unanswered": "unanswered",
        "unrequested": None,
    }
    failures = [
        (None, None),
        (503, '{"next": "p0"}'),
        (200, '{"next": "p0"'),
        (200, "[]"),
    ]
    rows = [(url, *failure) for url in ("p1", "failed") for failure in failures]
    rows += [
        (url, 200, json.dumps({"next": next_url}))
        for url, next_url in next_links.items()
    ]
    rows += [("p1", 200, '{"next": "unrequested"}')]
    return [
        dict(zip(SOURCE_COLUMNS["api_replies"], (index, *row)))
        for index, row in enumerate(rows)
    ]


def generate_edge_case_inputs(seed=0):
    """Generate rows for every raw input. Duplicates of one row form about a third of large ones."""
    rng = random.Random(seed)
    return {
        "player_seasons": _generate_seasons(rng),
        "season_corrections": _generate_corrections(rng),
        "teams": _generate_teams(rng),
        "games": _generate_games(rng),
        "game_details": _generate_game_details(rng),
        "web_events": _generate_events(rng),
        "api_responses": _generate_responses(rng),
        "api_requests": [
            {"request_id": request_id, "url": url}
            for request_id, url in enumerate(
                [None, "p0", "p0", "side", "to failed", "to unanswered"]
            )
        ],
        "api_replies": _paginated_responses(),
        "event_log_lines": [
            {"line_id": line_id, "file_name": "hits.csv", "raw_line": raw_line}
            for line_id, raw_line in enumerate(LOG_LINES)
        ],
    }
