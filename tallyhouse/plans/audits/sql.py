"""DuckDB SQL implementations of the audits."""

from tallyhouse.plans.activity.sql import date_spine
from tallyhouse.plans.games.sql import LINE_POINTS

GAME_DETAIL_DUPLICATES = """
SELECT game_id, team_id, player_id, count(*) AS row_count,
       count(DISTINCT game_details) AS distinct_versions
FROM game_details GROUP BY game_id, team_id, player_id HAVING count(*) > 1
"""


def _key_check(name: str, key: str, relation: str | None = None) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    return f"""
    SELECT '{name}' AS check_name, count(*) AS row_count,
           count(*) FILTER (NOT complete) AS null_key_rows,
           count(*) FILTER (complete AND copy = 2) AS repeated_keys,
           count(*) FILTER (complete AND copy > 1) AS surplus_rows,
           null_key_rows + repeated_keys = 0 AS passed
    FROM (
        SELECT {key_not_null} AS complete, row_number() OVER (PARTITION BY {key}) AS copy
        FROM {relation or name}
    )"""


PRIMARY_KEY_AUDIT = " UNION ALL ".join(
    [
        _key_check("player_seasons", "player_name, season"),
        _key_check("teams", "team_id"),
        _key_check("games", "game_id"),
        _key_check("game_details", "game_id, team_id, player_id"),
        _key_check("web_events", "user_id, event_time"),
        _key_check(
            "fact_by_date",
            "game_date_est, team_id, player_id",
            f"(WITH {LINE_POINTS} FROM lines JOIN games USING (game_id))",
        ),
    ]
)

START_POSITION_ENUM_AUDIT = """
SELECT start_position AS value, count(*) AS row_count, count(DISTINCT game_id) AS game_count
FROM game_details WHERE start_position NOT IN ('G', 'F', 'C') GROUP BY start_position
"""

ORPHAN_REFERENCE_AUDIT = """
WITH named AS (
    SELECT game_id, home_team_id AS team_id FROM games
    UNION
    SELECT game_id, visitor_team_id FROM games
)
SELECT check_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'detail_without_game' AS check_name, game_id AS missing_id
    FROM game_details ANTI JOIN games USING (game_id)
    UNION ALL
    SELECT 'detail_without_team', team_id FROM game_details ANTI JOIN teams USING (team_id)
    UNION ALL
    SELECT 'game_without_team', team_id FROM named ANTI JOIN teams USING (team_id)
    UNION ALL
    SELECT 'game_without_detail', game_id FROM games ANTI JOIN game_details USING (game_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
"""

BOX_SCORE_RECONCILIATION = f"""
WITH {LINE_POINTS},
sides AS (
    SELECT game_id, 'home' AS side, home_team_id AS team_id, pts_home AS recorded_points FROM games
    UNION ALL
    SELECT game_id, 'away', visitor_team_id, pts_away FROM games
)
SELECT game_id, side, team_id, recorded_points, sum(pts)::BIGINT AS line_points,
       CASE WHEN recorded_points IS NULL THEN 'no_score'
            WHEN line_points IS NULL THEN 'no_lines'
            ELSE if(recorded_points = line_points, 'match', 'mismatch') END AS status
FROM sides LEFT JOIN lines USING (game_id, team_id)
GROUP BY game_id, side, team_id, recorded_points
"""

BOX_SCORE_RULE_AUDIT = """
WITH rules(position, rule) AS (
    VALUES (1, 'field_goals_were_attempted'), (2, 'three_pointers_were_attempted'),
           (3, 'free_throws_were_attempted'), (4, 'three_pointers_are_field_goals'),
           (5, 'rebounds_add_up'), (6, 'points_add_up')
),
verdicts AS (
    SELECT unnest(range(1, 7)) AS position,
           unnest([fgm > fga, fg3m > fg3a, ftm > fta, fg3m > fgm, reb <> oreb + dreb,
                   pts <> 2 * (fgm - fg3m) + 3 * fg3m + ftm]) AS failed
    FROM game_details
)
SELECT rule, count(failed) AS checked_rows, count(*) FILTER (failed) AS failed_rows
FROM rules LEFT JOIN verdicts USING (position) GROUP BY rule
"""

EVENT_TIME_BOUNDS = """
SELECT host, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM web_events GROUP BY host
"""

EVENT_CALENDAR_COVERAGE = f"""
SELECT date, count(event_time) AS hits, count(event_time) - count(user_id) AS anonymous_hits,
       count(DISTINCT user_id) AS active_users,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM (SELECT {date_spine("min(event_time)::DATE", "max(event_time)::DATE")} AS date FROM web_events)
LEFT JOIN web_events ON event_time::DATE = date
GROUP BY date
"""

EVENT_ARRIVAL_LAG = """
SELECT DISTINCT days_late, count(*) OVER (PARTITION BY days_late) AS hits,
       cume_dist() OVER (ORDER BY days_late) AS share_arrived
FROM (SELECT (received_at::DATE - event_time::DATE)::INT AS days_late FROM web_events)
WHERE days_late IS NOT NULL
"""

DAILY_VOLUME_AUDIT = f"""
WITH counted AS (
    SELECT host, event_time::DATE AS day, count(*) AS hits
    FROM web_events WHERE event_time IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT host, {date_spine("min(day)", "(SELECT max(day) FROM counted)")} AS date
    FROM counted GROUP BY host
),
days AS (
    SELECT calendar.*, coalesce(hits, 0) AS hits
    FROM calendar
    LEFT JOIN counted ON calendar.host IS NOT DISTINCT FROM counted.host AND day = date
)
SELECT now.host, now.date, now.hits, avg(earlier.hits) AS expected_hits,
       abs(now.hits - expected_hits) > expected_hits / 2 AS is_unusual
FROM days AS now
LEFT JOIN days AS earlier
  ON earlier.host IS NOT DISTINCT FROM now.host AND now.date - earlier.date IN (7, 14, 21, 28)
GROUP BY now.host, now.date, now.hits
"""
