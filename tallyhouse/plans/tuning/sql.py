"""DuckDB SQL equivalents of the tuning jobs, except those that report file metrics."""

from tallyhouse.plans.games.sql import LINE_POINTS
from tallyhouse.plans.players.sql import CORRECTIONS, SEASONS, yearly_states_subquery

USER_SKEW_PROFILE = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id NULLS LAST))::INT AS position, user_id,
       count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
       count(*) / avg(count(*)) OVER () AS times_mean
FROM web_events GROUP BY user_id QUALIFY position <= 20
"""

SKEWED_USER_TOTALS = """
SELECT user_id, count(*) AS hits, count(DISTINCT event_time::DATE) AS active_days,
       count(DISTINCT url) AS distinct_urls,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM web_events GROUP BY user_id
"""

SALTED_HOST_TOTALS = """
SELECT host, count(*) AS hits, count(DISTINCT user_id) AS users,
       max(date_sub('second', event_time, received_at)) AS longest_delay_seconds
FROM web_events GROUP BY host
"""

SKEWED_HIT_ENRICHMENT = """
SELECT user_id, event_time, count(*) OVER per_user AS user_hits,
       min(event_time::DATE) OVER per_user AS first_day,
       (event_time::DATE - first_day)::INT AS tenure_days,
       user_hits * 100 > count(*) OVER () AS is_outlier
FROM web_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW per_user AS (PARTITION BY user_id)
"""

BUCKETED_GAME_JOIN = f"""
WITH {LINE_POINTS}
SELECT game_id, season, count(*) AS line_count,
       (sum(pts) FILTER (team_id = home_team_id))::BIGINT AS home_points,
       (sum(pts) FILTER (team_id = visitor_team_id))::BIGINT AS away_points, max(pts) AS top_points
FROM lines JOIN games USING (game_id) GROUP BY game_id, season
"""

EVENTS_SORTED_PARTITIONED_WRITE = """
SELECT event_time::DATE AS event_date, host, count(*) AS row_count, count(DISTINCT user_id) AS users
FROM web_events GROUP BY ALL
"""

SEASON_PARTITION_MAINTENANCE = f"""
WITH {SEASONS}, {CORRECTIONS}, applied AS (FROM corrections WHERE season = 2021)
SELECT player_name, season, gp, pts, reb, ast
FROM seasons ANTI JOIN applied USING (player_name, season)
WHERE season <= 2022 AND season <> 1996
UNION ALL
SELECT * FROM applied
"""

EVENTS_APPEND_AND_COMPACT = """
SELECT event_time::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT received_at >= '2023-02-01') = 2 AS compacted
FROM web_events GROUP BY ALL
"""

SNAPSHOTS_REBUCKET = f"""
WITH {SEASONS},
years AS (
    SELECT current_season, count(*) FILTER (is_active) OVER career AS played,
           (scoring_class, is_active) IS DISTINCT FROM lag((scoring_class, is_active)) OVER career
               AS starts
    FROM {yearly_states_subquery("seasons")}
    WINDOW career AS (PARTITION BY player_name ORDER BY current_season)
)
SELECT stage, current_season, bucket_count, count(*) AS players,
       sum(played)::BIGINT AS history_entries, count(*) FILTER (starts) AS range_starts
FROM years
JOIN (VALUES ('before', 2021, 4), ('after', 2022, 32)) AS stages(stage, last_season, bucket_count)
    ON current_season <= last_season
GROUP BY ALL
"""
