"""DuckDB reference queries that compute each stream's expected result from its full input."""

from tallyhouse.plans.activity.sql import DAILY, arrays_through
from tallyhouse.plans.games.sql import GAME_FACT_LOAD, LINES, dedup_subquery
from tallyhouse.plans.graph.sql import TEAMMATES

STREAM_DAILY_SITE_HITS = """
SELECT user_id, event_time::DATE AS date, count(*) AS site_hits
FROM web_events
WHERE user_id IS NOT NULL AND received_at::DATE < event_time::DATE + 2
GROUP BY ALL
"""

STREAM_DAILY_ACTIVE = f"""
WITH {DAILY} SELECT user_id::VARCHAR AS user_id, day AS date_active FROM daily
"""

STREAM_USER_DATELIST = f"""
WITH {DAILY}
SELECT user_id::VARCHAR AS user_id, list(day ORDER BY day DESC) AS dates_active,
       max(day) AS last_active
FROM daily GROUP BY user_id
"""

USER_DATELIST_STREAM_HANDOVER = STREAM_USER_DATELIST

STREAM_ARRAY_METRICS_UPSERT = f"WITH {DAILY} {arrays_through('last_day(month_start)')}"

STREAM_GAME_FACT_UPSERT = GAME_FACT_LOAD

STREAM_TEAMMATE_EDGES = f"""
WITH {TEAMMATES}
SELECT src AS subject_id, dst AS object_id, weight AS num_games FROM arcs WHERE src > dst
"""

GAME_FACT_STREAM_HANDOVER = f"""
WITH {LINES},
provisional AS {dedup_subquery("game_details", "game_id, team_id, player_id", ("pts",), least=True)},
loads AS (
    SELECT game_id,
           1 + (game_date_est >= '2021-10-01')::INT + (game_date_est >= '2023-01-01')::INT
               AS load_no
    FROM games
),
stored AS (
    SELECT unnest(if(load_no = 1, [1, 2, 3], [3])) AS after_load, player_id, load_no, pts, ast
    FROM lines JOIN loads USING (game_id)
    UNION ALL
    SELECT 2, player_id, load_no, pts, ast
    FROM provisional JOIN loads USING (game_id) WHERE load_no = 2
)
SELECT after_load, player_id, load_no, count(*) AS line_count, sum(pts)::BIGINT AS total_points,
       sum(ast)::BIGINT AS total_assists,
       (sum(sum(pts)) OVER (PARTITION BY after_load, player_id))::BIGINT AS view_points
FROM stored
GROUP BY after_load, player_id, load_no
"""
