"""DuckDB SQL implementations of the game jobs."""

from tallyhouse.plans.players.sql import SEASONS, yearly_states_subquery
from tallyhouse.sources.raw import BOX_SCORE_COUNTS, SOURCE_COLUMNS


def dedup_subquery(
    table: str, key: str, order_by: tuple[str, ...] = (), least: bool = False
) -> str:
    """Build a subquery that keeps the greatest row per key, or the smallest if ``least`` is set.

    Rows are compared by ``order_by`` first, then by all columns in schema order.
    """
    direction = "NULLS FIRST" if least else "DESC NULLS LAST"
    ordering = ", ".join(
        f'"{name}" {direction}' for name in [*order_by, *SOURCE_COLUMNS[table]]
    )
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {ordering}) = 1)"


LINES = f"lines AS {dedup_subquery('game_details', 'game_id, team_id, player_id', ('pts',))}"

LINE_POINTS = """
lines AS (SELECT game_id, team_id, player_id, max(pts) AS pts FROM game_details GROUP BY ALL)"""

GAME_FACT_LOAD = rf"""
WITH {LINES}
SELECT game_id AS dim_game_id, game_date_est AS dim_game_date, season AS dim_season,
       team_id AS dim_team_id, player_id AS dim_player_id, player_name AS dim_player_name,
       start_position AS dim_start_position, team_id = home_team_id AS dim_is_playing_at_home,
       contains(comment, 'DNP') IS TRUE AS dim_did_not_play,
       contains(comment, 'DND') IS TRUE AS dim_did_not_dress,
       contains(comment, 'NWT') IS TRUE AS dim_not_with_team,
       CASE WHEN regexp_full_match(min, '\d+(\.\d+)?(:\d+(\.\d+)?)?')
            THEN split(min, ':')[1]::DOUBLE + coalesce(split(min, ':')[2]::DOUBLE / 60, 0)
       END AS m_minutes,
       {", ".join(f"{count} AS m_{count}" for count in BOX_SCORE_COUNTS)}
FROM lines JOIN games USING (game_id)
"""

PLAYER_ABSENCE_REPORT = f"""
SELECT dim_player_name, dim_is_playing_at_home, count(*) AS num_games,
       sum(m_pts)::BIGINT AS total_points, count(*) FILTER (dim_not_with_team) AS bailed_num,
       bailed_num / num_games AS bail_pct
FROM ({GAME_FACT_LOAD})
GROUP BY dim_player_name, dim_is_playing_at_home
ORDER BY bail_pct DESC
"""

TOP_SCORING_LINES_PREVIEW = f"""
WITH {LINE_POINTS}
SELECT (row_number() OVER (ORDER BY pts DESC, game_id, team_id, player_id))::INT AS position,
       game_id, team_id, player_id, game_date_est, pts
FROM lines JOIN games USING (game_id)
WHERE pts IS NOT NULL
QUALIFY position <= 20
"""

CUSTOM_MEASURE_BY_PLAYER = f"""
WITH {LINES}
SELECT player_id, count(*) AS line_count, count(measure) AS measured_lines,
       sum(measure)::BIGINT AS measure_total, avg(measure) AS measure_mean
FROM (
    SELECT player_id,
           pts::BIGINT + reb + ast + stl + blk - (fga - fgm) - (fta - ftm) - turnovers AS measure
    FROM lines
)
GROUP BY player_id
"""

SHARED_FACT_ROLLUPS = f"""
WITH {LINE_POINTS}
SELECT CASE 0 WHEN grouping(season) THEN 'season' WHEN grouping(team_id) THEN 'team'
              WHEN grouping(player_id) THEN 'player' ELSE 'all' END AS level,
       coalesce(season, team_id, player_id) AS group_id, count(*) AS line_count,
       count(DISTINCT game_id) AS game_count, sum(pts)::BIGINT AS total_points
FROM lines JOIN games USING (game_id)
GROUP BY GROUPING SETS (season, team_id, player_id, ())
"""

GAME_LINES_VS_SEASON_AVERAGE = f"""
WITH {LINES}, {SEASONS}
SELECT game_id, team_id, player_id, games.season, lines.pts, seasons.pts AS season_pts,
       seasons.season IS NOT NULL AS matched, lines.pts > seasons.pts AS above_average
FROM lines JOIN games USING (game_id)
LEFT JOIN seasons ON seasons.player_name = lines.player_name AND seasons.season = games.season
"""

GAME_LINES_WITH_TEAM = f"""
SELECT game_id, game_details.team_id, player_id, pts, city, nickname, arena,
       team.team_id IS NOT NULL AS team_known
FROM game_details LEFT JOIN {dedup_subquery("teams", "team_id")} AS team USING (team_id)
"""

GAME_LINES_BY_SCD_VERSION = f"""
WITH {LINES}, {SEASONS}
SELECT season, scoring_class, is_active, count(*) AS line_count,
       count(DISTINCT player_id) AS players, sum(pts)::BIGINT AS total_points
FROM lines JOIN games USING (game_id)
LEFT JOIN {yearly_states_subquery("seasons")} AS states
  ON states.player_name = lines.player_name AND current_season = season
GROUP BY ALL
"""

PLAYER_SEASON_SHOOTING = f"""
WITH {LINES}
SELECT player_id, season, count(pts) AS games_played, avg(pts) AS pts_per_game,
       sum(fgm + 0 * fga) / nullif(sum(fga + 0 * fgm), 0) AS fg_pct,
       sum(fg3m + 0 * fg3a) / nullif(sum(fg3a + 0 * fg3m), 0) AS fg3_pct,
       sum(ftm + 0 * fta) / nullif(sum(fta + 0 * ftm), 0) AS ft_pct
FROM lines JOIN games USING (game_id)
GROUP BY player_id, season
"""

PLAYER_ROLLING_FORM = f"""
WITH {LINE_POINTS}
SELECT player_id, game_id, team_id, game_date_est, (row_number() OVER career)::INT AS game_no, pts,
       (sum(pts) OVER career)::BIGINT AS career_points, lag(pts) OVER career AS previous_pts,
       avg(pts) OVER (career ROWS 4 PRECEDING) AS form_5
FROM lines JOIN games USING (game_id)
WHERE pts IS NOT NULL
WINDOW career AS (PARTITION BY player_id ORDER BY game_date_est, game_id, team_id)
"""

TEAM_SEASON_STANDINGS = """
WITH sides AS (
    SELECT season, game_date_est, game_id, unnest([home_team_id, visitor_team_id]) AS team_id,
           unnest([pts_home, pts_away]) AS own, unnest([pts_away, pts_home]) AS other,
           unnest([home_team_wins = 1, home_team_wins = 0]) AS won
    FROM games
    WHERE season IS NOT NULL AND home_team_id <> visitor_team_id AND home_team_wins IN (0, 1)
)
SELECT team_id, season, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       coalesce(sum(own), 0)::BIGINT AS points_for,
       coalesce(sum(other), 0)::BIGINT AS points_against,
       length(list_max(split(
           string_agg(if(won, 'W', 'L'), '' ORDER BY game_date_est, game_id), 'L'
       ))) AS longest_win_streak
FROM sides
GROUP BY team_id, season
"""

PLAYER_EFFICIENCY_RATINGS = f"""
SELECT dim_player_id AS player_id, dim_season AS season, sum(m_minutes) AS minutes_played,
       36 * sum(m_pts + 0 * m_minutes) / nullif(sum(m_minutes + 0 * m_pts), 0) AS pts_per_36,
       36 * sum(m_reb + 0 * m_minutes) / nullif(sum(m_minutes + 0 * m_reb), 0) AS reb_per_36,
       36 * sum(m_ast + 0 * m_minutes) / nullif(sum(m_minutes + 0 * m_ast), 0) AS ast_per_36,
       sum(m_pts + 0 * m_fga * m_fta) / nullif(sum(2 * m_fga + 0.88 * m_fta + 0 * m_pts), 0)::DOUBLE
           AS true_shooting_pct
FROM ({GAME_FACT_LOAD})
GROUP BY dim_player_id, dim_season
"""

PLAYER_TEAM_STINTS = """
WITH days AS (
    SELECT player_id, game_date_est AS day, last(team_id ORDER BY game_id, team_id) AS team_id
    FROM game_details JOIN games USING (game_id)
    GROUP BY player_id, day
)
SELECT player_id, team_id, min(day) AS first_game, max(day) AS last_game
FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY day)
              - row_number() OVER (PARTITION BY player_id, team_id ORDER BY day) AS island
    FROM days
)
GROUP BY player_id, team_id, island
"""

GAME_FACT_INCREMENTAL_LOAD = f"""
SELECT *, (2 + sign(dim_game_date - DATE '2023-01-15'))::INT AS load_no FROM ({GAME_FACT_LOAD})
"""

FACT_REPORTS_REFRESH = f"""
WITH {LINE_POINTS},
ranked AS (
    SELECT *, avg(pts) OVER (PARTITION BY player_id, season) AS season_mean,
           row_number() OVER (ORDER BY pts DESC NULLS LAST, game_id, team_id, player_id) AS place,
           row_number() OVER (
               PARTITION BY player_id, pts IS NULL
               ORDER BY game_date_est DESC, game_id DESC, team_id DESC
           ) AS recency
    FROM lines JOIN games USING (game_id)
)
SELECT player_id, count(*) AS line_count, count(DISTINCT game_id) AS game_count,
       count(DISTINCT [season]) AS season_count, sum(pts)::BIGINT AS total_points,
       max(season_mean) AS best_pts_per_game, avg(pts) FILTER (recency <= 5) AS latest_form,
       count(pts) FILTER (place <= 20) AS top_lines
FROM ranked GROUP BY player_id
"""
