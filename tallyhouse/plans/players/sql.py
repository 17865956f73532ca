"""DuckDB SQL equivalents of the player jobs, using plain joins of each year to its history."""

from tallyhouse.sources.raw import PLAYER_ATTRIBUTES

SEASONS = """
seasons AS (
    SELECT DISTINCT * REPLACE (pts::DOUBLE AS pts, reb::DOUBLE AS reb, ast::DOUBLE AS ast)
    FROM player_seasons
)"""

CORRECTIONS = """
corrections AS (
    SELECT player_name, season, gp, pts::DOUBLE AS pts, reb::DOUBLE AS reb, ast::DOUBLE AS ast
    FROM season_corrections
    QUALIFY correction_id = max(correction_id) OVER (PARTITION BY player_name, season)
)"""

_LAST_CLASS = """
    CASE WHEN last(pts ORDER BY season) > 20 THEN 'star'
         WHEN last(pts ORDER BY season) > 15 THEN 'good'
         WHEN last(pts ORDER BY season) > 10 THEN 'average'
         ELSE 'bad' END"""


def _year_spine(seasons_table: str, through: int) -> str:
    return f"(SELECT *, unnest(range(season, {through} + 1))::INT AS year FROM {seasons_table})"


def _snapshots(agg_func: str, through: int) -> str:
    attributes = ", ".join(
        f"{agg_func}({name}, season) AS {name}" for name in PLAYER_ATTRIBUTES
    )
    return f"""{SEASONS},
snapshots AS (
    SELECT player_name, {attributes},
           list(struct_pack(season, pts, ast, reb, weight) ORDER BY season) AS seasons,
           {_LAST_CLASS} AS scoring_class,
           max(season) = year AS is_active,
           year - max(season) AS years_since_last_active,
           year AS current_season
    FROM {_year_spine("seasons", through)}
    GROUP BY player_name, year
)"""


def yearly_states_subquery(seasons_table: str) -> str:
    """Build a subquery of each player's scoring class and activity per year through 2022."""
    return f"""(
    SELECT player_name, year AS current_season, {_LAST_CLASS} AS scoring_class,
           max(season) = year AS is_active
    FROM {_year_spine(seasons_table, 2022)}
    GROUP BY player_name, year
)"""


def _scd_versions_sql(seasons_table: str) -> str:
    return f"""(
    SELECT player_name, scoring_class, is_active, min(year) AS start_season,
           max(year) AS end_season, 2022 AS current_season
    FROM (
        SELECT player_name, scoring_class, is_active, current_season AS year,
               current_season - row_number() OVER (
                   PARTITION BY player_name, scoring_class, is_active ORDER BY current_season
               ) AS island
        FROM {yearly_states_subquery(seasons_table)}
    )
    GROUP BY player_name, scoring_class, is_active, island
)"""


PLAYERS_CUMULATE_RECENCY = f"""
WITH {_snapshots("arg_max", 2001)}
SELECT * EXCLUDE (is_active) FROM snapshots WHERE current_season = 2001
"""

PLAYERS_CUMULATE_ACTIVE = f"""
WITH {_snapshots("arg_min", 2001)}
SELECT * EXCLUDE (years_since_last_active) FROM snapshots WHERE current_season = 2001
"""

PLAYERS_SNAPSHOT_BACKFILL = (
    f"WITH {_snapshots('arg_min', 2022)} SELECT * FROM snapshots"
)

PLAYERS_SNAPSHOT_LOOKUP = f"""
WITH {_snapshots("arg_max", 2000)}
SELECT * EXCLUDE (is_active, years_since_last_active)
FROM snapshots
WHERE current_season = 2000 AND starts_with(country, 'St')
"""

PLAYER_SCD_BACKFILL = f"WITH {SEASONS} SELECT * FROM {_scd_versions_sql('seasons')}"

PLAYER_SCD_INCREMENTAL = f"""
SELECT *,
       CASE WHEN end_season < 2021 THEN 'historical'
            WHEN end_season = 2021 THEN 'closed'
            WHEN start_season < 2022 THEN 'unchanged'
            WHEN count(*) OVER (PARTITION BY player_name) > 1 THEN 'changed'
            ELSE 'new' END AS branch
FROM ({PLAYER_SCD_BACKFILL})
"""

PLAYER_SCD_RESTATEMENT = f"""
WITH {SEASONS}, {CORRECTIONS},
corrected AS (
    SELECT player_name, season, pts FROM seasons ANTI JOIN corrections USING (player_name, season)
    UNION ALL
    SELECT player_name, season, pts FROM corrections
)
SELECT rebuilt.*, original.player_name IS NULL AS restated
FROM {_scd_versions_sql("corrected")} AS rebuilt
LEFT JOIN {_scd_versions_sql("seasons")} AS original
USING (player_name, scoring_class, is_active, start_season, end_season)
"""

PLAYERS_HISTORY_RESTATEMENT = f"""
WITH {SEASONS}, {CORRECTIONS},
corrected AS (
    SELECT player_name, season, pts, ast, reb, weight
    FROM seasons ANTI JOIN corrections USING (player_name, season)
    UNION ALL
    SELECT player_name, season, corrections.pts, corrections.ast, corrections.reb, weight
    FROM corrections LEFT JOIN seasons USING (player_name, season)
)
SELECT player_name, year AS current_season,
       list(struct_pack(season, pts, ast, reb, weight) ORDER BY season) AS seasons,
       {_LAST_CLASS} AS scoring_class, max(season) = year AS is_active
FROM {_year_spine("corrected", 2022)}
GROUP BY player_name, year
"""

SEASON_LOADS_RESUME = f"""
WITH played AS (
    SELECT player_name, count(DISTINCT season)::INT AS seasons_played
    FROM player_seasons WHERE season <= 2022 GROUP BY player_name
)
SELECT player_name, arg_max(scoring_class, start_season) AS scoring_class,
       arg_max(is_active, start_season) AS is_active, seasons_played,
       count(*)::INT AS versions, max(start_season) AS open_since
FROM ({PLAYER_SCD_BACKFILL}) JOIN played USING (player_name)
GROUP BY player_name, seasons_played
"""

PLAYER_FIRST_LAST_RATIO = f"""
WITH {SEASONS}
SELECT player_name, first(pts ORDER BY season) AS first_pts, last(pts ORDER BY season) AS last_pts,
       first_pts / nullif(last_pts, 0) AS performance_ratio
FROM seasons WHERE season <= 2001
GROUP BY player_name
ORDER BY performance_ratio DESC NULLS FIRST
"""

PLAYER_HISTORY_UNNEST = f"""
WITH {SEASONS}
SELECT player_name, season, pts, ast, reb, weight FROM seasons WHERE season <= 2000
"""

PLAYER_CHANGE_STREAKS = f"""
WITH {SEASONS}, states AS {yearly_states_subquery("seasons")},
flagged AS (
    SELECT now.*, earlier.scoring_class AS previous_scoring_class,
           earlier.is_active AS previous_is_active,
           coalesce(
               now.scoring_class <> earlier.scoring_class OR now.is_active <> earlier.is_active,
               false
           )::INT AS change_indicator
    FROM states AS now
    LEFT JOIN states AS earlier
      ON earlier.player_name = now.player_name AND earlier.current_season = now.current_season - 1
)
SELECT *, (sum(change_indicator) OVER career)::BIGINT AS streak_identifier
FROM flagged
WINDOW career AS (PARTITION BY player_name ORDER BY current_season)
ORDER BY player_name, current_season
"""

SCORING_CLASS_TRANSITIONS = f"""
WITH {SEASONS},
moves AS (
    SELECT current_season AS season, if(is_active, scoring_class, 'inactive') AS to_label,
           lag(if(is_active, scoring_class, 'inactive'), 1, 'new')
               OVER (PARTITION BY player_name ORDER BY current_season) AS from_label
    FROM {yearly_states_subquery("seasons")}
)
SELECT season, from_label, to_label, count(*) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY season, from_label) AS share
FROM moves GROUP BY season, from_label, to_label
"""

PLAYER_COMEBACKS = f"""
WITH {SEASONS}
SELECT now.player_name, now.season AS return_season, earlier.season AS last_season,
       now.season - earlier.season - 1 AS idle_seasons,
       earlier.pts AS pts_before, now.pts AS pts_after
FROM seasons AS now
ASOF JOIN seasons AS earlier
  ON now.player_name = earlier.player_name AND now.season > earlier.season
WHERE now.season - earlier.season > 1
"""

SEASON_GAP_REPLAY = f"""
WITH {_snapshots("arg_min", 2022)}
SELECT player_name, snapshots.current_season, {", ".join(PLAYER_ATTRIBUTES)}, snapshots.seasons,
       snapshots.scoring_class, snapshots.is_active, start_season,
       if(snapshots.current_season > 2020,
          nullif(len([entry FOR entry IN snapshots.seasons IF entry.season <> 2020]), 0),
          NULL)::INT AS entries_before
FROM snapshots JOIN {_scd_versions_sql("seasons")} USING (player_name)
WHERE snapshots.current_season BETWEEN greatest(start_season, 2020) AND end_season
"""

_MATCH_KEY_SQL = """
nullif(lower(regexp_replace(trim(player_name, ' '), ' +', ' ', 'g')), '') AS match_key"""

PLAYER_IDENTITY_LOAD = f"""
WITH votes AS (
    SELECT player_id, {_MATCH_KEY_SQL}, count(DISTINCT game_id) AS games FROM game_details GROUP BY ALL
),
ids AS (
    SELECT player_id,
           first(match_key ORDER BY games DESC, match_key) FILTER (match_key IS NOT NULL)
               AS match_key
    FROM votes GROUP BY player_id
),
careers AS (
    SELECT match_key, list(DISTINCT player_name ORDER BY player_name) AS names,
           min(season) AS first, max(season) AS last, count(DISTINCT season)::INT AS played
    FROM (SELECT *, {_MATCH_KEY_SQL} FROM player_seasons) WHERE match_key IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT player_id, match_key,
           CASE WHEN player_id IS NULL THEN 'seasons_only'
                WHEN names IS NULL THEN 'box_only'
                WHEN count(*) OVER (PARTITION BY match_key) > 1 THEN 'ambiguous'
                ELSE 'linked' END AS status
    FROM ids FULL JOIN careers USING (match_key)
)
SELECT judged.*, names AS season_names, first AS first_season, last AS last_season,
       played AS seasons_played
FROM judged LEFT JOIN careers ON judged.match_key = careers.match_key AND status <> 'ambiguous'
"""
