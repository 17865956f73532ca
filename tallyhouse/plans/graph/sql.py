"""DuckDB SQL implementations of the graph jobs, which enumerate all pairs and paths."""

from tallyhouse.plans.games.sql import dedup_subquery

_PLAYER_TOTALS = """
totals AS (
    SELECT player_id, max(player_name) AS player_name, count(*) AS number_of_games,
           sum(pts)::BIGINT AS total_points, list(DISTINCT team_id ORDER BY team_id) AS teams
    FROM game_details GROUP BY player_id
)"""

_APPEARANCES = (
    f"appearances AS {dedup_subquery('game_details', 'game_id, player_id', ('pts',))}"
)


def _cooccurrences_subquery(appearances: str) -> str:
    return f"""(
    SELECT a.player_id AS src, b.player_id AS dst,
           if(a.team_abbreviation = b.team_abbreviation, 'shares_team', 'plays_against') AS kind,
           count(*) AS num_games, sum(a.pts)::BIGINT AS subject_points,
           sum(b.pts)::BIGINT AS object_points
    FROM {appearances} AS a JOIN {appearances} AS b USING (game_id)
    WHERE a.player_id > b.player_id
    GROUP BY ALL
)"""


_COOCCURRENCES = f"{_APPEARANCES}, meetings AS {_cooccurrences_subquery('appearances')}"

TEAMMATES = """
players AS (SELECT DISTINCT player_id FROM game_details),
listed AS (SELECT DISTINCT game_id, team_id, player_id FROM game_details),
arcs AS MATERIALIZED (
    SELECT a.player_id AS src, b.player_id AS dst, count(DISTINCT game_id) AS weight
    FROM listed AS a JOIN listed AS b USING (game_id, team_id)
    WHERE a.player_id <> b.player_id
    GROUP BY ALL
)"""

_WITH_SELF_LOOPS = f"""{TEAMMATES},
links AS MATERIALIZED (
    SELECT player_id AS src, coalesce(dst, player_id) AS dst, coalesce(weight, 1) AS weight,
           coalesce(weight / sum(weight) OVER (PARTITION BY player_id), 1) AS share
    FROM players LEFT JOIN arcs ON src = player_id
)"""

GRAPH_VERTICES_LOAD = f"""
WITH {_PLAYER_TOTALS}
SELECT player_id::VARCHAR AS identifier, 'player' AS type,
       to_json(struct_pack(player_name, number_of_games, total_points, teams))::VARCHAR
           AS properties
FROM totals
UNION ALL
SELECT team_id::VARCHAR, 'team', to_json(struct_pack(
           abbreviation, nickname, city, arena, year_founded := yearfounded
       ))::VARCHAR
FROM {dedup_subquery("teams", "team_id")}
UNION ALL
SELECT game_id::VARCHAR, 'game', to_json(struct_pack(
           pts_home, pts_away, winning_team := if(home_team_wins = 1, home_team_id, visitor_team_id)
       ))::VARCHAR
FROM games
"""

GRAPH_PLAYER_EDGES_LOAD = f"""
WITH {_COOCCURRENCES}
SELECT src::VARCHAR AS subject_identifier, 'player' AS subject_type,
       dst::VARCHAR AS object_identifier, 'player' AS object_type, kind AS edge_type,
       to_json(struct_pack(num_games, subject_points, object_points))::VARCHAR AS properties
FROM meetings
"""

GRAPH_EDGES_INCREMENTAL_LOAD = f"""
WITH {_COOCCURRENCES},
provisional AS (
    FROM {dedup_subquery("game_details", "game_id, player_id", ("pts",), least=True)}
    WHERE game_id IN (SELECT game_id FROM games WHERE game_date_est < '2023-01-01')
)
SELECT src::VARCHAR AS subject_identifier, dst::VARCHAR AS object_identifier, kind AS edge_type,
       new.num_games, new.subject_points, new.object_points,
       CASE WHEN old.num_games IS NULL THEN 'inserted'
            WHEN new.num_games IS NULL THEN 'deleted'
            WHEN old IS DISTINCT FROM new THEN 'updated'
            ELSE 'kept' END AS action
FROM {_cooccurrences_subquery("provisional")} AS old FULL JOIN meetings AS new USING (src, dst, kind)
"""

GRAPH_MEMBERSHIP_EDGES_LOAD = """
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
       game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       '{}' AS properties
FROM game_details
UNION
SELECT player_id::VARCHAR, 'player', team_id::VARCHAR, 'team', 'plays_on', '{}' FROM game_details
"""

GRAPH_INCREMENTAL_LOAD = f"""
WITH early AS (SELECT game_id FROM games WHERE game_date_est < '2023-01-01'),
mentions AS (
    SELECT player_id::VARCHAR AS identifier, 'player' AS type, game_id FROM game_details
    UNION ALL SELECT game_id::VARCHAR, 'game', game_id FROM games
),
actions AS (
    SELECT identifier, type,
           CASE WHEN bool_and(game_id IN (FROM early)) THEN 'kept'
                WHEN bool_or(game_id IN (FROM early)) THEN 'updated'
                ELSE 'inserted' END AS action
    FROM mentions GROUP BY ALL
),
degrees AS (
    SELECT subject_identifier AS identifier, subject_type AS type, count(*) AS edges
    FROM (FROM ({GRAPH_PLAYER_EDGES_LOAD}) UNION ALL FROM ({GRAPH_MEMBERSHIP_EDGES_LOAD}))
    GROUP BY ALL
)
SELECT identifier, type, properties, coalesce(edges, 0) AS outgoing_edges, action
FROM ({GRAPH_VERTICES_LOAD}) JOIN actions USING (identifier, type)
LEFT JOIN degrees USING (identifier, type)
"""

GRAPH_NEIGHBOUR_REPORT = f"""
WITH {_PLAYER_TOTALS}, {_COOCCURRENCES}
SELECT src::VARCHAR AS subject_identifier, player_name, dst::VARCHAR AS object_identifier,
       kind AS edge_type,
       number_of_games / if(total_points = 0, 1, total_points) AS games_to_points_ratio,
       subject_points::VARCHAR AS subject_points, num_games::VARCHAR AS num_games
FROM meetings JOIN totals ON player_id = src
"""

GRAPH_DANGLING_ENDS = """
SELECT game_id::VARCHAR AS identifier, 'game' AS type, count(DISTINCT player_id) AS edge_count
FROM game_details ANTI JOIN games USING (game_id) GROUP BY game_id
UNION ALL
SELECT team_id::VARCHAR, 'team', count(DISTINCT player_id)
FROM game_details ANTI JOIN teams USING (team_id) GROUP BY team_id
"""

GRAPH_OUTGOING_TOTALS = f"""
WITH {_APPEARANCES}
SELECT a.player_id,
       if(a.team_abbreviation = b.team_abbreviation, 'shares_team', 'plays_against') AS edge_type,
       count(*) AS num_games, sum(coalesce(a.pts, 0))::BIGINT AS subject_points,
       sum(coalesce(b.pts, 0))::BIGINT AS object_points
FROM appearances AS a JOIN appearances AS b USING (game_id)
WHERE a.player_id > b.player_id AND a.player_name <> b.player_name
GROUP BY ALL
"""

TOP_TEAMMATES = f"""
WITH {TEAMMATES}
SELECT src AS player_id,
       (row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst))::INT AS position,
       dst AS teammate_id, weight AS shared_games
FROM arcs QUALIFY position <= 3
"""

TEAMMATES_TWO_HOP_REACH = f"""
WITH {TEAMMATES},
further AS (
    SELECT a.src, b.dst FROM arcs AS a JOIN arcs AS b ON a.dst = b.src AND a.src <> b.dst
    EXCEPT
    SELECT src, dst FROM arcs
)
SELECT player_id, (SELECT count(*) FROM arcs WHERE src = player_id) AS teammates,
       (SELECT count(*) FROM further WHERE src = player_id) AS second_hop
FROM players
"""

TEAMMATE_TRIANGLES = f"""
WITH {TEAMMATES},
corners AS (
    SELECT a.src
    FROM arcs AS a
    JOIN arcs AS b ON a.src = b.src AND a.dst < b.dst
    JOIN arcs AS c ON c.src = a.dst AND c.dst = b.dst
)
SELECT *, if(teammates < 2, 0, 2 * triangles / (teammates * (teammates - 1))) AS clustering
FROM (
    SELECT player_id, (SELECT count(*) FROM arcs WHERE src = player_id) AS teammates,
           (SELECT count(*) FROM corners WHERE src = player_id) AS triangles
    FROM players
)
"""

TEAMMATE_COMPONENTS = f"""
WITH RECURSIVE {TEAMMATES},
reached(player_id, origin) AS (
    SELECT player_id, player_id FROM players
    WHERE NOT EXISTS (FROM arcs WHERE src = player_id AND dst < src)
    UNION
    SELECT dst, origin FROM reached JOIN arcs ON src = player_id WHERE origin < dst
)
SELECT player_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY player_id
"""

TEAMMATE_SEPARATION = f"""
WITH RECURSIVE {TEAMMATES},
scorers AS (
    SELECT player_id FROM game_details GROUP BY player_id
    QUALIFY row_number() OVER (ORDER BY max(pts) DESC NULLS LAST, player_id)
        <= (count(*) OVER () + 999) // 1000
),
reached(player_id, hops, source_id) USING KEY (player_id) AS (
    SELECT player_id, 0, player_id FROM scorers
    UNION ALL
    SELECT dst, min(hops) + 1, min(source_id)
    FROM reached JOIN arcs ON src = player_id
    WHERE dst NOT IN (SELECT player_id FROM recurring.reached)
    GROUP BY dst
)
SELECT player_id, hops, source_id FROM players LEFT JOIN reached USING (player_id)
"""

PLAYER_PAGERANK = f"""
WITH RECURSIVE {_WITH_SELF_LOOPS},
scores(step, player_id, score) AS (
    SELECT 0, player_id, 1::DOUBLE FROM players
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN links ON src = player_id
    WHERE step < 20
    GROUP BY step, dst
)
SELECT player_id, score FROM scores WHERE step = 20
"""

TEAMMATE_COMMUNITIES = f"""
WITH RECURSIVE {_WITH_SELF_LOOPS},
labels(step, player_id, label) AS (
    SELECT 0, player_id, player_id FROM players
    UNION ALL
    SELECT step + 1, dst, label
    FROM labels JOIN links ON src = player_id
    WHERE step < 10
    GROUP BY step, dst, label
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY sum(weight) DESC, label) = 1
)
SELECT player_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels WHERE step = 10
"""
