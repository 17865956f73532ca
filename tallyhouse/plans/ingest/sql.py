"""DuckDB SQL equivalents of the ingestion jobs."""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

EVENT_LOG_INGEST = rf"""
WITH matched AS (
    SELECT line_id, regexp_full_match(raw_line, '{",".join([_CSV_FIELD] * 5)}') AS well_formed,
           regexp_extract(
               raw_line, '^{",".join([_CSV_FIELD] * 5)}$', ['a', 'b', 'c', 'd', 'e']
           ) AS part
    FROM event_log_lines
    WHERE raw_line NOT IN ('', 'user_id,event_time,host,url,referrer')
),
unquoted AS (
    SELECT line_id, well_formed,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN [part.a, part.b, part.c, part.d, part.e]] AS field
    FROM matched
),
checked AS (
    SELECT line_id,
           CASE WHEN NOT well_formed THEN 'bad_fields'
                WHEN NOT regexp_full_match(field[1], '\d{{1,38}}') THEN 'bad_user_id'
                WHEN try_cast(field[2] AS TIMESTAMP) IS NULL OR field[2] LIKE '0000%'
                  OR NOT regexp_full_match(
                      field[2], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?'
                  ) THEN 'bad_event_time'
           END AS reject_reason,
           if(reject_reason IS NULL, field, NULL) AS kept
    FROM unquoted
)
SELECT line_id, kept[1]::DECIMAL(38, 0) AS user_id, kept[2]::TIMESTAMP AS event_time,
       kept[3] AS host, kept[4] AS url, kept[5] AS referrer, reject_reason
FROM checked
"""


def _json_array(json_expr: str, key: str) -> str:
    return f"if(json_type({json_expr}, '$.{key}') = 'ARRAY', json_extract({json_expr}, '$.{key}[*]'), [])"


def _json_integer(json_expr: str, key: str, sql_type: str) -> str:
    is_integer = f"json_type({json_expr}, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast({json_expr} ->> '$.{key}' AS {sql_type}), NULL) AS {key}"


_FETCHED_GAMES = f"""
replies AS (
    SELECT response_id, fetched_at, {_json_array("if(json_valid(body), body, NULL)", "games")} AS listed
    FROM api_responses WHERE http_status = 200
),
fetched AS (
    SELECT response_id, fetched_at, generate_subscripts(listed, 1)::INT AS game_no,
           unnest(listed) AS game
    FROM replies
)"""

API_BOX_SCORES_FLATTEN = f"""
WITH {_FETCHED_GAMES},
lines AS (
    SELECT response_id, game_no, generate_subscripts(listed, 1)::INT AS line_no,
           {_json_integer("game", "game_id", "BIGINT")}, unnest(listed) AS line
    FROM (SELECT *, {_json_array("game", "lines")} AS listed FROM fetched)
)
SELECT response_id, game_no, line_no, game_id, {_json_integer("line", "team_id", "BIGINT")},
       {_json_integer("line", "player_id", "BIGINT")}, line ->> '$.player_name' AS player_name,
       line ->> '$.min' AS min, {_json_integer("line", "pts", "INT")}
FROM lines
"""

API_FIELD_AUDIT = rf"""
WITH replies AS (
    SELECT response_id::VARCHAR AS id, fetched_at, if(json_valid(body), body, NULL)::JSON AS item
    FROM api_responses WHERE http_status = 200 AND json_type(item) = 'OBJECT'
),
fetched AS (
    SELECT id || '/' || generate_subscripts(listed, 1) AS id, fetched_at, unnest(listed) AS item
    FROM (SELECT *, {_json_array("item", "games")} AS listed FROM replies)
),
lines AS (
    SELECT id || '/' || generate_subscripts(listed, 1) AS id, fetched_at, unnest(listed) AS item
    FROM (SELECT *, {_json_array("item", "lines")} AS listed FROM fetched)
),
items AS (
    SELECT '$' AS parent, * FROM replies
    UNION ALL SELECT '$.games[*]', * FROM fetched
    UNION ALL SELECT '$.games[*].lines[*]', * FROM lines
),
declared AS (
    SELECT parent, kind, unnest(keys) AS key
    FROM (
        VALUES ('$', 'list', ['games']), ('$', 'text', ['next']),
               ('$.games[*]', 'list', ['lines']), ('$.games[*]', 'date', ['game_date_est']),
               ('$.games[*]', 'bigint', ['game_id', 'home_team_id', 'visitor_team_id']),
               ('$.games[*]', 'int', ['season', 'pts_home', 'pts_away', 'home_team_wins']),
               ('$.games[*].lines[*]', 'bigint', ['team_id', 'player_id']),
               ('$.games[*].lines[*]', 'text', ['player_name', 'min']),
               ('$.games[*].lines[*]', 'int', ['pts'])
    ) AS shape(parent, kind, keys)
),
members AS (
    SELECT parent, id, fetched_at, key,
           item -> ('/' || replace(replace(key, '~', '~0'), '/', '~1')) AS value,
           json_type(value) AS written, value ->> '$' AS text
    FROM (SELECT *, unnest(list_distinct(json_keys(item))) AS key FROM items)
)
SELECT parent, key,
       CASE WHEN written IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN written = 'VARCHAR' THEN 'string'
            ELSE lower(written) END AS json_type,
       CASE WHEN written IS NULL THEN 'missing'
            WHEN kind IS NULL THEN 'ignored'
            WHEN written = 'NULL' OR kind = 'text' OR kind = 'list' AND written = 'ARRAY'
              OR kind = 'int' AND written LIKE '%BIGINT' AND try_cast(text AS INT) IS NOT NULL
              OR kind = 'bigint' AND written LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL
              OR kind = 'date' AND regexp_full_match(text, '\d{{4}}-\d\d-\d\d')
                 AND try_cast(text AS DATE) >= '0001-01-01' THEN 'read'
            ELSE 'lost' END AS outcome,
       count(*) AS objects, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members
FULL JOIN (SELECT * EXCLUDE (item) FROM items JOIN declared USING (parent))
    USING (parent, id, fetched_at, key)
GROUP BY ALL
"""

GAMES_UPSERT_FROM_API = rf"""
WITH {_FETCHED_GAMES},
updates AS (
    FROM (
        SELECT fetched_at, response_id, game_no, {_json_integer("game", "game_id", "BIGINT")},
               try_cast(regexp_extract(game ->> '$.game_date_est', '^\d{{4}}-\d\d-\d\d$') AS DATE)
                   AS game_date_est,
               {_json_integer("game", "season", "INT")}, {_json_integer("game", "home_team_id", "BIGINT")},
               {_json_integer("game", "visitor_team_id", "BIGINT")},
               {_json_integer("game", "pts_home", "INT")}, {_json_integer("game", "pts_away", "INT")},
               {_json_integer("game", "home_team_wins", "INT")}
        FROM fetched
    )
    WHERE game_id IS NOT NULL AND game_date_est >= '0001-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY game_id ORDER BY fetched_at DESC, response_id DESC, game_no DESC
    ) = 1
)
SELECT *, 'kept' AS action FROM games ANTI JOIN updates USING (game_id)
UNION ALL
SELECT games.* REPLACE (
           updates.pts_home AS pts_home, updates.pts_away AS pts_away,
           updates.home_team_wins AS home_team_wins
       ), 'updated'
FROM games JOIN updates USING (game_id)
UNION ALL
SELECT * EXCLUDE (fetched_at, response_id, game_no), 'inserted'
FROM updates ANTI JOIN games USING (game_id)
"""

GAME_DETAILS_FILE_EXCHANGE = """
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, team_id, count(*) AS row_count,
       sum(pts)::BIGINT AS total_points, count(*) FILTER (comment IS NULL) AS null_comments,
       count(*) FILTER (comment = '') AS empty_comments,
       coalesce(sum(length(comment)), 0)::BIGINT AS comment_chars
FROM game_details GROUP BY team_id
"""

GAMES_DATABASE_EXCHANGE = "SELECT * FROM games"

API_CRAWL_AUDIT = """
WITH RECURSIVE numbered AS (
    SELECT url, row_number() OVER (PARTITION BY url ORDER BY reply_id) AS attempt,
           if(http_status = 200 AND json_valid(body), body, NULL) AS document,
           json_type(document) = 'OBJECT' AS usable
    FROM api_replies
),
outcomes AS (
    SELECT url, if(bool_or(usable), 'fetched', 'failed') AS outcome,
           first(document ->> 'next' ORDER BY attempt) FILTER (usable) AS next_url,
           coalesce(min(attempt) FILTER (usable), count(*)) AS attempts
    FROM numbered GROUP BY url
),
walks AS (
    SELECT DISTINCT url, [url] AS trail FROM api_requests WHERE url IS NOT NULL
    UNION ALL
    SELECT next_url, trail || [next_url] FROM walks JOIN outcomes USING (url)
    WHERE NOT list_contains(trail, next_url)
)
SELECT url, depth, coalesce(outcome, 'unanswered') AS outcome, next_url,
       coalesce(attempts, 0) AS attempts
FROM (SELECT url, min(len(trail)) - 1 AS depth FROM walks GROUP BY url)
LEFT JOIN outcomes USING (url)
"""
