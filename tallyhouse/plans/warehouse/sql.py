"""DuckDB SQL for the row counts of a full warehouse build."""

from tallyhouse.plans.activity.sql import (
    ARRAY_METRICS_ADD_METRIC,
    USERS_CUMULATED_DAILY_LOAD,
)
from tallyhouse.plans.games.sql import GAME_FACT_LOAD
from tallyhouse.plans.graph.sql import (
    GRAPH_MEMBERSHIP_EDGES_LOAD,
    GRAPH_PLAYER_EDGES_LOAD,
    GRAPH_VERTICES_LOAD,
)
from tallyhouse.plans.players.sql import PLAYER_SCD_BACKFILL, PLAYERS_SNAPSHOT_BACKFILL

TABLE_CONTENTS = {
    "players": PLAYERS_SNAPSHOT_BACKFILL,
    "player_scd": PLAYER_SCD_BACKFILL,
    "vertices": GRAPH_VERTICES_LOAD,
    "edges": f"({GRAPH_PLAYER_EDGES_LOAD}) UNION ALL ({GRAPH_MEMBERSHIP_EDGES_LOAD})",
    "fct_game_details": f"SELECT *, 1 AS load_no FROM ({GAME_FACT_LOAD})",
    "users_cumulated": USERS_CUMULATED_DAILY_LOAD,
    "array_metrics": f"FROM ({ARRAY_METRICS_ADD_METRIC}) WHERE metric_name = 'site_hits'",
}

WAREHOUSE_FULL_BUILD = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, 0::BIGINT AS bad_key_rows FROM ({sql})"
    for name, sql in TABLE_CONTENTS.items()
)
