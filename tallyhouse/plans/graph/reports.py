"""Property graph reports. When given a ``warehouse``, they read its stored graph tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.json import json_text
from tallyhouse.operators.graph.properties import (
    find_dangling_endpoints,
    outgoing_edges,
)
from tallyhouse.operators.rows import dedup_by_key
from tallyhouse.operators.running import running_totals
from tallyhouse.plans.graph.model import (
    APPEARANCE_RANKING,
    EDGES,
    VERTICES,
    membership_edges,
    player_edges,
    player_vertices,
    read_vertices,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Warehouse


def _read_graph(spark: SparkSession, warehouse: str) -> list[DataFrame]:
    return [
        Warehouse(spark, warehouse).stored(spec).read() for spec in (VERTICES, EDGES)
    ]


@job
def graph_neighbour_report(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Join each player's games-to-points ratio to their outgoing player-to-player edges."""
    if warehouse:
        vertices, edges = _read_graph(spark, warehouse)
    else:
        details = read_source(spark, source, "game_details")
        vertices = player_vertices(details)
        edges = player_edges(details)
    properties = F.col("properties")
    game_count = json_text(properties, "number_of_games").cast("double")
    points = json_text(properties, "total_points").cast("double")
    subject_columns = {
        "player_name": json_text(properties, "player_name"),
        "games_to_points_ratio": game_count / F.when(points == 0, 1).otherwise(points),
    }
    metrics = ("subject_points", "num_games")
    return outgoing_edges(
        vertices, edges, "player", subject_columns, are_stored=bool(warehouse)
    ).select(
        "subject_identifier",
        "player_name",
        "object_identifier",
        "edge_type",
        "games_to_points_ratio",
        F.json_tuple(properties, *metrics).alias(*metrics),
    )


@job
def graph_dangling_ends(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """List the games and teams that are referenced by membership edges but have no vertex."""
    if warehouse:
        return find_dangling_endpoints(*_read_graph(spark, warehouse))
    edges = membership_edges(read_source(spark, source, "game_details"))
    return find_dangling_endpoints(read_vertices(spark, source), edges)


@job
def graph_outgoing_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum the games and points on each player's outgoing edges without building the edges.

    Pairs with matching names or a null name are excluded, since they could be one person under two
    ids. Null points count as 0.

    Edges point to lower ids, so a player's totals within a game are running totals ordered by id.
    These are computed per game and per team within the game, then again by player name to subtract
    the same-name pairs.
    """
    dedup_key = ["game_id", "player_id"]
    details = read_source(spark, source, "game_details")
    lines = dedup_by_key(
        details.select(*dedup_key, *APPEARANCE_RANKING, "player_name"), dedup_key
    )
    scope = "game_id, if(own_team, team_abbreviation, NULL), if(own_name, player_name, NULL)"
    scoped_lines = (
        lines.filter("player_name IS NOT NULL")
        .fillna({"pts": 0})
        .withColumn("own_team", F.explode(F.lit([False, True])))
        .withColumn("own_name", F.explode(F.lit([False, True])))
        .filter("team_abbreviation IS NOT NULL OR NOT own_team")
        .selectExpr(
            f"struct({scope}) AS scope", "player_id", "pts", "own_team", "own_name"
        )
    )
    # Opponent totals are the game totals minus the totals for the player's team.
    stack_expr = (
        "stack(2, 'shares_team', int(own_team), 'plays_against', if(own_team, -1, 1))"
    )
    return (
        running_totals(
            materialize(scoped_lines), ["scope"], ["player_id"], F.col("pts")
        )
        .selectExpr("*", f"{stack_expr} AS (edge_type, part)")
        .withColumn("sign", F.expr("if(own_name, -part, part)"))
        .groupBy("player_id", "edge_type")
        .agg(
            F.expr("sum(sign * (position - 1)) AS num_games"),
            F.expr("sum(sign * (position - 1) * pts) AS subject_points"),
            F.expr("sum(sign * (running_total - pts)) AS object_points"),
        )
        .filter("num_games > 0")
    )
