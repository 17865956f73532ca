"""Full and incremental load jobs for the property graph."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.operators.rows import dedup_by_key
from tallyhouse.operators.skew import Lookup, colocate_by_keys, lookup_join
from tallyhouse.plans.graph.listings import LISTINGS_BATCH, update_graph
from tallyhouse.plans.graph.model import (
    APPEARANCE_RANKING,
    EDGES,
    MEMBERSHIP_EDGE_TYPES,
    PLAYER_EDGE_TYPES,
    VERTEX_TYPES,
    VERTICES,
    membership_edges,
    read_vertices,
)
from tallyhouse.plans.graph.revisions import has_ledger, update_player_edges
from tallyhouse.scratch import materialize
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Table, Warehouse

EDGE_METRICS = ("num_games", "subject_points", "object_points")


def _replace_types(table: Table, df: DataFrame, types: Iterable[str]) -> DataFrame:
    partitions = [[type_name] for type_name in types]
    clear_bookmark = any(
        type_name not in ("game", "team") for (type_name,) in partitions
    )
    table.replace_partitions(
        df, partitions, {LISTINGS_BATCH: None} if clear_bookmark else None
    )
    return table.read(partitions)


@load_job
def graph_vertices_load(
    spark: SparkSession,
    source: str,
    types: tuple[str, ...] = VERTEX_TYPES,
    warehouse: str | None = None,
) -> DataFrame:
    """Load player, team and game vertices with JSON properties, replacing only the given types."""
    vertices = Warehouse(spark, warehouse).table(VERTICES)
    return _replace_types(vertices, read_vertices(spark, source, types), types)


@load_job
def graph_player_edges_load(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load edges between players who appeared in the same game, with game and point totals.

    The source must contain all games. For games already loaded, only changes generate pairs.
    """
    edges = Warehouse(spark, warehouse).table(EDGES)
    update_player_edges(
        edges, read_source(spark, source, "game_details"), all_games=True
    )
    return edges.read(zip(PLAYER_EDGE_TYPES))


def load_edges(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Update player edges from a source of only new and revised games, each with all its lines."""
    edges = Warehouse(spark, warehouse).table(EDGES)
    update_player_edges(edges, read_source(spark, source, "game_details"))
    return edges.read(zip(PLAYER_EDGE_TYPES))


def _edge_metrics(edges: Table) -> DataFrame:
    """Read player edges with numeric ids and metrics, which shuffle far less data than strings."""
    metrics = F.from_json(
        "properties", ", ".join(f"{name} bigint" for name in EDGE_METRICS)
    )
    parsed = edges.read(zip(PLAYER_EDGE_TYPES)).withColumn("figures", metrics)
    return parsed.select(
        F.col("subject_identifier").cast("long").alias("src"),
        F.col("object_identifier").cast("long").alias("dst"),
        "edge_type",
        "figures.*",
    )


def _diff_edges(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``_edge_metrics`` snapshots and return each edge's new metrics and ``action``."""
    combined = before.withColumn("is_new", F.lit(False)).union(
        after.withColumn("is_new", F.lit(True))
    )
    state_exprs = [
        F.struct(
            *[
                F.max(F.when(condition, F.col(name))).alias(name)
                for name in EDGE_METRICS
            ]
        ).alias(state)
        for state, condition in (("old", ~F.col("is_new")), ("new", F.col("is_new")))
    ]
    action = (
        F.when(F.isnull("old.num_games"), "inserted")
        .when(F.isnull("new.num_games"), "deleted")
        .when(F.col("old") == F.col("new"), "kept")
    )
    compared = (
        colocate_by_keys(combined, ["src"])
        .groupBy("src", "dst", "edge_type")
        .agg(*state_exprs)
    )
    return compared.select(
        F.col("src").cast("string").alias("subject_identifier"),
        F.col("dst").cast("string").alias("object_identifier"),
        "edge_type",
        "new.*",
        action.otherwise("updated").alias("action"),
    )


@load_job
def graph_edges_incremental_load(
    spark: SparkSession,
    source: str,
    cutoff: date = date(2023, 1, 1),
    warehouse: str | None = None,
) -> DataFrame:
    """Update player edges from new and revised games and return the merge action for each edge.

    If no edges are stored, they are bootstrapped from the games before ``cutoff``, using the
    lowest-ranked line per game and player.
    """
    details = read_source(spark, source, "game_details")
    edges = Warehouse(spark, warehouse).table(EDGES)
    if not has_ledger(edges):
        games = read_source(spark, source, "games").filter(
            F.col("game_date_est") < cutoff
        )
        lines = details.select("game_id", "player_id", *APPEARANCE_RANKING)
        historical_lines = lookup_join(
            lines, games.select("game_id"), ["game_id"], "left_semi"
        )
        initial_lines = materialize(
            dedup_by_key(historical_lines, ["game_id", "player_id"], least=True)
        )
        update_player_edges(edges, initial_lines)

    before = materialize(_edge_metrics(edges))
    update_player_edges(edges, details)
    return _diff_edges(before, _edge_metrics(edges))


def load_graph(
    spark: SparkSession, source: str, warehouse: str, all_games: bool = False
) -> DataFrame:
    """Update player and game vertices and all edges from a source of only new and revised games.

    If the graph was loaded without the ledger, the first run needs a full source and ``all_games``.
    Returns all stored vertices. Team vertices are left unchanged.
    """
    tables = Warehouse(spark, warehouse)
    games = read_source(spark, source, "games")
    details = read_source(spark, source, "game_details")
    update_graph(tables, games, details, all_games)
    return tables.stored(VERTICES).read()


@load_job
def graph_incremental_load(
    spark: SparkSession,
    source: str,
    cutoff: date = date(2023, 1, 1),
    warehouse: str | None = None,
) -> DataFrame:
    """Load games on or after a cutoff date into the graph and return each vertex's merge action.

    The load includes lines with no matching game. An empty graph is bootstrapped from the games
    before ``cutoff``, and a graph loaded without the ledger is rejected. ``outgoing_edges`` holds
    each vertex's out-degree.
    """
    tables = Warehouse(spark, warehouse)
    vertices = tables.table(VERTICES)
    edges = tables.table(EDGES)
    games = read_source(spark, source, "games")
    details = read_source(spark, source, "game_details")
    lines = details.select("game_id", "player_id", "player_name", *APPEARANCE_RANKING)
    is_historical = F.col("game_date_est") < cutoff
    historical_games = Lookup.stored(games.filter(is_historical).select("game_id"))
    if not all(table.progress.get(LISTINGS_BATCH) for table in (vertices, edges)):
        update_graph(
            tables,
            games.filter(is_historical),
            historical_games.join_to(lines, ["game_id"], "left_semi"),
        )

    partitions = [["player"], ["game"]]
    before = materialize(
        vertices.read(partitions).withColumnRenamed("properties", "old")
    )
    update_graph(
        tables,
        games.filter(~is_historical),
        historical_games.join_to(lines, ["game_id"], "left_anti"),
    )
    key = list(VERTICES.key)
    old_properties = F.col("old")
    out_degrees = (
        edges.read()
        .groupBy("subject_identifier", "subject_type")
        .count()
        .toDF(*key, "count")
    )
    action = F.when(old_properties.isNull(), "inserted").when(
        old_properties == F.col("properties"), "kept"
    )
    return (
        vertices.read(partitions)
        .join(before, key, "left")
        .join(out_degrees, key, "left")
        .select(
            *VERTICES.columns,
            F.zeroifnull("count").alias("outgoing_edges"),
            action.otherwise("updated").alias("action"),
        )
    )


@load_job
def graph_membership_edges_load(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the edges from players to their games and teams."""
    memberships = membership_edges(read_source(spark, source, "game_details"))
    return _replace_types(
        Warehouse(spark, warehouse).table(EDGES), memberships, MEMBERSHIP_EDGE_TYPES
    )
