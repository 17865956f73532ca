"""Graph table specs and the transformations that build them from games, box scores and teams."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import distinct_values
from tallyhouse.operators.graph.pairs import (
    GroupingSpec,
    appearances,
    aggregate_cooccurrences,
)
from tallyhouse.operators.graph.properties import as_edges, as_vertices
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.games.model import read_teams
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import TableSpec

# Allowed vertex and edge types.
VERTEX_TYPES = ("player", "team", "game")
PLAYER_EDGE_TYPES = ("plays_against", "shares_team")
MEMBERSHIP_EDGE_TYPES = {"plays_in": "game", "plays_on": "team"}

# Deduplication keeps the greatest row per game and player, ordered by these columns.
APPEARANCE_RANKING = ("pts", "team_id", "team_abbreviation")

# Stored edges identify teams by abbreviation, while teammate analyses use the team id.
GAME_GROUPING = GroupingSpec(
    member="player_id", group="game_id", side="team_abbreviation"
)
ROSTER_GROUPING = GroupingSpec(member="player_id", group="game_id", side="team_id")

VERTICES = TableSpec(
    name="vertices",
    columns={"identifier": "string", "type": "string", "properties": "string"},
    key=("identifier", "type"),
    partition_by=("type",),
    enums={"type": VERTEX_TYPES},
)

_EDGE_KEY = (
    "subject_identifier",
    "subject_type",
    "object_identifier",
    "object_type",
    "edge_type",
)

EDGES = TableSpec(
    name="edges",
    columns=dict.fromkeys([*_EDGE_KEY, "properties"], "string"),
    key=_EDGE_KEY,
    partition_by=("edge_type",),
    enums={
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": (*PLAYER_EDGE_TYPES, *MEMBERSHIP_EDGE_TYPES),
    },
    # Count of the edge's games with non-null points, per endpoint. At 0, the total reverts to null.
    bookkeeping={"src_measured": "bigint", "dst_measured": "bigint"},
)


def game_vertices(games: DataFrame) -> DataFrame:
    """Build one vertex per game. The winner is the visitor unless ``home_team_wins`` is 1."""
    winner = F.expr(
        "if(home_team_wins = 1, home_team_id, visitor_team_id) AS winning_team"
    )
    return as_vertices(games, "game_id", "game", ["pts_home", "pts_away", winner])


def team_vertices(teams: DataFrame) -> DataFrame:
    """Build one vertex per row of ``teams``, which must already be deduplicated."""
    year_founded = F.col("yearfounded").alias("year_founded")
    properties = ["abbreviation", "nickname", "city", "arena", year_founded]
    return as_vertices(teams, "team_id", "team", properties)


def player_vertices(details: DataFrame, lines: Column | None = None) -> DataFrame:
    """Build one vertex per player by aggregating their box-score rows, including duplicates.

    For pre-aggregated input, ``lines`` gives the number of source rows that each row represents.
    """
    properties = {
        "player_name": F.max("player_name"),
        "number_of_games": F.count("*") if lines is None else F.sum(lines),
        "total_points": F.sum("pts"),
        "teams": distinct_values(F.col("team_id")),
    }
    players = details.groupBy("player_id").agg(
        *[expr.alias(name) for name, expr in properties.items()]
    )
    return as_vertices(players, "player_id", "player", list(properties))


def read_vertices(
    spark: SparkSession, source: str, types: Iterable[str] = VERTEX_TYPES
) -> DataFrame:
    """Build vertices of the given types from the raw source tables."""
    builders = {
        "player": lambda: player_vertices(read_source(spark, source, "game_details")),
        "team": lambda: team_vertices(read_teams(spark, source)),
        "game": lambda: game_vertices(read_source(spark, source, "games")),
    }
    return union_all(builders[vertex_type]() for vertex_type in types)


def game_appearances(details: DataFrame) -> DataFrame:
    """Return each player's team and points per game, the only inputs to player edges."""
    return appearances(details, GAME_GROUPING, "pts", APPEARANCE_RANKING)


def cooccurrence_edges(
    cooccurrences: DataFrame, extra_columns: Sequence[str] = tuple(EDGES.bookkeeping)
) -> DataFrame:
    """Convert ``aggregate_cooccurrences`` output to player edges, retaining ``extra_columns``."""
    return as_edges(
        cooccurrences,
        ("src", "player"),
        ("dst", "player"),
        F.when(F.col("same_side"), "shares_team").otherwise("plays_against"),
        [
            F.col("groups").alias("num_games"),
            F.col("src_total").alias("subject_points"),
            F.col("dst_total").alias("object_points"),
        ],
        extra_columns,
    )


def player_edges(details: DataFrame) -> DataFrame:
    """Build one edge per co-occurring player pair and edge type, from higher id to lower id."""
    return cooccurrence_edges(
        aggregate_cooccurrences(details, GAME_GROUPING, "pts", APPEARANCE_RANKING)
    )


def sort_edges_for_write(edges: DataFrame) -> DataFrame:
    """Sort within partitions so each task writes one file per edge type, clustered by subject."""
    return edges.sortWithinPartitions(
        "edge_type", "subject_identifier", "object_identifier"
    )


def membership_edges(details: DataFrame) -> DataFrame:
    """Build an edge from each player to every distinct game and team in their box-score rows."""
    return union_all(
        as_edges(
            details.select("player_id", f"{object_type}_id").distinct(),
            ("player_id", "player"),
            (f"{object_type}_id", object_type),
            edge_type,
            keep=[F.lit(None).alias(name) for name in EDGES.bookkeeping],
        )
        for edge_type, object_type in MEMBERSHIP_EDGE_TYPES.items()
    )
