"""Teammate graph analytics. Two players are teammates if they share a team's roster in a game."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.graph.connectivity import connected_components, nearest_source
from tallyhouse.operators.graph.group_graph import GroupGraph, build_group_graph
from tallyhouse.operators.graph.neighbours import top_neighbours, two_hop_reach
from tallyhouse.operators.graph.propagation import label_propagation, pagerank
from tallyhouse.operators.graph.triangles import triangle_counts
from tallyhouse.operators.running import first_rows
from tallyhouse.operators.skew import Lookup
from tallyhouse.plans.graph.model import ROSTER_GROUPING
from tallyhouse.scratch import materialize, materialize_and_count
from tallyhouse.sources.raw import read_source

ROSTER_KEY = (ROSTER_GROUPING.group, ROSTER_GROUPING.side)


def _build_teammate_graph(spark: SparkSession, source: str) -> GroupGraph:
    return build_group_graph(
        read_source(spark, source, "game_details"), ROSTER_GROUPING
    )


def _memberships(game_details: DataFrame) -> DataFrame:
    return materialize(
        game_details.selectExpr("player_id AS id", *ROSTER_KEY).distinct()
    )


@job
def top_teammates(spark: SparkSession, source: str, top: int = 3) -> DataFrame:
    """Find each player's most frequent teammates."""
    return top_neighbours(_build_teammate_graph(spark, source), top).selectExpr(
        "src AS player_id", "position", "dst AS teammate_id", "weight AS shared_games"
    )


@job
def teammates_two_hop_reach(spark: SparkSession, source: str) -> DataFrame:
    """Count each player's direct teammates and the players exactly two hops away."""
    return two_hop_reach(_build_teammate_graph(spark, source)).toDF(
        "player_id", "teammates", "second_hop"
    )


@job
def teammate_triangles(spark: SparkSession, source: str) -> DataFrame:
    """Compute each player's triangle count and local clustering coefficient."""
    return triangle_counts(_build_teammate_graph(spark, source)).selectExpr(
        "id AS player_id",
        "degree AS teammates",
        "triangles",
        "coalesce(try_divide(2 * triangles, degree * (degree - 1)), 0) AS clustering",
    )


@job
def teammate_components(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    memberships = _memberships(read_source(spark, source, "game_details"))
    return connected_components(memberships, ROSTER_KEY).withColumnRenamed(
        "id", "player_id"
    )


@job
def teammate_separation(
    spark: SparkSession, source: str, top_share: float = 0.001
) -> DataFrame:
    """Compute each player's degrees of separation from the nearest top single-game scorer."""
    game_details = read_source(spark, source, "game_details")
    max_points = game_details.groupBy(F.col("player_id").alias("id")).agg(
        F.max("pts").alias("best")
    )
    players, player_count = materialize_and_count(max_points)
    # Use exact arithmetic: a float product can slightly exceed an integer and be rounded up.
    source_count = math.ceil(Fraction(str(top_share)) * player_count)
    top_scorers = first_rows(players, [F.desc_nulls_last("best"), "id"], source_count)
    distances = nearest_source(_memberships(game_details), ROSTER_KEY, top_scorers)
    return players.join(distances, "id", "left").selectExpr(
        "id AS player_id", "hops", "source_id"
    )


@job
def player_pagerank(
    spark: SparkSession, source: str, iterations: int = 20
) -> DataFrame:
    """Compute each player's PageRank in the teammate graph, weighted by shared games."""
    return pagerank(_build_teammate_graph(spark, source), iterations).withColumnRenamed(
        "id", "player_id"
    )


@job
def teammate_communities(
    spark: SparkSession, source: str, iterations: int = 10
) -> DataFrame:
    """Detect communities of frequent teammates using label propagation."""
    labels = label_propagation(_build_teammate_graph(spark, source), iterations)
    community_sizes = Lookup.stored(labels.groupBy("label").count())
    return community_sizes.join_to(labels, ["label"]).selectExpr(
        "id AS player_id", "label AS community_id", "count AS community_size"
    )
