"""Exact per-vertex triangle counts for a group graph, without enumerating the triangles.

The helpers count *closed walks* of length three. A triangle contributes two such walks to each of
its vertices, one in each direction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.bitsets import (
    MAX_READERS,
    assign_bit_positions,
    union_bitsets,
    join_bitset_words,
)
from tallyhouse.operators.graph.group_graph import LargeGroupSummary, GroupGraph
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import as_lookup
from tallyhouse.scratch import materialize


def _walks_along_arcs(
    arcs: DataFrame, degrees: DataFrame, bit_positions: DataFrame, max_readers: int
) -> DataFrame:
    """Count one walk per common neighbour of an arc's endpoints, probing from the lower-degree one."""
    neighbour_bitsets = materialize(
        union_bitsets(arcs.select("src", "dst"), bit_positions)
    )
    oriented_arcs = (
        arcs.join(degrees.toDF("src", "src_degree"), "src")
        .join(degrees.toDF("dst", "dst_degree"), "dst")
        .filter("src_degree > dst_degree OR (src_degree = dst_degree AND src > dst)")
        .selectExpr("src AS owner", "dst AS id")
    )
    return (
        join_bitset_words(oriented_arcs, neighbour_bitsets, max_readers)
        .join(neighbour_bitsets.toDF("owner", "word", "known"), ["owner", "word"])
        .selectExpr(
            "explode(array(owner, id)) AS id", "bit_count(bits & known) AS walks"
        )
    )


def _walks_with_one_large_group_step(
    arcs: DataFrame, large_groups: LargeGroupSummary
) -> DataFrame:
    """Count walks for triangles formed by two arcs from one vertex and closed by a large group."""
    arcs_per_cohort = arcs.groupBy("src", F.col("other").alias("cohort")).count()
    linked_cohorts = large_groups.along_links(arcs_per_cohort).groupBy(
        "src", F.col("cohort").alias("other")
    )
    closed_wedges = arcs.join(
        linked_cohorts.agg((F.sum("count") - 1).alias("partners")), ["src", "other"]
    )
    # The apex counts each triangle from both of its arcs; the other vertices from only one.
    return closed_wedges.selectExpr(
        "stack(2, src, partners, dst, 2 * partners) AS (id, walks)"
    )


def _walks_with_multiple_large_group_steps(
    arcs: DataFrame, large_groups: LargeGroupSummary
) -> DataFrame:
    """Count walks for triangles whose apex reaches both other vertices through large groups.

    The base edge is either an arc or a cohort link.
    """
    base_keys = ["cohort", "other"]
    adjacency = large_groups.links.select(*base_keys)

    def join_apexes(base_edges: DataFrame) -> DataFrame:
        apexes = large_groups.links.selectExpr(
            "cohort", "other AS apex", "size AS apexes"
        )
        return base_edges.join(apexes, "cohort").join(
            adjacency.toDF("other", "apex"), ["other", "apex"]
        )

    apex_count = F.sum("apexes").alias("apexes")
    arc_triangles = materialize(join_apexes(arcs.groupBy(*base_keys).count()))
    base_arcs = arcs.join(
        as_lookup(arc_triangles.groupBy(*base_keys).agg(apex_count)), base_keys
    )
    apex_walks = arc_triangles.selectExpr("apex AS cohort", "count AS walks")
    # Exclude each member from its own neighbours, and both endpoints of a link from its apexes.
    link_walks = (
        join_apexes(large_groups.links)
        .groupBy(*base_keys, "size")
        .agg(apex_count)
        .selectExpr("cohort", "(size - int(cohort = other)) * (apexes - 2) AS walks")
    )
    total_walks = F.sum("walks").alias("walks")
    cohort_walks = apex_walks.unionByName(link_walks).groupBy("cohort").agg(total_walks)
    return base_arcs.selectExpr("src AS id", "2 * apexes AS walks").unionByName(
        large_groups.to_members(cohort_walks).select("id", "walks")
    )


def triangle_counts(graph: GroupGraph, max_readers: int = MAX_READERS) -> DataFrame:
    """Return each vertex ``id`` with its ``degree`` and the number of ``triangles`` containing it."""
    arcs = graph.arcs_outside_crowds()
    degrees = materialize(graph.degrees())
    partial_counts = [
        _walks_along_arcs(arcs, degrees, assign_bit_positions(graph), max_readers)
    ]
    if graph.crowds:
        partial_counts.append(_walks_with_one_large_group_step(arcs, graph.crowds))
        partial_counts.append(
            _walks_with_multiple_large_group_steps(arcs, graph.crowds)
        )
    walk_counts = (
        union_all(partial_counts).groupBy("id").agg(F.sum("walks").alias("walks"))
    )
    return degrees.join(walk_counts, "id", "left").selectExpr(
        "id", "degree", "coalesce(walks, 0) div 2 AS triangles"
    )
