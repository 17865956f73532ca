"""One-hop and two-hop neighbourhoods of the vertices in a group graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.bitsets import (
    MAX_READERS,
    assign_bit_positions,
    union_cardinalities,
    union_bitsets,
)
from tallyhouse.operators.graph.group_graph import GroupGraph
from tallyhouse.operators.rows import top_rows_per_key, union_all


def top_neighbours(graph: GroupGraph, k: int) -> DataFrame:
    """Return the top ``k`` arcs per ``src`` by ``weight``, then smaller ``dst``, with ``position``.

    For large groups, only a cohort's top ``k`` neighbours are candidates, plus one extra in case
    the member itself is among them.
    """
    arcs = graph.arcs
    summary = graph.crowds
    order = [F.desc("weight"), "dst"]
    if summary:
        min_ids = top_rows_per_key(summary.members, ["cohort"], ["id"], k + 1)
        linked = summary.along_links(min_ids).selectExpr(
            "cohort", "id AS dst", "shared AS weight"
        )
        candidates = summary.to_members(
            top_rows_per_key(linked, ["cohort"], order, k + 1)
        )
        arcs = (
            summary.annotate(arcs)
            .selectExpr("src", "dst", "weight + coalesce(shared, 0) AS weight")
            .unionByName(
                candidates.filter("id <> dst").selectExpr("id AS src", "dst", "weight")
            )
            .groupBy("src", "dst")
            .agg(F.max("weight").alias("weight"))
        )
    return top_rows_per_key(arcs, ["src"], order, k)


def _add_large_group_bitsets(
    graph: GroupGraph, positions: DataFrame, refs: DataFrame, arc_sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Extend the two-hop references and bitsets to cover paths through large groups."""
    members = graph.crowds.members
    links = graph.crowds.links.select("cohort", "other")
    member_refs = members.select("cohort", "id")
    cohort_sets = union_bitsets(links, union_bitsets(member_refs, positions))
    two_hop_sets = union_bitsets(
        links, cohort_sets.unionByName(union_bitsets(member_refs, arc_sets))
    )
    adjacent_cohorts = (
        graph.crowds.annotate(graph.arcs).select("src", "other").dropna().distinct()
    )
    kinds = [
        (refs, arc_sets),
        (adjacent_cohorts, cohort_sets),
        (members.select("id", "cohort"), two_hop_sets),
    ]

    def tag_id(kind: int) -> Column:
        return F.struct(F.lit(kind).alias("kind"), "id")

    return (
        union_all(
            kind_refs.toDF("owner", "id").withColumn("id", tag_id(kind))
            for kind, (kind_refs, _) in enumerate(kinds)
        ),
        union_all(
            sets.withColumn("id", tag_id(kind)) for kind, (_, sets) in enumerate(kinds)
        ),
    )


def two_hop_reach(graph: GroupGraph, max_readers: int = MAX_READERS) -> DataFrame:
    """Return each vertex's ``degree`` and ``second_hop``, the count of vertices at distance two."""
    positions = assign_bit_positions(graph)
    arcs = graph.arcs.select("src", "dst")
    refs = arcs.union(positions.select("id", "id"))
    bitsets = union_bitsets(arcs, positions)
    if graph.crowds:
        refs, bitsets = _add_large_group_bitsets(graph, positions, refs, bitsets)
    reach = graph.degrees().join(
        union_cardinalities(refs, bitsets, max_readers), "id", "left"
    )
    return reach.selectExpr(
        "id", "degree", "coalesce(size - degree - 1, 0) AS second_hop"
    )
