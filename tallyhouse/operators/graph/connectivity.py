"""Connected components and nearest-source search over shared group memberships.

Both operators take memberships: distinct rows with a member ``id`` and the group columns. They
never generate pairs within a group, so their cost is linear in memberships at any group size.
Memberships are read many times and should be stored or materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.pairs import to_bidirectional_arcs
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import (
    MAX_KEY_ROWS,
    Lookup,
    limit_partitions,
    repeated_join,
)
from tallyhouse.scratch import materialize_and_count


def _undirected_edges(df: DataFrame, left: str, right: str) -> DataFrame:
    """Return the distinct undirected edges between two columns, excluding self-loops."""
    edges = df.select(
        F.greatest(left, right).alias("src"), F.least(left, right).alias("dst")
    )
    return edges.filter("src <> dst").distinct()


def _select_representatives(edges: DataFrame, row_count: int, seed: int) -> Lookup:
    """Map each ``id`` to its ``leader``, the vertex with the lowest hash within two hops."""
    neighbourhoods = to_bidirectional_arcs(edges).selectExpr(
        "src", "explode(array(src, dst)) AS id"
    )
    leader = F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader")

    def select_leaders(df: DataFrame) -> Lookup:
        return Lookup.stored(
            limit_partitions(
                df.groupBy(F.col("src").alias("id")).agg(leader), row_count
            )
        )

    one_hop_leaders = select_leaders(neighbourhoods.withColumnRenamed("id", "leader"))
    return select_leaders(one_hop_leaders.join_to(neighbourhoods, ["id"]))


def _resolve_representatives(
    mappings: Sequence[DataFrame], row_count: int
) -> DataFrame:
    """Resolve each ``id`` in the first mapping to its final ``leader`` and store the result."""
    roots = Lookup.stored(limit_partitions(mappings[-1], row_count))
    for mapping in reversed(mappings[:-1]):
        joined = roots.named("leader", "root").join_to(mapping, ["leader"], "left")
        resolved = joined.select("id", F.coalesce("root", "leader").alias("leader"))
        roots = Lookup.stored(limit_partitions(resolved, row_count))
    return roots.rows


def connected_components(memberships: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each ``id`` with its ``component_id`` (the smallest member) and ``component_size``.

    Each group is first connected as a star around its smallest member. The graph is then contracted
    until no edges remain, in a logarithmic number of progressively smaller iterations regardless of
    diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Joins on large groups, hubs and giant components are salted unless the other side is broadcast.
    """
    row_count = memberships.count()
    centres = limit_partitions(
        memberships.groupBy(*group).agg(F.min("id").alias("centre")), row_count
    )
    stars = _undirected_edges(
        Lookup.stored(centres).join_to(memberships, group), "id", "centre"
    )
    edges, edge_count = materialize_and_count(limit_partitions(stars, row_count))
    mappings = [memberships.select("id").distinct().withColumn("leader", F.col("id"))]
    while edge_count:
        leaders = _select_representatives(edges, edge_count, seed=len(mappings))
        mappings.append(leaders.rows)
        src_relabelled = leaders.named("src", "one").join_to(edges, ["src"])
        relabelled = leaders.named("dst", "other").join_to(src_relabelled, ["dst"])
        contracted = limit_partitions(
            _undirected_edges(relabelled, "one", "other"), edge_count
        )
        edges, edge_count = materialize_and_count(contracted)

    roots = _resolve_representatives(mappings, row_count)
    components = roots.groupBy("leader").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return (
        Lookup.stored(limit_partitions(components, row_count))
        .join_to(roots, ["leader"])
        .drop("leader")
    )


def nearest_source(
    memberships: DataFrame,
    group: Sequence[str],
    sources: DataFrame,
    max_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Return each reachable ``id`` with its nearest ``source_id`` (smallest on ties) and ``hops``.

    Runs a breadth-first search until the frontier is empty. A vertex's neighbours can only be in
    the previous, current or next level, so older levels are not read again.
    """
    min_source = F.min("source_id").alias("source_id")
    frontier, frontier_size = materialize_and_count(
        sources.selectExpr("id", "id AS source_id")
    )
    levels = [frontier]
    with (
        repeated_join(memberships, ["id"], group, max_rows) as join_groups,
        repeated_join(memberships, group, ["id"], max_rows) as join_members,
    ):
        while frontier_size:
            reached_groups = join_groups(levels[-1]).groupBy(*group).agg(min_source)
            reached = join_members(reached_groups).groupBy("id").agg(min_source)
            unvisited = reached.join(
                union_all(levels[-2:]).select("id"), "id", "left_anti"
            )
            frontier, frontier_size = materialize_and_count(unvisited)
            levels.append(frontier)
    return union_all(
        level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)
    )
