"""A graph connecting members on the same side of a group, without pairwise arcs for large groups.

Regular groups are expanded into arcs. A group with a large side (see ``GroupGraph.crowds``) would
need quadratically many arcs, so it is summarised instead: members on exactly the same sides of all
large groups are equivalent there and form a *cohort*, and only cohorts are linked. The weight
between two members is the weight of their arc plus that of the link between their cohorts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.pairs import (
    GroupingSpec,
    to_bidirectional_arcs,
    find_large_sides,
    same_side_edges,
)
from tallyhouse.operators.skew import Lookup
from tallyhouse.scratch import materialize


@dataclass(frozen=True)
class LargeGroupSummary:
    """Cohort-level summary of all large groups.

    ``members`` maps each ``id`` to its ``cohort`` and the number of large groups it is in, ``own``.
    ``links`` connects each ``cohort`` to itself and to every adjacent cohort, ``other``, with the
    number of ``shared`` large groups and the other cohort's ``size``.
    """

    members: DataFrame
    links: DataFrame

    def to_members(self, cohort_df: DataFrame) -> DataFrame:
        """Join cohort-level rows to each member of the cohort."""
        return Lookup.stored(cohort_df).join_to(self.members, ["cohort"])

    def along_links(self, cohort_df: DataFrame) -> DataFrame:
        """Join cohort-level rows to every linked ``cohort``."""
        return self.links.join(cohort_df.withColumnRenamed("cohort", "other"), "other")

    def annotate(self, arcs: DataFrame) -> DataFrame:
        """Add endpoint cohorts (``cohort``, ``other``) and their ``shared`` count, null if none."""
        cohorts = Lookup.stored(self.members.select("id", "cohort"))
        annotated = arcs
        for key, alias in (("src", "cohort"), ("dst", "other")):
            annotated = cohorts.named(key, alias).join_to(
                annotated, [key], "left", ["src", "dst"]
            )
        # Avoid null join keys: an endpoint with no cohort uses its own id, which matches no cohort.
        join_condition = (F.coalesce("cohort", "src") == F.col("_cohort")) & (
            F.coalesce("other", "dst") == F.col("_other")
        )
        links = self.links.selectExpr("cohort AS _cohort", "other AS _other", "shared")
        return annotated.join(links, join_condition, "left").drop("_cohort", "_other")


@dataclass(frozen=True)
class GroupGraph:
    """A graph of ``vertices`` (``id``, ``home`` side), bidirectional ``arcs`` and large groups."""

    vertices: DataFrame
    arcs: DataFrame
    crowds: LargeGroupSummary | None

    def for_every_vertex(self, results: DataFrame) -> DataFrame:
        """Return one row per vertex ``id``, with nulls for those missing from ``results``."""
        return self.vertices.select("id").join(results, "id", "left")

    def arcs_outside_crowds(self) -> DataFrame:
        """Return the arcs between members that are not already connected by a large group."""
        if self.crowds is None:
            return self.arcs
        return self.crowds.annotate(self.arcs).filter("shared IS NULL")

    def degrees(self) -> DataFrame:
        """Return every ``id`` with its number of neighbours, ``degree``."""
        partials = self.vertices.selectExpr("id", "0L AS part").unionByName(
            self.arcs_outside_crowds().selectExpr("src AS id", "1L AS part")
        )
        if self.crowds:
            by_cohort = self.crowds.links.groupBy("cohort").agg(
                (F.sum("size") - 1).alias("part")
            )
            partials = partials.unionByName(
                self.crowds.to_members(by_cohort).select("id", "part")
            )
        return partials.groupBy("id").agg(F.sum("part").alias("degree"))


def _summarise_large_groups(df: DataFrame, spec: GroupingSpec) -> LargeGroupSummary:
    memberships = materialize(df.select(spec.member, spec.group, spec.side).distinct())
    # Hash each member's memberships to a 128-bit signature, as the set may be too large to collect.
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), spec.group, spec.side)) for seed in (0, 1)
    ]
    signatures = memberships.groupBy(F.col(spec.member).alias("id")).agg(
        F.struct(*hashes).alias("signature"), F.count_distinct(spec.group).alias("own")
    )
    cohorts = materialize(
        signatures.groupBy("signature", "own").agg(
            F.min("id").alias("cohort"), F.count("*").alias("size")
        )
    )
    representatives = memberships.join(
        cohorts, F.col(spec.member) == F.col("cohort"), "left_semi"
    )
    inter_cohort = to_bidirectional_arcs(
        same_side_edges(representatives, spec, find_large_sides(representatives, spec))
    )
    intra_cohort = cohorts.selectExpr("cohort AS src", "cohort AS dst", "own AS weight")
    links = inter_cohort.unionByName(intra_cohort).toDF("cohort", "other", "shared")
    links = links.join(cohorts.selectExpr("cohort AS other", "size"), "other")
    members = Lookup.stored(cohorts).join_to(signatures, ["signature", "own"])
    return LargeGroupSummary(
        materialize(members.select("id", "cohort", "own")), materialize(links)
    )


def build_group_graph(df: DataFrame, spec: GroupingSpec) -> GroupGraph:
    """Build and materialize the graph.

    Duplicate rows are allowed, but member, group and side must not be null.
    """
    vertices = df.groupBy(F.col(spec.member).alias("id")).agg(
        F.min(spec.side).alias("home")
    )
    large_sides = find_large_sides(df, spec)
    summary = None
    if large_sides is not None:
        summary = _summarise_large_groups(
            df.join(large_sides, spec.group, "left_semi"), spec
        )
        df = df.join(large_sides, spec.group, "left_anti")
    edges = materialize(same_side_edges(df, spec, large=None))
    return GroupGraph(vertices, to_bidirectional_arcs(edges), summary)
