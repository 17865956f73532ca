"""Weighted PageRank and label propagation on a group graph."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.group_graph import LargeGroupSummary, GroupGraph
from tallyhouse.operators.rows import top_rows_per_key, union_all
from tallyhouse.operators.skew import MAX_KEY_ROWS, as_lookup, repeated_join
from tallyhouse.scratch import IterationCheckpointer, materialize

# Checkpoint at this interval to bound both the plan size and the recomputation after a failure.
SHUFFLES_PER_CHECKPOINT = 7


def _iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    checkpoint_interval: int,
) -> DataFrame:
    checkpointer = IterationCheckpointer()
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % checkpoint_interval == 0 or iteration == iterations:
            state = checkpointer.replace(state)
    return state


def _weighted_degrees(graph: GroupGraph) -> DataFrame:
    """Return the weighted degree (``strength``) of each ``id`` that has neighbours."""
    weights = graph.arcs.selectExpr("src AS id", "weight")
    if large_groups := graph.crowds:
        cohort_weights = large_groups.links.groupBy("cohort").agg(
            F.expr("sum(shared * size) AS met")
        )
        weights = weights.union(
            large_groups.to_members(cohort_weights).selectExpr("id", "met - own")
        )
    totals = weights.groupBy("id").agg(F.sum("weight").alias("strength"))
    return materialize(totals.filter("strength > 0"))


def _score_key(graph: GroupGraph, column: str) -> Column:
    """Build the score key. Cohorts reuse member ids, so keys are tagged if large groups exist."""
    if not graph.crowds:
        return F.col(column)
    return F.struct(
        F.col(column).alias("id"), F.lit(column in ("cohort", "other")).alias("pooled")
    )


def _build_transitions(
    graph: GroupGraph, weighted_degrees: DataFrame
) -> list[DataFrame]:
    """Build one iteration's transitions, each passing a score ``share`` from ``holder`` to ``next``.

    Arcs need a single transition. Large groups need three: scores are aggregated per cohort,
    propagated along cohort links and distributed to the members, minus each member's own
    contribution.
    """

    def build_transition(
        df: DataFrame, src_col: str, dst_col: str, share_expr: str
    ) -> DataFrame:
        endpoints = _score_key(graph, src_col), _score_key(graph, dst_col)
        return df.select(*endpoints, F.expr(share_expr).cast("double")).toDF(
            "holder", "next", "share"
        )

    arcs = graph.arcs.withColumnRenamed("src", "id").join(weighted_degrees, "id")
    arc_transition = build_transition(arcs, "id", "dst", "weight / strength")
    if not graph.crowds:
        return [arc_transition]
    members = graph.crowds.members.join(weighted_degrees, "id")
    self_loops = build_transition(weighted_degrees, "id", "id", "1")
    member_to_cohort = build_transition(members, "id", "cohort", "1 / strength")
    return [
        union_all(
            [
                arc_transition,
                member_to_cohort,
                build_transition(members, "id", "id", "-own / strength"),
            ]
        ),
        union_all(
            [
                self_loops,
                build_transition(graph.crowds.links, "cohort", "other", "shared"),
            ]
        ),
        union_all([self_loops, build_transition(members, "cohort", "id", "1")]),
    ]


def pagerank(
    graph: GroupGraph,
    iterations: int,
    damping: float = 0.85,
    max_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Compute the PageRank ``score`` per ``id``. Scores start at 1; isolated vertices stay at 1."""
    weighted_degrees = _weighted_degrees(graph)
    dst_key = F.col("next").alias("holder")
    incoming_score = F.expr("sum(share * score) AS score")
    damped_score = 1 - damping + damping * F.col("score")

    with ExitStack() as stack:
        transition_joins = [
            stack.enter_context(
                repeated_join(transition, ["holder"], ["next"], max_rows)
            )
            for transition in _build_transitions(graph, weighted_degrees)
        ]

        def update_scores(scores: DataFrame) -> DataFrame:
            for join_transition in transition_joins:
                scores = join_transition(scores).groupBy(dst_key).agg(incoming_score)
            return scores.withColumn("score", damped_score)

        initial_scores = weighted_degrees.select(
            _score_key(graph, "id"), F.lit(1.0)
        ).toDF("holder", "score")
        scores = _iterate(
            initial_scores,
            update_scores,
            iterations,
            SHUFFLES_PER_CHECKPOINT // len(transition_joins),
        )
    scores = scores.select("holder.id" if graph.crowds else "holder", "score").toDF(
        "id", "score"
    )
    return graph.for_every_vertex(scores).fillna({"score": 1.0})


def _add_large_group_votes(
    large_groups: LargeGroupSummary, labels: DataFrame, votes: DataFrame
) -> DataFrame:
    """Add the votes from large groups to the ``votes`` received along arcs.

    Among labels that reach a member only through large groups, only the top-weighted one can win.
    That is the cohort's top label, or its runner-up once the member's own votes are subtracted.
    """
    member_labels = large_groups.members.join(labels, "id")
    label_counts = large_groups.along_links(
        member_labels.groupBy("cohort", "label").count()
    )
    vote_sum = F.expr("sum(shared * count) AS pool")
    cohort_votes = as_lookup(label_counts.groupBy("cohort", "label").agg(vote_sum))
    top_labels = top_rows_per_key(
        cohort_votes, ["cohort"], [F.desc("pool"), "label"], 2
    )
    candidates = large_groups.to_members(top_labels).selectExpr(
        "id", "label", "0L AS votes"
    )
    total_votes = F.expr(
        "votes + coalesce(pool - if(label = held, own, 0), 0) AS votes"
    )
    return (
        votes.unionByName(candidates)
        .join(member_labels.withColumnRenamed("label", "held"), "id", "left")
        .join(cohort_votes, ["cohort", "label"], "left")
        .select("id", "label", total_votes)
        .filter("votes > 0")
    )


def label_propagation(
    graph: GroupGraph, iterations: int, max_rows: int = MAX_KEY_ROWS
) -> DataFrame:
    """Compute the community ``label`` of each ``id``, initialized to the id itself.

    Updates are synchronous: each vertex takes the label with the highest total weight among its
    neighbours. Ties go to the smallest label, so the result does not depend on partitioning.
    """
    dst_key = F.col("dst").alias("id")
    vote_sum = F.sum("weight").alias("votes")
    top_label = F.min_by("label", F.struct(-F.col("votes"), "label")).alias("label")
    arcs = graph.arcs.withColumnRenamed("src", "id")

    with repeated_join(arcs, ["id"], ["dst"], max_rows) as join_arcs:

        def update_labels(labels: DataFrame) -> DataFrame:
            votes = join_arcs(labels).groupBy(dst_key, "label").agg(vote_sum)
            if graph.crowds:
                votes = _add_large_group_votes(graph.crowds, labels, votes)
            return votes.groupBy("id").agg(top_label)

        # With large groups, each iteration reads the labels several times, so always checkpoint.
        checkpoint_interval = 1 if graph.crowds else SHUFFLES_PER_CHECKPOINT // 2
        initial_labels = graph.vertices.selectExpr("id", "id AS label")
        labels = _iterate(
            initial_labels, update_labels, iterations, checkpoint_interval
        )
    return graph.for_every_vertex(labels).withColumn("label", F.coalesce("label", "id"))
