"""Traversal of graphs with at most one outgoing edge per vertex, such as pagination links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import max_key_rows, salted_join
from tallyhouse.scratch import IterationCheckpointer


def find_reachable_ids(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``id`` with its minimum ``depth`` in hops from any source.

    ``sources`` has one column and ``edges`` two; nulls are ignored. Chains may merge and contain
    cycles. Pointer jumping doubles the stride each iteration, so a chain of a million vertices
    takes about twenty iterations. Vertices where many chains merge are salted.
    """
    id_ckpt = IterationCheckpointer()
    jump_ckpt = IterationCheckpointer()
    visited = id_ckpt.replace(
        sources.toDF("id").dropna().distinct().selectExpr("id", "0L AS depth")
    )
    jumps = edges.toDF("id", "target").dropna()
    stride = 1
    previous_count = 0
    while (count := visited.count()) > previous_count:
        candidates = visited.join(jumps, "id").select("target", F.col("depth") + stride)
        min_depths = (
            visited.union(candidates).groupBy("id").agg(F.min("depth").alias("depth"))
        )
        left = jumps.toDF("id", "via")
        right = jumps.toDF("via", "target")
        doubled = salted_join(left, right, ["via"], ["id"], max_key_rows(jumps)).drop(
            "via"
        )
        visited = id_ckpt.replace(min_depths)
        jumps = jump_ckpt.replace(doubled)
        stride, previous_count = 2 * stride, count
    return visited
