"""Vertex sets as sparse bitsets: each row has a set ``id``, a ``word`` index and its 64 ``bits``.

Unions and intersections become joins and aggregations on the word index. Each row covers up to 64
vertices, and row size is independent of set size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bitmaps import single_bit
from tallyhouse.operators.graph.group_graph import GroupGraph
from tallyhouse.operators.skew import salted_join, spread
from tallyhouse.scratch import materialize

WORD_BITS = 64
# Each reference to a set fans out to all its words, so sets are salted sooner than other hot keys.
MAX_READERS = 2_048


def assign_bit_positions(graph: GroupGraph) -> DataFrame:
    """Return a singleton bitset per vertex, packing those with the same ``home`` together."""
    position = F.col("number")
    numbered = graph.vertices.orderBy("home", "id").withColumn(
        "number", F.monotonically_increasing_id()
    )
    word = F.expr(f"number div {WORD_BITS}").alias("word")
    return materialize(
        numbered.select("id", word, single_bit(position % WORD_BITS).alias("bits"))
    )


def union_bitsets(refs: DataFrame, bitsets: DataFrame) -> DataFrame:
    """Union the bitsets of each owner. ``refs`` has two columns: the owner, then the set id."""
    joined = refs.toDF("owner", "id").join(bitsets, "id")
    return joined.groupBy(F.col("owner").alias("id"), "word").agg(
        F.bit_or("bits").alias("bits")
    )


def join_bitset_words(
    refs: DataFrame, bitsets: DataFrame, max_readers: int = MAX_READERS
) -> DataFrame:
    """Join each (``owner``, set ``id``) row to every word of that set, salting hot sets."""
    materialized = materialize(spread(refs, ["owner", "id"]))
    return salted_join(materialized, bitsets, ["id"], ["owner"], max_readers)


def union_cardinalities(
    refs: DataFrame, bitsets: DataFrame, max_readers: int = MAX_READERS
) -> DataFrame:
    """Return the ``size`` of each set that ``union_bitsets`` would produce, without building it.

    An owner's largest set is never expanded: its size is added, and its words are only probed. A
    huge set referenced by every owner therefore costs no more than a small one.
    """
    bitsets = materialize(bitsets)
    sizes = materialize(
        bitsets.groupBy("id").agg(F.sum(F.bit_count("bits")).alias("size"))
    )
    refs = refs.toDF("owner", "id")
    largest = materialize(
        refs.join(sizes, "id")
        .groupBy("owner")
        .agg(F.max_by("id", "size").alias("largest"), F.max("size").alias("size"))
    )
    other_refs = refs.join(largest, "owner").filter("id <> largest").drop("size")
    extra_counts = (
        join_bitset_words(other_refs, bitsets, max_readers)
        .groupBy("owner", "largest", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .join(bitsets.toDF("largest", "word", "known"), ["largest", "word"], "left")
        .selectExpr("owner", "bit_count(bits & ~coalesce(known, 0L)) AS size")
    )
    partial_counts = extra_counts.unionByName(largest.drop("largest"))
    return partial_counts.groupBy(F.col("owner").alias("id")).agg(
        F.sum("size").alias("size")
    )
