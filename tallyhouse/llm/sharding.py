"""Bin packing of indivisible groups of rows into as few fixed-capacity shards as possible.

Spark computes group sizes and ranks the groups within each size. Bin packing needs only the
histogram of group sizes, whose length is at most sqrt(2 * total size): 15 million entries for
100 TB, regardless of the number of groups.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bin_packing import (
    ItemRun,
    best_fit_decreasing,
    find_balanced_capacity,
    rebalance_bins,
)
from tallyhouse.llm.columns import pack_rows
from tallyhouse.llm.prefix_sums import with_prefix_sums
from tallyhouse.operators.skew import Lookup, as_lookup
from tallyhouse.scratch import materialize

# Ranks per block in the range join of groups to runs, so each group is compared with few runs.
RANK_BLOCK = 4096


def _rank_block(rank: Column) -> Column:
    return F.call_function("div", rank, F.lit(RANK_BLOCK))


def _runs(spark: SparkSession, packing: Iterable[ItemRun]) -> DataFrame:
    """Map each size's rank ranges (``first`` to ``last``) to shards, one row per rank block."""
    run_type = pa.struct([(name, pa.int64()) for name in ItemRun._fields])
    runs = pa.array(map(tuple, packing), run_type)
    last = F.col("first") + F.col("items") - 1
    return spark.createDataFrame(pa.Table.from_struct_array(runs)).select(
        "size",
        "first",
        last.alias("last"),
        F.col("bin").cast("int").alias("shard"),
        F.explode(F.sequence(_rank_block(F.col("first")), _rank_block(last))).alias(
            "block"
        ),
    )


def _assign_group_shards(
    members: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    group_size = F.greatest(F.sum("size"), F.lit(1))
    groups = materialize(members.groupBy("group").agg(group_size.alias("size")))
    counts = groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    histogram = list(zip(counts["size"].to_pylist(), counts["count"].to_pylist()))
    packing = best_fit_decreasing(
        histogram, capacity or find_balanced_capacity(histogram, shards)
    )
    runs = _runs(
        members.sparkSession, rebalance_bins(packing, shards) if shards else packing
    )
    ranked = with_prefix_sums(groups, ["size"], ["group"], {"rank": F.lit(1)})
    return (
        ranked.withColumn("block", _rank_block(F.col("rank")))
        .join(as_lookup(runs), ["size", "block"])
        .filter(F.col("rank").between(F.col("first"), F.col("last")))
        .select("group", "shard")
    )


def assign_shards(
    rows: DataFrame,
    group: Column,
    size: Column,
    key: str = "doc_id",
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, both numbered consecutively from 0.

    Pass either the ``capacity`` per shard or the number of ``shards`` to fill roughly evenly. Rows
    with the same ``group`` (including null) get consecutive slots in one shard, ordered by ``key``.
    A group that exceeds the capacity gets its own shard. Null sizes count as 0, and each group has
    a minimum size of 1. Groups of equal size are ordered by hash. Duplicate rows each get a slot,
    existing ``shard`` and ``slot`` columns are replaced, and empty input produces empty output.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    members = materialize(
        pack_rows(rows, group=F.xxhash64(group), size=size.cast("long"), key=F.col(key))
    )
    shard_lookup = Lookup.stored(_assign_group_shards(members, capacity, shards))
    with_shards = shard_lookup.join_to(members, ["group"], varying=["key"])
    with_slots = with_prefix_sums(
        with_shards, ["shard"], ["group", "key"], {"slot": F.lit(1)}
    )
    data_cols = rows.drop("shard", "slot").columns
    return with_slots.select(
        *[F.col("row")[name].alias(name) for name in data_cols], "shard", "slot"
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet to a new ``path``, partitioned by shard. Each file holds a range of slots."""
    partitioned = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(path)
