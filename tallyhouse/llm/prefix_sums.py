"""Distributed prefix sums over ordered rows, without sending all rows of a key to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.llm.columns import pack_rows
from tallyhouse.operators.skew import as_lookup
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``values`` with its exclusive prefix sum per key.

    Rows are range-partitioned by key and ascending ``order``, so a hot key spans many partitions.
    Each partition is summed locally and then offset by the totals of the preceding partitions. Null
    is treated as a regular key, and ties in ``order`` are broken arbitrarily.
    """
    packed_df = pack_rows(
        df,
        key=F.struct(*keys) if keys else F.lit(0),
        place=F.struct(*order),
        value=F.struct(*[value.alias(name) for name, value in values.items()]),
    )
    partitioned_df = packed_df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "key", "place"
    )
    # Every action resamples the range bounds, so the partition ids must be materialized.
    materialized_df = materialize(
        partitioned_df.withColumn("slice", F.spark_partition_id())
    )

    def sum_preceding(window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        sums = {name: F.sum(F.col("value")[name]).over(frame) for name in values}
        return F.struct(
            *[F.coalesce(total, F.lit(0)).alias(name) for name, total in sums.items()]
        )

    totals_df = materialized_df.groupBy("key", "slice").agg(
        F.struct(*[F.sum(F.col("value")[name]).alias(name) for name in values]).alias(
            "value"
        )
    )
    offsets_df = totals_df.select(
        "key",
        "slice",
        sum_preceding(Window.partitionBy("key").orderBy("slice")).alias("offset"),
    )
    local_sums_df = materialized_df.withColumn(
        "local", sum_preceding(Window.partitionBy("key", "slice").orderBy("place"))
    )
    sums = [
        (F.col("offset")[name] + F.col("local")[name]).alias(name) for name in values
    ]
    return local_sums_df.join(as_lookup(offsets_df), ["key", "slice"]).select(
        "row.*", *sums
    )
