"""Row clustering for partitioned writes, and file statistics for the written partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_for_write(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Cluster rows so that a partitioned write produces a few large, sorted files.

    Rebalancing colocates each partition's rows like ``repartition``, but splits large partitions
    across tasks. Sorting is local to each task; list the lowest-cardinality columns first.
    """
    return df.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *sort_by
    )


def partition_layout(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return row, file and byte counts per partition. ``df`` must be read directly from files."""
    file_stats = df.groupBy(
        *partition_by,
        "_metadata.file_path",
        F.col("_metadata.file_size").alias("bytes")
    ).count()
    return file_stats.groupBy(*partition_by).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("bytes").alias("total_bytes"),
        F.min("bytes").alias("smallest_file_bytes"),
        F.max("bytes").alias("largest_file_bytes"),
    )
