"""Hash-bucketed files, which Spark can join and group on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog. All tables registered here are external, so
dropping one leaves its files intact.
"""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_partitions, with_defaults
from tallyhouse.sources.raw import to_ddl

# Target bytes that one task of a bucketed join reads from a table partition.
BUCKET_BYTES = 256 * 1024**2
# Session config key that overrides BUCKET_BYTES when an initial load sizes its buckets.
BUCKET_BYTES_SETTING = "spark.tallyhouse.bucketBytes"


@dataclass(frozen=True)
class BucketSpec:
    """Bucket ``key`` and ``count``. Counts must be powers of two, so any two can be coalesced."""

    key: str
    count: int

    def __post_init__(self) -> None:
        if self.count < 1 or self.count.bit_count() != 1:
            raise ValueError(
                f"the bucket count must be a power of two, not {self.count}"
            )

    def gathered(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Rebalance so that each bucket gets one file rather than one per task, unless skewed."""
        with_bucket_id = df.withColumn(
            "_bucket", F.pmod(F.hash(self.key), F.lit(self.count))
        )
        return with_bucket_id.hint("rebalance", *partition_by, "_bucket").drop(
            "_bucket"
        )


def default_bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, rounded up to a power of two."""
    return 2 ** (get_shuffle_partitions(spark) - 1).bit_length()


def bucket_count_for_size(total_bytes: int, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Return the smallest power-of-two count that fits ``total_bytes`` at ``bucket_bytes`` each."""
    return 2 ** (max(total_bytes - 1, 0) // bucket_bytes).bit_length()


def coalescing_buckets(
    spark: SparkSession, *counts: int
) -> AbstractContextManager[None]:
    """Temporarily enable bucket coalescing, so tables with these counts join without a shuffle.

    Each task reads one bucket of the table with fewer buckets and all matching ones of the other.
    """
    prefix = "spark.sql.bucketing.coalesceBucketsInJoin"
    ratio = max(counts) // min(counts)
    return with_defaults(
        spark, {f"{prefix}.enabled": True, f"{prefix}.maxBucketRatio": ratio}
    )


def create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    columns: Mapping[str, str],
    partition_by: Sequence[str] = (),
    buckets: BucketSpec | None = None,
) -> None:
    """Register the Parquet files at ``path`` as an external table. ``name`` must not exist yet."""
    clauses = [f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet"]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
    if buckets:
        key = buckets.key
        clauses.append(
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets.count} BUCKETS"
        )
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(" ".join([*clauses, f"LOCATION '{location}'"]))
    if partition_by:
        spark.catalog.recoverPartitions(name)


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Reject other table types to avoid deleting data."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"the name {name} belongs to a table or view that the catalog owns"
            )
        spark.sql(f"DROP TABLE {name}")


def temp_catalog_name() -> str:
    """Generate a unique name for a temporary catalog entry."""
    return f"bucketed_{uuid.uuid4().hex}"


def write_bucketed(
    df: DataFrame, path: str, buckets: BucketSpec, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new directory, sorted within buckets."""
    name = temp_catalog_name()
    writer = df.write.format("parquet").partitionBy(*partition_by)
    writer.bucketBy(buckets.count, buckets.key).sortBy(buckets.key).saveAsTable(
        name, path=path
    )
    df.sparkSession.sql(f"DROP TABLE {name}")


def read_bucketed(
    spark: SparkSession, path: str, columns: Mapping[str, str], buckets: BucketSpec
) -> DataFrame:
    """Read the bucketed files at ``path``, exposing their bucketing to the planner."""
    name = temp_catalog_name()
    create_external_table(spark, name, path, columns, buckets=buckets)
    try:
        return spark.table(name).select(*columns)
    finally:
        spark.sql(f"DROP TABLE {name}")
