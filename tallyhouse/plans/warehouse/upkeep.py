"""Warehouse maintenance commands that need only the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filesystem import FileSystem
from tallyhouse.operators.layout import partition_layout
from tallyhouse.operators.rows import union_labelled
from tallyhouse.plans.activity.model import (
    ARRAY_METRICS,
    USERS_CUMULATED,
    metric_coverage,
)
from tallyhouse.plans.players.model import PLAYER_SCD, PLAYERS
from tallyhouse.plans.warehouse.views import CHANGELOGS, TABLES
from tallyhouse.sources.bucketed import BUCKET_BYTES, BucketSpec, bucket_count_for_size
from tallyhouse.sources.changelog import ChangeLog
from tallyhouse.sources.coverage import get_coverage
from tallyhouse.sources.raw import to_ddl
from tallyhouse.sources.tables import LoadOrderError, Warehouse
from tallyhouse.spans import Spans


def list_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the season and date ranges that loads have skipped, without reading data files."""
    target = Warehouse(spark, warehouse)
    coverages = {
        (spec.name, None): get_coverage(target.stored(spec, required=False))
        for spec in (PLAYERS, PLAYER_SCD, USERS_CUMULATED)
    }
    metrics = metric_coverage(target.stored(ARRAY_METRICS, required=False))
    coverages |= {
        (ARRAY_METRICS.name, metric): coverage for metric, coverage in metrics.items()
    }
    gaps = [
        (*table_and_metric, *gap)
        for table_and_metric, coverage in coverages.items()
        if coverage.loaded
        for gap in (Spans.through(coverage.loaded.last) - coverage.loaded).as_text()
    ]
    columns = dict.fromkeys(["table_name", "metric", "first", "last"], "string")
    return spark.createDataFrame(gaps, to_ddl(columns))


def rebucket_table(
    spark: SparkSession,
    warehouse: str,
    table: str,
    buckets: int | None = None,
    key: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Rebucket a stored table and report the file layout of each partition.

    If ``buckets`` is omitted, the count grows as needed to fit the largest partition at
    ``bucket_bytes`` per bucket. ``key`` is required if the table is not bucketed yet.
    """
    target = Warehouse(spark, warehouse).table(
        {spec.name: spec for spec in TABLES}[table]
    )
    current_buckets = target.buckets
    partition_by = target.spec.partition_by
    if not target.exists or not (key or current_buckets):
        raise LoadOrderError(
            f"{table} has to be loaded, and to have buckets or be given a key"
        )
    if buckets is None:
        (max_bytes,) = (
            partition_layout(target.read(), partition_by)
            .agg(F.max("total_bytes"))
            .first()
        )
        required_count = bucket_count_for_size(max_bytes or 0, bucket_bytes)
        buckets = (
            max(required_count, current_buckets.count)
            if current_buckets
            else required_count
        )
    target.rebucket(BucketSpec(key or current_buckets.key, buckets))
    return partition_layout(target.read(), partition_by).withColumn(
        "buckets", F.lit(buckets)
    )


def fold_logs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compact each changelog to one row per key, so its directory can be read as a plain table."""
    logs = {
        spec.name: ChangeLog.open(Warehouse(spark, warehouse), spec)
        for spec in CHANGELOGS
    }
    for log in logs.values():
        log.fold()
    layouts = {
        name: partition_layout(log.table.read(), []) for name, log in logs.items()
    }
    return union_labelled(layouts, "log_name").dropna()


def list_retired(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the count and size of retired files awaiting manual deletion, per table."""
    root = f"{Warehouse(spark, warehouse).folder}/_retired"
    load_dirs = [f"{root}/{name}" for name in FileSystem(spark, root).names_in(root)]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(load_dirs)
    )
    table_name = F.regexp_extract("path", ".*/_retired/[^/]+/([^/]+)", 1).alias(
        "table_name"
    )
    return files.groupBy(table_name).agg(
        F.count("*").alias("file_count"), F.sum("length").alias("total_bytes")
    )
