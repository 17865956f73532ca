"""SparkSession setup and concurrency helpers. Jobs also work with sessions created elsewhere."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Largest Parquet split that one task can sort, given that rows expand about 10x in memory.
SORTED_SPLIT_BYTES = 32 * 1024**2

SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Join tables with different power-of-two bucket counts without shuffling either side.
    "spark.sql.bucketing.coalesceBucketsInJoin.enabled": "true",
    # Reuse compiled code across the repeated steps of loops, loaders and streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for each column expression makes building a plan 5x slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for work that adaptive query execution cannot size.

    Uses ``spark.sql.shuffle.partitions`` if set and otherwise the default parallelism, as Spark's
    default of 200 suits neither a laptop nor a large cluster.
    """
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def with_defaults(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap input splits at a size tasks can sort in memory, unless already set."""
    return with_defaults(
        spark, {"spark.sql.files.maxPartitionBytes": SORTED_SPLIT_BYTES}
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle.

    Waits for all actions, then returns their results or raises the first error, in argument order.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
