"""Intermediate results that survive executor loss, either materialized or cached with lineage."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filesystem import FileSystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty checkpoint subdirectory that lasts for the lifetime of the application."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).temporary_folder(checkpoint_dir, label)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to a scratch directory and read them back.

    Like ``checkpoint``, this truncates the lineage. It also gives the planner accurate size
    statistics and allows column pruning, which matters when the result is joined repeatedly.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession, "step"))


class IterationCheckpointer:
    """Materializes each iteration's state, releasing the previous one once it is superseded."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` as the new state. The previous state can no longer be read."""
        previous_dir, self._folder = self._folder, create_scratch_dir(
            rows.sparkSession, "state"
        )
        materialized_df = _write_and_read_back(rows, self._folder)
        if previous_dir:
            FileSystem(rows.sparkSession, previous_dir).release(previous_dir)
        return materialized_df


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and evaluate the aggregate ``metric`` over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    return materialize_and_measure(rows, F.count("*"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
