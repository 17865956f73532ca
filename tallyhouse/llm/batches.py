"""Helpers for passing text to Python workers in batches sized independently of the corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024**2


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already configures a limit.

    Spark's default suits narrow rows, but text processing uses many times the input size in memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slices_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``max_cost``. An oversized item gets its own."""
    cumulative_costs = np.cumsum(costs, dtype=np.int64)
    start = 0
    while start < len(costs):
        limit = cumulative_costs[start] - costs[start] + max_cost
        stop = max(
            start + 1, int(np.searchsorted(cumulative_costs, limit, side="right"))
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` bytes each, without splitting any text."""
    return slices_by_cost(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, mapping nulls to empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
