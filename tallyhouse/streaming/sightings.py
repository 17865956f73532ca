"""Streaming deduplication that never drops a row for arriving late."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEDUP_WINDOW = timedelta(days=2)


def deduplicate_stream(df: DataFrame, memory: timedelta = DEDUP_WINDOW) -> DataFrame:
    """Drop duplicates seen within the ``memory`` window and add the processing time as ``seen_at``.

    The watermark uses processing time, so no row is ever considered late, regardless of its event
    time or when its file arrives. The state store still holds only recently seen rows.
    """

    # Spark's deduplication shuffles every duplicate, so all rows of a hot key would go to one task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema)
        .withColumn("seen_at", F.current_timestamp())
        .withWatermark("seen_at", f"{memory // timedelta(milliseconds=1)} milliseconds")
        .dropDuplicatesWithinWatermark(df.columns)
    )
