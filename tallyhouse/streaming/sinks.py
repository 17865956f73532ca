"""Write a stream's micro-batches to warehouse tables.

Writes that must be applied exactly once use numbered *commits*. The target table stores its commit
sequence number together with its rows, and a tracking table records what each commit processed, in
one partition per commit. The tracking table is written first, so an interrupted commit is ignored
and then overwritten. None of this depends on the stream's checkpoint, which can therefore be lost
or replaced.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.scratch import cached
from tallyhouse.sources.tables import Warehouse

# The column that identifies a row's source file.
ORIGIN_COLUMN = "origin"


def batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    prepare: Callable[[DataFrame], DataFrame],
    store: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that runs ``prepare`` on each micro-batch and ``store`` on the cached result.

    The checkpoint is saved in the warehouse under ``stream_name``. The last batch is reprocessed
    after a crash, so ``store`` must be idempotent. Rows from non-file sources get the query ID and
    batch ID as their ``origin``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if ORIGIN_COLUMN not in batch_df.columns:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_df = batch_df.withColumn(
                ORIGIN_COLUMN, F.lit(f"{query_id}/{batch_id}")
            )
        with cached(prepare(batch_df)) as changes_df:
            store(changes_df)

    checkpoint_dir = f"{warehouse.folder}/streams/{stream_name}/progress"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)
