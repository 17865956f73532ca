"""Read incoming files as a stream, and replay stored rows through such a file stream."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.filesystem import FileSystem
from tallyhouse.session import (
    SHUFFLE_PARTITIONS,
    limit_split_size,
    get_shuffle_partitions,
    with_defaults,
)
from tallyhouse.sources.publishing import unique_folder_name
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.sinks import ORIGIN_COLUMN

Writer = Callable[[DataFrame, Warehouse], DataStreamWriter]

DELIVERY_COUNT = 3
BATCH_BYTES = 8 * 1024**3
NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


def read_file_stream(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files under ``inbox_dir``, adding each row's file path as ``origin``.

    A backlog is processed in micro-batches of about ``batch_bytes``.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return (
        reader.schema(schema)
        .parquet(inbox_dir)
        .withColumn(ORIGIN_COLUMN, F.col("_metadata.file_path"))
    )


def assign_delivery_by_time(
    df: DataFrame, time_column: str, num_deliveries: int = DELIVERY_COUNT
) -> Column:
    """Bucket rows into ``num_deliveries`` equal date ranges of the non-null ``time_column``."""
    epoch_day = F.unix_date(F.to_date(time_column))
    start_day, end_day = df.agg(F.min(epoch_day), F.max(epoch_day) + 1).first()
    return F.width_bucket(
        epoch_day, F.lit(start_day), F.lit(end_day), F.lit(num_deliveries)
    )


def assign_delivery_by_hash(
    df: DataFrame, num_deliveries: int = DELIVERY_COUNT
) -> Column:
    """Hash rows into ``num_deliveries`` buckets, which spreads related rows across deliveries."""
    return F.pmod(F.xxhash64(*df.columns), F.lit(num_deliveries))


def replay(
    df: DataFrame,
    delivery: Column,
    warehouse: Warehouse,
    stream_name: str,
    writer_factory: Writer,
    idle_batches: bool = True,
) -> None:
    """Land the rows as files, one numbered ``delivery`` at a time, running the stream after each.

    The stream stops after every delivery and restarts from its checkpoint, like a scheduled job.
    A later replay resumes any pending deliveries and lands only rows that have not been landed yet,
    including any additional occurrences of a duplicate row. If ``idle_batches`` is false, expired
    state is not evicted until the next delivery.
    """
    spark = warehouse.spark
    stream_dir = f"{warehouse.folder}/streams/{stream_name}"
    fs = FileSystem(spark, stream_dir)
    pending_dir = f"{stream_dir}/waiting"
    inbox_dir = f"{stream_dir}/inbox"

    def process_available_files() -> None:
        stream_df = read_file_stream(spark, inbox_dir, df.schema)
        # A streaming query keeps the settings it was started with.
        settings = {
            SHUFFLE_PARTITIONS: get_shuffle_partitions(spark),
            NO_DATA_BATCHES_SETTING: idle_batches,
        }
        with with_defaults(spark, settings):
            query = (
                writer_factory(stream_df, warehouse).trigger(availableNow=True).start()
            )
        query.awaitTermination()

    if landed_dirs := [
        folder for folder in (pending_dir, inbox_dir) if fs.names_in(folder)
    ]:
        landed_df = spark.read.schema(df.schema).parquet(
            *landed_dirs, recursiveFileLookup=True
        )
        df = df.exceptAll(landed_df)
    staging_dir = f"{fs.temporary_folder(stream_dir, 'landing')}/rows"
    # Limit the split size, because a partitioned write makes each task sort all of its input rows.
    with limit_split_size(spark):
        df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
            staging_dir
        )
    fs.move(staging_dir, f"{pending_dir}/{unique_folder_name()}")
    fs.make_folder(inbox_dir)

    pending_deliveries = [
        (landing_id, int(folder.removeprefix("delivery=")))
        for landing_id in fs.names_in(pending_dir)
        for folder in fs.names_in(f"{pending_dir}/{landing_id}")
        if folder.startswith("delivery=")
    ]
    for landing_id, delivery_no in sorted(pending_deliveries):
        fs.move(
            f"{pending_dir}/{landing_id}/delivery={delivery_no}",
            f"{inbox_dir}/{landing_id}-{delivery_no}",
        )
        process_available_files()
    if not pending_deliveries:
        process_available_files()
