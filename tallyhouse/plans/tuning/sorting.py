"""Write any table in a compression-friendly sort order inferred from its data."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.functions.text import quoted
from tallyhouse.operators.quality import require_same_rows
from tallyhouse.operators.rows import union_labelled
from tallyhouse.operators.sketches import compressing_order
from tallyhouse.session import run_concurrently, limit_split_size
from tallyhouse.sources.files import folder_size
from tallyhouse.sources.schemas import get_column_types
from tallyhouse.sources.tables import StagedLoad, TableSpec, Warehouse


def write_sorted(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    stop_share: float = 0.5,
    partition_by: Sequence[str] = (),
    only_if_smaller: bool = False,
) -> DataFrame:
    """Overwrite a table with ``df``, sorting each file by ``compressing_order``; return a report.

    Sorting within Spark partitions avoids key skew, and only partitioned writes need a shuffle.
    The staged files are published only if they match the input when read back. The report has one
    row per column and compares the sorted and unsorted sizes. Time-ordered input may compress
    better as is; with ``only_if_smaller``, the unsorted copy is published if sorting saves nothing.
    """
    spec = TableSpec(name, get_column_types(df.schema), partition_by=partition_by)
    spark = warehouse.spark
    table = warehouse.table(spec)

    def stage_and_measure(sort_order: Iterable[str]) -> tuple[StagedLoad, int]:
        partitioned_df = df.hint("rebalance", *partition_by) if partition_by else df
        keys = [quoted(column) for column in (*partition_by, *sort_order)]
        load = table.stage(
            partitioned_df.sortWithinPartitions(keys) if keys else partitioned_df
        )
        return load, folder_size(spark, f"{load.folder}/rows").first().total_bytes or 0

    find_order = partial(compressing_order, df, stop_share, partition_by)
    order, (unused_load, unsorted_bytes) = run_concurrently(
        spark, find_order, partial(stage_and_measure, ())
    )
    selected_load, sorted_bytes = stage_and_measure(order)
    if only_if_smaller and unsorted_bytes <= sorted_bytes:
        selected_load, unused_load = unused_load, selected_load
    table.folder.discard(unused_load.folder)
    with table.checking(selected_load) as staged_df:
        row_count = require_same_rows(
            df, staged_df, f"{name} does not read back as it was written"
        )
    table.publish(selected_load)

    positions = {column: position for position, column in enumerate(order, 1)}
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(positions.get(column)).cast("int").alias("sort_position"),
            F.lit(order.get(column)).cast("long").alias("prefix_distinct"),
        )
        for column in df.columns
    ]
    metrics = {
        "row_count": row_count,
        "unsorted_bytes": unsorted_bytes,
        "sorted_bytes": sorted_bytes,
        "bytes_saved": unsorted_bytes - sorted_bytes,
    }
    metric_columns = [
        F.lit(value).cast("long").alias(metric) for metric, value in metrics.items()
    ]
    return spark.range(1).select(F.inline(F.array(*column_stats)), *metric_columns)


@load_job
def auto_sorted_write(
    spark: SparkSession,
    source: str,
    tables: tuple[str, ...] = ("web_events", "game_details", "player_seasons"),
    stop_share: float = 0.5,
    only_if_smaller: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Write each table in a sort order chosen for compression and report the bytes saved.

    Accepts any ``<table>.parquet`` in the source and writes it as ``<table>_sorted``.
    """
    target = Warehouse(spark, warehouse)

    def write_table(name: str) -> DataFrame:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        return write_sorted(
            df, target, f"{name}_sorted", stop_share, (), only_if_smaller
        )

    with limit_split_size(spark):
        reports = run_concurrently(
            spark, *[partial(write_table, name) for name in tables]
        )
    return union_labelled(dict(zip(tables, reports)), "table_name")
