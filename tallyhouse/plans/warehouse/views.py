"""Expose the warehouse to Spark SQL through temporary views or catalog tables."""

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.layout import partition_layout
from tallyhouse.operators.quality import DataQualityError
from tallyhouse.operators.rows import union_labelled
from tallyhouse.plans.activity.loads import array_metrics_backfill
from tallyhouse.plans.activity.model import ARRAY_METRICS, USERS_CUMULATED
from tallyhouse.plans.games.loads import game_fact_load
from tallyhouse.plans.games.model import GAME_FACT
from tallyhouse.plans.graph.model import EDGES, VERTICES
from tallyhouse.plans.ingest.api import GAMES
from tallyhouse.plans.players.loads import players_snapshot_backfill
from tallyhouse.plans.players.model import PLAYER_SCD, PLAYERS
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changelog import ChangeLog
from tallyhouse.sources.tables import TableSpec, Warehouse
from tallyhouse.streaming.activity import USER_DATELISTS
from tallyhouse.streaming.games import TEAMMATE_EDGES

TABLES = (
    PLAYERS,
    PLAYER_SCD,
    VERTICES,
    EDGES,
    GAME_FACT,
    USERS_CUMULATED,
    ARRAY_METRICS,
)
CHANGELOGS = (GAMES, USER_DATELISTS, TEAMMATE_EDGES)

PLAYER_TOTALS_VIEW = "player_totals"


def register_views(spark: SparkSession, warehouse: str) -> None:
    """Register the seven tables and the current state of each changelog as temporary views."""
    target = Warehouse(spark, warehouse)
    for spec in TABLES:
        target.stored(spec, required=False).read().createOrReplaceTempView(spec.name)
    for log_spec in CHANGELOGS:
        ChangeLog.stored(target, log_spec).read().createOrReplaceTempView(log_spec.name)


def query(spark: SparkSession, warehouse: str, sql: str) -> DataFrame:
    """Run a Spark SQL query over the warehouse tables."""
    register_views(spark, warehouse)
    return spark.sql(sql)


def register_tables(
    spark: SparkSession,
    warehouse: str,
    database: str = "default",
    specs: Sequence[TableSpec] = TABLES,
) -> None:
    """Register the stored tables and the ``player_totals`` view in a Spark catalog database.

    Writes no files. Only needed once per catalog, as loads and drops keep the entries in sync.
    """
    target = Warehouse(spark, warehouse)
    for spec in specs:
        target.stored(spec, required=False).register(f"{database}.{spec.name}")
    if spark.catalog.tableExists(f"{database}.{GAME_FACT.name}"):
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{PLAYER_TOTALS_VIEW} AS "
            "SELECT dim_player_id AS player_id, sum(m_pts) AS total_points "
            f"FROM {database}.{GAME_FACT.name} GROUP BY dim_player_id"
        )
    else:
        spark.sql(f"DROP VIEW IF EXISTS {database}.{PLAYER_TOTALS_VIEW}")


def _build_catalog_inventory(
    target: Warehouse, database: str, specs: Sequence[TableSpec]
) -> DataFrame:
    """Report the row counts and sizes an external reader sees via the catalog and the files."""
    spark = target.spark
    null_long = F.lit(None).cast("long")

    def count_catalog_rows(name: str) -> DataFrame:
        if spark.catalog.tableExists(f"{database}.{name}"):
            return spark.table(f"{database}.{name}").agg(
                F.count("*").alias("rows_by_name")
            )
        return spark.range(1).select(null_long.alias("rows_by_name"))

    def get_table_stats(spec: TableSpec) -> DataFrame:
        table = target.stored(spec, required=False)
        reader = spark.read.schema("unused int").option("recursiveFileLookup", True)
        paths = [table.folder.path] if table.exists else []
        layout = partition_layout(reader.parquet(*paths), [])
        count, size = (
            layout.agg(sum_or_zero(F.col(name)))
            for name in ("row_count", "total_bytes")
        )
        return count_catalog_rows(spec.name).withColumns(
            {"rows_in_folder": count.scalar(), "stored_bytes": size.scalar()}
        )

    inventory = {spec.name: get_table_stats(spec) for spec in specs}
    null_stats = {"rows_in_folder": null_long, "stored_bytes": null_long}
    inventory[PLAYER_TOTALS_VIEW] = count_catalog_rows(PLAYER_TOTALS_VIEW).withColumns(
        null_stats
    )
    return materialize(union_labelled(inventory, "object_name"))


@load_job
def warehouse_publish(
    spark: SparkSession,
    source: str,
    drop: str = PLAYERS.name,
    database: str = "default",
    warehouse: str | None = None,
) -> DataFrame:
    """Publish three tables and a view, and report their state before and after maintenance.

    Maintenance reloads the fact table, attempts a load that is rejected for duplicate keys, and
    drops one table. The catalog entries are registered only once, before maintenance.
    """
    target = Warehouse(spark, warehouse)
    specs = {spec.name: spec for spec in (PLAYERS, GAME_FACT, ARRAY_METRICS)}
    table_to_drop = target.table(specs[drop])
    loads = (players_snapshot_backfill, game_fact_load, array_metrics_backfill)
    run_concurrently(
        spark,
        *[partial(load, spark, source, warehouse=target.folder) for load in loads],
    )
    register_tables(spark, target.folder, database, list(specs.values()))
    inventory_before = _build_catalog_inventory(target, database, list(specs.values()))

    game_fact_load(spark, source, warehouse=target.folder)
    metrics_table = target.table(ARRAY_METRICS)
    with suppress(DataQualityError):
        metrics_table.replace_partitions(
            metrics_table.read().union(metrics_table.read())
        )
    table_to_drop.drop()
    if table_to_drop.spec is GAME_FACT:
        spark.sql(f"DROP VIEW {database}.{PLAYER_TOTALS_VIEW}")
    inventory_after = _build_catalog_inventory(target, database, list(specs.values()))
    return union_labelled(
        {"published": inventory_before, "maintained": inventory_after}, "stage"
    )
