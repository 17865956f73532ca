"""Rebucket snapshots as they grow, and join tables with different bucket counts."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.operators.rows import union_labelled
from tallyhouse.plans.players.loads import load_seasons
from tallyhouse.plans.players.model import (
    LAST_SEASON,
    PLAYER_SCD,
    PLAYERS,
    read_seasons,
)
from tallyhouse.plans.players.steps import backfill_snapshots, backfill_versions
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.bucketed import BucketSpec, coalescing_buckets
from tallyhouse.sources.coverage import list_snapshot_periods
from tallyhouse.sources.tables import Table, Warehouse


def compute_snapshot_stats(snapshots: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the players, history entries and newly opened SCD versions per snapshot.

    ``player_name`` is the only equi-join key, so bucketing by player is sufficient for the join.
    """
    season = F.col("current_season")
    start_season = F.col("start_season")
    version_ranges = versions.select("player_name", start_season, "end_season").hint(
        "merge"
    )
    return (
        snapshots.select("player_name", season, F.size("seasons").alias("entries"))
        .join(version_ranges, "player_name")
        .filter(season.between(start_season, F.col("end_season")))
        .groupBy(season)
        .agg(
            F.count("*").alias("players"),
            F.sum("entries").alias("history_entries"),
            F.count_if(season == start_season).alias("range_starts"),
        )
    )


def _compute_stored_snapshot_stats(players: Table, scd: Table) -> DataFrame:
    bucket_count = players.buckets.count
    versions = scd.partition(list_snapshot_periods(scd)[-1])
    with players.bucketed() as snapshots, coalescing_buckets(
        scd.spark, bucket_count, scd.buckets.count
    ):
        stats = materialize(compute_snapshot_stats(snapshots, versions))
    season, *metric_columns = stats.columns
    return stats.select(
        season, F.lit(bucket_count).alias("bucket_count"), *metric_columns
    )


@load_job
def snapshots_rebucket(
    spark: SparkSession,
    source: str,
    season: int = LAST_SEASON,
    buckets: int = 4,
    scd_buckets: int = 8,
    new_buckets: int = 32,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebucket the player snapshots, load a season, and join them to their dimension.

    Empty tables are first backfilled through the previous season. The join is shuffle-free both
    before and after rebucketing, even though the tables have different bucket counts.
    """
    old_spec, scd_spec, new_spec = (
        BucketSpec("player_name", n) for n in (buckets, scd_buckets, new_buckets)
    )
    seasons = read_seasons(spark, source)
    tables = Warehouse(spark, warehouse)
    players = tables.table(replace(PLAYERS, buckets=old_spec.count))
    scd = tables.table(
        replace(PLAYER_SCD, bucket_by=scd_spec.key, buckets=scd_spec.count)
    )
    backfills = {players: backfill_snapshots, scd: backfill_versions}
    empty_tables = [table for table in backfills if not table.partitions]
    run_concurrently(
        spark,
        *[
            partial(backfills[table], table, seasons, season - 1)
            for table in empty_tables
        ]
    )
    scd.rebucket(scd_spec)
    stats_before = _compute_stored_snapshot_stats(players, scd)

    players.rebucket(new_spec)
    load_seasons(spark, source, tables.folder, season, season)
    return union_labelled(
        {"before": stats_before, "after": _compute_stored_snapshot_stats(players, scd)},
        "stage",
    )
