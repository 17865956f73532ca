"""Build all seven warehouse tables from the raw inputs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import load_job
from tallyhouse.operators.datelist import datelist_snapshot
from tallyhouse.operators.layout import cluster_for_write
from tallyhouse.operators.quality import prefiltered_key_report
from tallyhouse.operators.rows import union_labelled
from tallyhouse.plans.activity.model import (
    ARRAY_METRICS,
    AS_OF,
    SITE_HITS,
    USERS_CUMULATED,
    metric_progress,
    read_hits,
    user_arrays,
    with_string_ids,
)
from tallyhouse.plans.games.model import GAME_FACT, fact_of_details
from tallyhouse.plans.graph.loads import read_vertices
from tallyhouse.plans.graph.model import (
    EDGES,
    VERTICES,
    sort_edges_for_write,
    membership_edges,
    player_edges,
)
from tallyhouse.plans.graph.revisions import open_ledger
from tallyhouse.plans.players.model import (
    CAREER,
    LAST_SEASON,
    PLAYER_SCD,
    PLAYERS,
    attribute_progress,
    player_versions,
    read_seasons,
)
from tallyhouse.plans.players.steps import build_bucketed_snapshots
from tallyhouse.session import run_concurrently
from tallyhouse.sources.coverage import Coverage
from tallyhouse.sources.raw import check_sources, read_source
from tallyhouse.sources.tables import Table, TableSpec, Warehouse

INPUTS = ("player_seasons", "games", "game_details", "teams", "web_events")


def _build_table_contents(
    target: Warehouse, source: str, last_season: int, last_day: date
) -> list[tuple[TableSpec, DataFrame]]:
    """Return each table's spec and DataFrame, clustered for its file and bucket layout."""
    spark = target.spark
    buckets = target.table(PLAYERS).buckets_for(whole=True)
    seasons = read_seasons(spark, source)
    hits = read_hits(spark, source)
    details = read_source(spark, source, "game_details")
    games = read_source(spark, source, "games")
    return [
        (PLAYERS, build_bucketed_snapshots(seasons, last_season, buckets)),
        (PLAYER_SCD, player_versions(seasons, last_season)),
        (VERTICES, read_vertices(spark, source)),
        (
            EDGES,
            sort_edges_for_write(
                player_edges(details).unionByName(membership_edges(details))
            ),
        ),
        (GAME_FACT, fact_of_details(details, games)),
        (
            USERS_CUMULATED,
            datelist_snapshot(with_string_ids(hits), "user_id", last_day),
        ),
        (
            ARRAY_METRICS,
            cluster_for_write(user_arrays(hits, SITE_HITS, last_day), ["month_start"]),
        ),
    ]


def build_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str | None,
    last_season: int,
    last_day: date,
) -> list[Table]:
    """Overwrite all seven tables. Incremental season and daily loads can resume from the result.

    Every table is staged and validated before any is published, so a failure during staging
    leaves the warehouse unchanged. Publishing is sequential and not atomic across tables. If it is
    interrupted, old and new tables coexist until the next run, and one may be missing from its
    directory; ``Warehouse.stored`` still reads a complete version of each.
    """
    check_sources(spark, source, INPUTS)
    target = Warehouse(spark, warehouse)
    contents = _build_table_contents(target, source, last_season, last_day)
    df_by_table = {target.table(spec): df for spec, df in contents}
    staging_actions = [
        partial(table.stage, df, in_buckets=table.spec is PLAYERS)
        for table, df in df_by_table.items()
    ]
    staged_loads = run_concurrently(spark, *staging_actions)
    season_coverage, day_coverage, ledger = run_concurrently(
        spark,
        partial(
            Coverage.of_history, read_seasons(spark, source), "season", last_season
        ),
        partial(Coverage.of_history, read_hits(spark, source), "date", last_day),
        partial(
            open_ledger, target.table(EDGES), read_source(spark, source, "game_details")
        ),
    )
    progress = {
        PLAYERS.name: {**attribute_progress(CAREER), **season_coverage.as_progress()},
        PLAYER_SCD.name: season_coverage.as_progress(),
        EDGES.name: ledger,
        GAME_FACT.name: {"load_no": 1},
        USERS_CUMULATED.name: day_coverage.as_progress(),
        ARRAY_METRICS.name: metric_progress({SITE_HITS: day_coverage}),
    }
    for table, load in zip(df_by_table, staged_loads):
        table.publish(load, progress.get(table.spec.name))
    return list(df_by_table)


@load_job
def warehouse_full_build(
    spark: SparkSession,
    source: str,
    last_season: int = LAST_SEASON,
    last_day: date = AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Build, validate and publish all seven warehouse tables, and report their row counts."""
    tables = build_warehouse(spark, source, warehouse, last_season, last_day)
    reports = {
        table.spec.name: prefiltered_key_report(table.read(), table.spec.key)
        for table in tables
    }
    return union_labelled(reports, "table_name").selectExpr(
        "table_name",
        "row_count",
        "null_key_rows + repeated_keys + surplus_rows AS bad_key_rows",
    )
