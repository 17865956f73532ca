"""Jobs that bucket, partition and sort tables, and measure the resulting storage layout."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job, load_job
from tallyhouse.operators.layout import cluster_for_write, partition_layout
from tallyhouse.operators.rows import union_labelled, upsert
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.games.model import LINE_KEY, read_line_points
from tallyhouse.plans.players.model import read_corrections, read_seasons
from tallyhouse.scratch import materialize, materialize_and_measure
from tallyhouse.session import run_concurrently
from tallyhouse.sources.bucketed import coalescing_buckets
from tallyhouse.sources.files import folder_size, read_files, write_files
from tallyhouse.sources.raw import SOURCE_COLUMNS, read_source
from tallyhouse.sources.tables import Table, TableSpec, Warehouse

# Lowest cardinality first, which gives run-length encoding the longest runs.
EVENT_SORT_ORDER = ("host", "referrer", "url", "user_id")

EVENTS_BY_DAY = TableSpec(
    name="events_by_day",
    columns=SOURCE_COLUMNS["web_events"] | {"event_date": "date"},
    partition_by=("event_date",),
)

DETAILS_BY_SEASON = TableSpec(
    name="details_by_season",
    columns=SOURCE_COLUMNS["game_details"] | {"season": "int"},
    partition_by=("season",),
)

BUCKETED_GAMES = TableSpec(
    "bucketed_games", SOURCE_COLUMNS["games"], bucket_by="game_id"
)
BUCKETED_LINES = TableSpec(
    "bucketed_lines",
    dict.fromkeys(LINE_KEY, "bigint") | {"pts": "int"},
    bucket_by="game_id",
)

SEASON_AVERAGES = TableSpec(
    name="season_averages",
    columns={"player_name": "string", "season": "int", "gp": "int"}
    | dict.fromkeys(["pts", "reb", "ast"], "double"),
    key=("player_name", "season"),
    partition_by=("season",),
)


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("event_time"))


def _cluster_by_event_date(events: DataFrame) -> DataFrame:
    return cluster_for_write(
        _with_event_date(events), EVENTS_BY_DAY.partition_by, EVENT_SORT_ORDER
    )


def _event_counts() -> list[Column]:
    return [F.count("*").alias("row_count"), F.count_distinct("user_id").alias("users")]


def _game_totals(games: DataFrame, lines: DataFrame) -> DataFrame:
    def sum_team_points(team_column: str) -> Column:
        return F.sum(F.when(F.col("team_id") == F.col(team_column), F.col("pts")))

    return (
        lines.join(games.hint("merge"), "game_id")
        .groupBy("game_id", "season")
        .agg(
            F.count("*").alias("line_count"),
            sum_team_points("home_team_id").alias("home_points"),
            sum_team_points("visitor_team_id").alias("away_points"),
            F.max("pts").alias("top_points"),
        )
    )


@load_job
def bucketed_game_join(
    spark: SparkSession,
    source: str,
    buckets: int | None = None,
    database: str | None = None,
    warehouse: str | None = None,
    line_buckets: int | None = None,
) -> DataFrame:
    """Write games and lines bucketed by game, then join and aggregate them without a shuffle.

    Later sessions can recover the bucketing of ``bucketed_games`` and ``bucketed_lines`` through
    ``Table.partition`` or ``Table.register``. If ``database`` is set, both are registered in it.
    Use ``line_buckets`` to give the larger lines table more buckets.
    """
    target = Warehouse(spark, warehouse)

    def write_table(spec: TableSpec, df: DataFrame, bucket_count: int | None) -> Table:
        table = target.table(replace(spec, buckets=bucket_count))
        table.overwrite(df)
        if database:
            table.register(f"{database}.{spec.name}")
        return table

    games, lines = run_concurrently(
        spark,
        partial(
            write_table, BUCKETED_GAMES, read_source(spark, source, "games"), buckets
        ),
        partial(
            write_table,
            BUCKETED_LINES,
            read_line_points(spark, source),
            line_buckets or buckets,
        ),
    )
    totals = _game_totals(games.partition(), lines.partition())
    if games.buckets == lines.buckets:
        return totals
    with coalescing_buckets(spark, games.buckets.count, lines.buckets.count):
        return materialize(totals)


@load_job
def events_sorted_partitioned_write(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write events as sorted, date-partitioned files and count the stored rows by date and host."""
    table = Warehouse(spark, warehouse).table(EVENTS_BY_DAY)
    table.overwrite(_cluster_by_event_date(read_source(spark, source, "web_events")))
    return table.read().groupBy("event_date", "host").agg(*_event_counts())


@load_job
def events_append_and_compact(
    spark: SparkSession,
    source: str,
    since: date = date(2023, 2, 1),
    warehouse: str | None = None,
) -> DataFrame:
    """Append newly received events and compact the affected date partitions.

    An empty table is first seeded with the events received before ``since``. Source rows received
    on or after the earlier of ``since`` and the watermark (the latest received date loaded) are
    diffed against the table with ``exceptAll``, which preserves source duplicates and makes reruns
    idempotent. Only partitions with new rows are rewritten, as sorted files.
    """
    events = read_source(spark, source, "web_events")
    received_date = F.to_date("received_at")
    table = Warehouse(spark, warehouse).table(EVENTS_BY_DAY)
    if not table.partitions:
        table.overwrite(_cluster_by_event_date(events.filter(received_date < since)))

    max_received = F.max(received_date).cast("string")
    watermark = (
        table.progress.get("received") or table.read().agg(max_received).first()[0]
    )
    is_recent = received_date >= F.least(F.lit(since), F.lit(watermark).cast("date"))
    delta_df = events.filter(is_recent).exceptAll(
        table.read().filter(is_recent).drop("event_date")
    )
    new_events, latest_date = materialize_and_measure(
        _with_event_date(delta_df), max_received
    )
    existing_events = table.read(table.partitions_of(new_events))
    compacted_dates = materialize(existing_events.select("event_date").distinct())
    if latest_date:
        merged = _cluster_by_event_date(existing_events.unionByName(new_events))
        table.replace_partitions(
            merged, progress={"received": max(latest_date, watermark or "")}
        )

    dates_by_stage = {
        "final": table.read().select("event_date"),
        "compacted": compacted_dates,
    }
    return (
        union_labelled(dates_by_stage, "stage")
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("stage") == "final").alias("row_count"),
            F.bool_or(F.col("stage") == "compacted").alias("compacted"),
        )
    )


@job
def file_layout_report(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write box scores partitioned by season and report rows, files and bytes per partition."""
    seasons = read_source(spark, source, "games").select("game_id", "season")
    details = lookup_join(
        read_source(spark, source, "game_details"), seasons, ["game_id"], "left"
    )
    table = Warehouse(spark, warehouse).table(DETAILS_BY_SEASON)
    table.overwrite(cluster_for_write(details, DETAILS_BY_SEASON.partition_by))
    return partition_layout(table.read(), DETAILS_BY_SEASON.partition_by)


@job
def sort_order_size_comparison(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compare the storage size of unsorted, locally sorted and globally sorted events."""
    events = read_source(spark, source, "web_events")
    target = Warehouse(spark, warehouse)
    layouts = {
        "unsorted": events,
        "local_sort": events.sortWithinPartitions(*EVENT_SORT_ORDER),
        # Break ties on the file row index so that a skewed sort key can be split across tasks.
        "global_sort": events.orderBy(*EVENT_SORT_ORDER, "_metadata.row_index"),
    }

    def write_and_measure(layout: str) -> DataFrame:
        folder = target.new_folder(f"events_{layout}")
        write_files(layouts[layout], folder, "parquet")
        size_stats = folder_size(spark, folder).first().asDict()
        metrics = [
            F.lit(value).cast("long").alias(name) for name, value in size_stats.items()
        ]
        return read_files(spark, folder, "parquet", events.schema).agg(
            *_event_counts(), *metrics
        )

    reports = run_concurrently(
        spark, *[partial(write_and_measure, layout) for layout in layouts]
    )
    unsorted_bytes = F.max(F.when(F.col("layout") == "unsorted", F.col("total_bytes")))
    ratio = F.col("total_bytes") / unsorted_bytes.over(Window.partitionBy())
    return union_labelled(dict(zip(layouts, reports)), "layout").withColumn(
        "size_ratio", ratio
    )


@load_job
def season_partition_maintenance(
    spark: SparkSession,
    source: str,
    add: int = 2022,
    correct: int = 2021,
    drop: int = 1996,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the earlier seasons, then add one partition, correct one and drop one.

    The initial load overwrites any existing table. Each later step touches only its own partition.
    """
    averages = Warehouse(spark, warehouse).table(SEASON_AVERAGES)
    seasons = read_seasons(spark, source).select(*SEASON_AVERAGES.columns).distinct()
    season = F.col("season")
    averages.overwrite(
        cluster_for_write(seasons.filter(season < add), SEASON_AVERAGES.partition_by)
    )

    averages.replace_partitions(seasons.filter(season == add), [[add]])

    corrections = read_corrections(spark, source).filter(season == correct)
    corrected = upsert(averages.read([[correct]]), corrections, SEASON_AVERAGES.key)
    averages.replace_partitions(corrected, [[correct]])

    averages.drop_partition(drop)
    return averages.read()
