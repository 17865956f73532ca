"""Load jobs for the cumulative player table and its SCD Type 2 dimension.

Full history is read only to bootstrap an empty warehouse or to backfill. All other loads are
incremental: they build on stored rows, so the source only needs the seasons not yet loaded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import load_job
from tallyhouse.operators.cumulative import CumulativeSpec
from tallyhouse.plans.players.model import (
    CAREER,
    LAST_SEASON,
    PLAYER_SCD,
    PLAYERS,
    RECENT_CAREER,
    PLAYER_SCD2_SPEC,
    corrected,
    player_versions,
    read_corrections,
    read_seasons,
)
from tallyhouse.plans.players.steps import (
    advance_snapshot,
    advance_scd,
    backfill_snapshots,
    backfill_versions,
    catch_up_snapshots,
    needs_season_load,
    load_season,
    merge_scd_versions,
    restate_careers,
    start_snapshots,
    bootstrap_tables,
    write_scd_versions,
    backfill_scd_from_snapshot,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.raw import check_sources
from tallyhouse.sources.tables import Table, Warehouse

# A table's name and the season written to it.
Write = tuple[str, int]


def _add_season(
    players: Table, seasons: DataFrame, spec: CumulativeSpec, season: int
) -> DataFrame:
    start_snapshots(players, seasons, spec, season - 1)
    catch_up_snapshots(players, seasons, spec, season)
    advance_snapshot(players, seasons, spec, season)
    return players.partition(season)


def _advance_tables(
    players: Table,
    scd: Table,
    seasons: DataFrame,
    snapshot_season: int,
    scd_season: int,
) -> None:
    """Bootstrap both tables if they are empty, then advance each to its target season."""
    bootstrap_tables(players, scd, seasons, snapshot_season, scd_season)
    if needs_season_load(players, seasons, snapshot_season):
        _add_season(players, seasons, CAREER, snapshot_season)
    advance_scd(scd, players, scd_season)
    if not scd.has_partition(scd_season):
        backfill_scd_from_snapshot(scd, players, scd_season)


def load_seasons(
    spark: SparkSession,
    source: str,
    warehouse: str,
    first: int,
    last: int,
    bootstrap: bool = False,
    stop_after: Write | None = None,
    allow_gaps: bool = False,
) -> list[Write]:
    """Load each season into ``players`` and then ``player_scd``, and return the writes performed.

    Seasons already loaded are skipped, so rerunning resumes an interrupted run. A season whose
    predecessor is missing is rejected unless ``allow_gaps`` is set; when the missing season arrives,
    everything built without it is recomputed. ``bootstrap`` initializes empty tables from full
    history. ``stop_after`` stops the run after the given write.
    """
    check_sources(spark, source, ["player_seasons"])
    seasons = read_seasons(spark, source)
    tables = Warehouse(spark, warehouse)
    players = tables.table(PLAYERS)
    scd = tables.table(PLAYER_SCD)
    if bootstrap:
        bootstrap_tables(players, scd, seasons, first - 1, first - 1)

    writes: list[Write] = []
    for season in range(first, last + 1):
        for table in load_season(players, scd, seasons, season, allow_gaps):
            writes.append((table.spec.name, season))
            if writes[-1] == stop_after:
                return writes
    return writes


@load_job
def players_cumulate_recency(
    spark: SparkSession, source: str, season: int = 2001, warehouse: str | None = None
) -> DataFrame:
    """Add one season to the cumulative player table, with latest attributes and years inactive."""
    players = Warehouse(spark, warehouse).table(PLAYERS)
    snapshot = _add_season(players, read_seasons(spark, source), RECENT_CAREER, season)
    return snapshot.drop("is_active")


@load_job
def players_cumulate_active(
    spark: SparkSession, source: str, season: int = 2001, warehouse: str | None = None
) -> DataFrame:
    """Add one season to the cumulative player table, with earliest attributes and an active flag."""
    players = Warehouse(spark, warehouse).table(PLAYERS)
    snapshot = _add_season(players, read_seasons(spark, source), CAREER, season)
    return snapshot.drop("years_since_last_active")


@load_job
def players_snapshot_backfill(
    spark: SparkSession,
    source: str,
    through: int = LAST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill every yearly snapshot of the cumulative player table in one pass."""
    players = Warehouse(spark, warehouse).table(PLAYERS)
    backfill_snapshots(players, read_seasons(spark, source), through)
    return players.read().filter(F.col("current_season") <= through)


@load_job
def player_scd_backfill(
    spark: SparkSession,
    source: str,
    season: int = LAST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the SCD Type 2 dimension of scoring class and activity from full history."""
    scd = Warehouse(spark, warehouse).table(PLAYER_SCD)
    backfill_versions(scd, read_seasons(spark, source), season)
    return scd.partition(season)


@load_job
def player_scd_incremental(
    spark: SparkSession,
    source: str,
    season: int = LAST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge one season into the SCD Type 2 dimension and report each row's change type."""
    seasons = read_seasons(spark, source)
    tables = Warehouse(spark, warehouse)
    players = tables.table(PLAYERS)
    scd = tables.table(PLAYER_SCD)
    _advance_tables(players, scd, seasons, season, season - 1)
    merged = materialize(merge_scd_versions(scd, players, season))
    write_scd_versions(scd, players, merged, season)
    return merged


@load_job
def player_scd_restatement(
    spark: SparkSession,
    source: str,
    season: int = LAST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Apply late-arriving corrections to the SCD Type 2 dimension and flag restated versions.

    Snapshots are also corrected so that the next season's load does not revert the corrections.
    A version is restated if it matches no version built from the uncorrected source seasons.
    """
    seasons = read_seasons(spark, source)
    tables = Warehouse(spark, warehouse)
    players = tables.table(PLAYERS)
    scd = tables.table(PLAYER_SCD)
    _advance_tables(players, scd, seasons, season, season)
    restate_careers(players, scd, read_corrections(spark, source))
    original_versions = player_versions(seasons, season).withColumn(
        "restated", F.lit(False)
    )
    joined = scd.partition(season).join(
        original_versions, PLAYER_SCD2_SPEC.columns, "left"
    )
    return joined.fillna({"restated": True})


@load_job
def players_history_restatement(
    spark: SparkSession,
    source: str,
    season: int = LAST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Restate the season history in all stored snapshots, then load the next season.

    An empty warehouse is first backfilled with uncorrected snapshots of all earlier seasons.
    """
    seasons = read_seasons(spark, source)
    tables = Warehouse(spark, warehouse)
    players = tables.table(PLAYERS)
    scd = tables.table(PLAYER_SCD)
    if not players.partitions and not scd.partitions:
        players_snapshot_backfill(spark, source, season - 1, tables.folder)
    _advance_tables(players, scd, seasons, season - 1, season - 1)
    corrections = materialize(read_corrections(spark, source))
    is_new_season = F.col("season") == season
    restate_careers(players, scd, corrections)

    incoming = corrected(
        seasons.filter(is_new_season), corrections.filter(is_new_season)
    )
    advance_snapshot(players, incoming, CAREER, season)
    write_scd_versions(scd, players, merge_scd_versions(scd, players, season), season)
    return players.read().select(*PLAYERS.key, "seasons", *PLAYER_SCD2_SPEC.tracked)


@load_job
def season_loads_resume(
    spark: SparkSession,
    source: str,
    first: int = 2020,
    last: int = LAST_SEASON,
    pause_in: int = 2021,
    warehouse: str | None = None,
) -> DataFrame:
    """Load a range of seasons, pause between two writes, resume, and summarise each player."""
    tables = Warehouse(spark, warehouse)
    stop_after = (PLAYERS.name, pause_in)
    load_seasons(
        spark, source, tables.folder, first, last, bootstrap=True, stop_after=stop_after
    )
    load_seasons(spark, source, tables.folder, first, last)

    players = tables.table(PLAYERS).partition(last)
    versions_by_player = tables.table(PLAYER_SCD).partition(last).groupBy("player_name")
    version_stats = versions_by_player.agg(
        F.count("*").cast("int").alias("versions"),
        F.max("start_season").alias("open_since"),
    )
    seasons_played = F.array_size("seasons").alias("seasons_played")
    return players.select(
        "player_name", *PLAYER_SCD2_SPEC.tracked, seasons_played
    ).join(version_stats, "player_name")


@load_job
def season_gap_replay(
    spark: SparkSession,
    source: str,
    through: int = 2019,
    then: tuple[int, ...] = (2021, 2022),
    late: int = 2020,
    warehouse: str | None = None,
) -> DataFrame:
    """Load a late-arriving season and recompute the snapshots and SCD ranges built without it.

    Empty tables are bootstrapped up to ``through``. Each season in ``then`` is loaded individually,
    followed by ``late``. ``entries_before`` is the history length before the late season arrived.
    """
    seasons = read_seasons(spark, source)
    tables = Warehouse(spark, warehouse)
    players = tables.table(PLAYERS)
    scd = tables.table(PLAYER_SCD)
    key_cols = list(PLAYERS.key)

    def load_single_season(season: int) -> list[Table]:
        season_rows = seasons.filter(F.col("season") == season)
        return list(load_season(players, scd, season_rows, season, allow_gaps=True))

    bootstrap_tables(players, scd, seasons, through, through)
    for season in then:
        load_single_season(season)
    history_lengths = players.read(zip(then)).select(
        *key_cols, F.size("seasons").alias("entries_before")
    )
    lengths_before_replay = materialize(history_lengths)
    load_single_season(late)

    loaded_partitions = list(zip([*then, late]))
    current_versions = (
        scd.read(loaded_partitions)
        .filter("end_season = current_season")
        .select(*key_cols, "start_season")
    )
    snapshots = players.read(loaded_partitions).drop("years_since_last_active")
    return snapshots.join(current_versions, key_cols, "left").join(
        lengths_before_replay, key_cols, "left"
    )
