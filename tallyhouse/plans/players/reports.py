"""Player career reports. If ``warehouse`` is given, they read its stored snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.cumulative import (
    CumulativeSpec,
    find_reactivations,
    cumulate_snapshot,
    first_last_ratio,
    unnest_history,
)
from tallyhouse.operators.scd import with_change_flags, with_streak_ids
from tallyhouse.plans.players.model import (
    LAST_SEASON,
    PLAYERS,
    RECENT_CAREER,
    SCORING_CAREER,
    SEASON_HISTORY,
    PLAYER_SCD2_SPEC,
    read_seasons,
    yearly_states,
)
from tallyhouse.plans.players.steps import start_snapshots
from tallyhouse.sources.tables import Warehouse


def _get_snapshot(
    spark: SparkSession,
    source: str,
    spec: CumulativeSpec,
    season: int,
    warehouse: str | None,
) -> DataFrame:
    if warehouse:
        return Warehouse(spark, warehouse).stored(PLAYERS).partition(season)
    return cumulate_snapshot(read_seasons(spark, source), spec, season)


@job
def players_snapshot_lookup(
    spark: SparkSession,
    source: str,
    season: int = 2000,
    country_prefix: str | None = "St",
    name: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Read one stored player snapshot, filtered by country prefix, name or both.

    If ``warehouse`` is given, it is read-only and attributes are returned as they were loaded.
    Otherwise, a snapshot with the latest attributes is first written to a scratch directory.
    """
    tables = Warehouse(spark, warehouse)
    if not warehouse:
        start_snapshots(
            tables.table(PLAYERS), read_seasons(spark, source), RECENT_CAREER, season
        )
    snapshot = (
        tables.stored(PLAYERS)
        .partition(season)
        .drop("is_active", "years_since_last_active")
    )
    if country_prefix is not None:
        snapshot = snapshot.filter(F.col("country").startswith(country_prefix))
    if name is not None:
        snapshot = snapshot.filter(F.col("player_name") == name)
    return snapshot


@job
def player_first_last_ratio(
    spark: SparkSession, source: str, season: int = 2001, warehouse: str | None = None
) -> DataFrame:
    """Rank players by the ratio of first-season to latest-season points, largest decline first."""
    snapshot = _get_snapshot(spark, source, SCORING_CAREER, season, warehouse)
    return (
        first_last_ratio(snapshot, SCORING_CAREER, "pts")
        .withColumnRenamed("ratio", "performance_ratio")
        .orderBy(F.desc_nulls_first("performance_ratio"))
    )


@job
def player_history_unnest(
    spark: SparkSession, source: str, season: int = 2000, warehouse: str | None = None
) -> DataFrame:
    """Explode a snapshot's history array into one row per player and season."""
    snapshot = _get_snapshot(spark, source, SEASON_HISTORY, season, warehouse)
    return unnest_history(snapshot, SEASON_HISTORY)


@job
def player_change_streaks(
    spark: SparkSession, source: str, through: int = LAST_SEASON
) -> DataFrame:
    """Flag seasons where a player's scoring class or activity changed, and assign streak IDs."""
    states = yearly_states(read_seasons(spark, source), through)
    return with_streak_ids(states, PLAYER_SCD2_SPEC).orderBy(
        "player_name", "current_season"
    )


@job
def scoring_class_transitions(
    spark: SparkSession, source: str, through: int = LAST_SEASON
) -> DataFrame:
    """Count season-over-season player transitions between scoring classes and inactivity."""

    def state_label(prefix: str) -> Column:
        is_active = F.col(f"{prefix}is_active")
        scoring_class = F.col(f"{prefix}scoring_class")
        return (
            F.when(is_active, scoring_class)
            .when(~is_active, "inactive")
            .otherwise("new")
        )

    from_label_window = Window.partitionBy("season", "from_label")
    return (
        with_change_flags(
            yearly_states(read_seasons(spark, source), through), PLAYER_SCD2_SPEC
        )
        .groupBy(
            F.col("current_season").alias("season"),
            state_label("previous_").alias("from_label"),
            state_label("").alias("to_label"),
        )
        .agg(F.count("*").alias("players"))
        .withColumn(
            "share", F.col("players") / F.sum("players").over(from_label_window)
        )
    )


@job
def player_comebacks(spark: SparkSession, source: str) -> DataFrame:
    """List every player comeback after inactive seasons, with points before and after the gap."""
    return find_reactivations(read_seasons(spark, source), SCORING_CAREER).selectExpr(
        "player_name",
        "after.season AS return_season",
        "before.season AS last_season",
        "after.season - before.season - 1 AS idle_seasons",
        "before.pts AS pts_before",
        "after.pts AS pts_after",
    )
