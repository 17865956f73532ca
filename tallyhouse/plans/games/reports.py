"""Reports on box scores and results. They read stored tables when ``warehouse`` is set."""

from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.arrays import array_sum, element
from tallyhouse.functions.measures import PythonMeasure
from tallyhouse.functions.numbers import ratio_of_sums, sum_or_zero
from tallyhouse.functions.text import clock_minutes
from tallyhouse.operators.facts import build_fact, flag_rate, shared_view
from tallyhouse.operators.rows import dedup_by_key, top_rows, union_labelled
from tallyhouse.operators.running import running_totals
from tallyhouse.operators.scd import Scd2Spec, scd2_backfill, point_in_time_join
from tallyhouse.operators.skew import Lookup, lookup_join
from tallyhouse.plans.games.model import (
    GAME_FACT,
    LINE_KEY,
    dedup_lines,
    fact_as_lines,
    fact_dimensions,
    game_sides,
    read_game_headers,
    read_line_points,
    read_teams,
)
from tallyhouse.plans.players.model import (
    LAST_SEASON,
    PLAYER_SCD,
    PLAYER_SCD2_SPEC,
    player_versions,
    read_seasons,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Warehouse

# Maps each shooting percentage to its (made, attempted) columns.
SHOTS = {
    "fg_pct": ("fgm", "fga"),
    "fg3_pct": ("fg3m", "fg3a"),
    "ft_pct": ("ftm", "fta"),
}
# Standard weight of a free throw attempt in the true shooting percentage formula.
FREE_THROW_WEIGHT = 0.44


def net_total(credits: Sequence[str], debits: Sequence[str]) -> PythonMeasure:
    """Build a measure of total ``credits`` minus total ``debits``, null if any input is null."""

    def compute(lines: pd.DataFrame) -> pd.Series:
        stats = lines.astype("int64[pyarrow]")
        return sum(stats[name] for name in credits) - sum(
            stats[name] for name in debits
        )

    return PythonMeasure(compute, [*credits, *debits], "bigint")


# Player efficiency: positive contributions minus missed shots and turnovers.
EFFICIENCY = net_total(
    credits=("pts", "reb", "ast", "stl", "blk", "fgm", "ftm"),
    debits=("fga", "fta", "turnovers"),
)


def _read_deduplicated_lines(
    spark: SparkSession, source: str, columns: Sequence[str]
) -> DataFrame:
    return dedup_lines(read_source(spark, source, "game_details"), columns)


def _join_game_headers(lines: DataFrame, source: str) -> DataFrame:
    return lookup_join(
        lines, read_game_headers(lines.sparkSession, source), ["game_id"]
    )


def _game_lines(
    spark: SparkSession, source: str, warehouse: str | None, columns: Sequence[str] = ()
) -> DataFrame:
    """Read lines with game headers, ``pts`` and ``columns``, parsing ``min`` into ``minutes``."""
    if warehouse:
        return fact_as_lines(Warehouse(spark, warehouse).stored(GAME_FACT).read())
    lines = (
        _read_deduplicated_lines(spark, source, columns)
        if columns
        else read_line_points(spark, source)
    )
    if "min" in columns:
        lines = lines.withColumn("minutes", clock_minutes(F.col("min")))
    return _join_game_headers(lines, source)


@job
def player_absence_report(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rank players by their not-with-team (NWT) rate, split by home and away games."""
    if warehouse:
        fact = Warehouse(spark, warehouse).stored(GAME_FACT).read()
    else:
        lines = _read_deduplicated_lines(spark, source, ["comment"])
        games = read_game_headers(spark, source)
        fact = build_fact(
            lines, games, "game_id", fact_dimensions(), {"pts": F.col("pts")}
        )
    column_mapping = {
        "row_count": "num_games",
        "total": "total_points",
        "flagged": "bailed_num",
        "share": "bail_pct",
    }
    group_cols = ["dim_player_name", "dim_is_playing_at_home"]
    rates = flag_rate(fact, group_cols, "dim_not_with_team", "m_pts")
    return rates.withColumnsRenamed(column_mapping).orderBy(F.desc("bail_pct"))


@job
def top_scoring_lines_preview(
    spark: SparkSession, source: str, limit: int = 20, warehouse: str | None = None
) -> DataFrame:
    """Return the highest-scoring lines without sorting or collecting the full dataset."""
    scored_lines = _game_lines(spark, source, warehouse).where("pts IS NOT NULL")
    lines = scored_lines.select(*LINE_KEY, "game_date_est", "pts")
    return top_rows(lines, [F.desc("pts"), *LINE_KEY], limit)


@job
def custom_measure_by_player(
    spark: SparkSession, source: str, measure: PythonMeasure = EFFICIENCY
) -> DataFrame:
    """Apply a user-defined Python measure to every line and aggregate it per player."""
    lines = _read_deduplicated_lines(spark, source, measure.inputs)
    return (
        lines.select("player_id", measure.column().alias("measure"))
        .groupBy("player_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("measure").alias("measured_lines"),
            F.sum("measure").alias("measure_total"),
            F.avg("measure").alias("measure_mean"),
        )
    )


@job
def shared_fact_rollups(
    spark: SparkSession,
    source: str,
    view: str = "game_lines",
    warehouse: str | None = None,
) -> DataFrame:
    """Cache the lines once as a view and aggregate them by season, team, player and overall."""
    levels = {"season": "season", "team": "team_id", "player": "player_id"}
    lines = _game_lines(spark, source, warehouse).select(*LINE_KEY, "season", "pts")
    aggregations = [
        F.count("*").alias("line_count"),
        F.count_distinct("game_id").alias("game_count"),
        F.sum("pts").alias("total_points"),
    ]
    with shared_view(lines, view):
        rollups = {
            level: spark.table(view)
            .groupBy(F.col(group_col).alias("group_id"))
            .agg(*aggregations)
            for level, group_col in levels.items()
        }
        rollups["all"] = spark.table(view).agg(
            F.lit(None).alias("group_id"), *aggregations
        )
        return materialize(union_labelled(rollups, "level"))


@job
def game_lines_vs_season_average(spark: SparkSession, source: str) -> DataFrame:
    """Compare each line's points with the player's average for that season."""
    averages = read_seasons(spark, source).selectExpr(
        "player_name", "season", "pts AS season_pts", "true AS matched"
    )
    lines = _join_game_headers(
        _read_deduplicated_lines(spark, source, ["player_name"]), source
    )
    return lookup_join(
        lines, averages.distinct(), ["player_name", "season"], "left"
    ).selectExpr(
        *LINE_KEY,
        "season",
        "pts",
        "season_pts",
        "matched IS NOT NULL AS matched",
        "pts > season_pts AS above_average",
    )


@job
def game_lines_with_team(spark: SparkSession, source: str) -> DataFrame:
    """Add the team's city, nickname and arena to every raw box-score row."""
    teams = read_teams(spark, source).selectExpr(
        "team_id", "city", "nickname", "arena", "true AS known"
    )
    details = read_source(spark, source, "game_details")
    enriched_df = Lookup.stored(teams).join_to(
        details, ["team_id"], "left", varying=LINE_KEY
    )
    return enriched_df.selectExpr(
        *LINE_KEY, "pts", "city", "nickname", "arena", "known IS NOT NULL AS team_known"
    )


@job
def game_lines_by_scd_version(
    spark: SparkSession,
    source: str,
    as_of: int = LAST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Aggregate lines by season and the player's point-in-time class and active status."""
    lines = _join_game_headers(
        _read_deduplicated_lines(spark, source, ["player_name"]), source
    )
    player_totals = lines.groupBy("player_name", "season", "player_id").agg(
        F.count("*").alias("lines"), F.sum("pts").alias("pts")
    )
    if warehouse:
        versions = Warehouse(spark, warehouse).stored(PLAYER_SCD).partition(as_of)
    else:
        versions = materialize(player_versions(read_seasons(spark, source), as_of))
    return (
        point_in_time_join(player_totals, versions, PLAYER_SCD2_SPEC, "season")
        .groupBy("season", *PLAYER_SCD2_SPEC.tracked)
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("player_id").alias("players"),
            F.sum("pts").alias("total_points"),
        )
    )


@job
def player_season_shooting(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute points per game and shooting percentages for each player and season."""
    shot_cols = [column for pair in SHOTS.values() for column in pair]
    percentages = [
        ratio_of_sums(F.col(made), F.col(attempted)).alias(name)
        for name, (made, attempted) in SHOTS.items()
    ]
    return (
        _game_lines(spark, source, warehouse, shot_cols)
        .groupBy("player_id", "season")
        .agg(
            F.count("pts").alias("games_played"),
            F.avg("pts").alias("pts_per_game"),
            *percentages,
        )
    )


@job
def player_efficiency_ratings(
    spark: SparkSession, source: str, minutes: int = 36, warehouse: str | None = None
) -> DataFrame:
    """Compute stats per ``minutes`` played and true shooting percentage by player and season."""
    stat_cols = ["pts", "reb", "ast"]
    minutes_played = F.col("minutes")
    rates = [
        (minutes * ratio_of_sums(F.col(stat), minutes_played)).alias(
            f"{stat}_per_{minutes}"
        )
        for stat in stat_cols
    ]
    attempts = F.col("fga") + FREE_THROW_WEIGHT * F.col("fta")
    return (
        _game_lines(spark, source, warehouse, [*stat_cols, "min", "fga", "fta"])
        .groupBy("player_id", "season")
        .agg(
            F.sum(minutes_played).alias("minutes_played"),
            *rates,
            ratio_of_sums(F.col("pts"), 2 * attempts).alias("true_shooting_pct"),
        )
    )


@job
def player_team_stints(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 history of the teams each player was listed for.

    If a player has several teams on one date, keep the highest game ID, then the highest team ID.
    """
    scd_spec = Scd2Spec(
        ("player_id",), ("team_id",), "game_date_est", "first_game", "last_game"
    )
    line_keys = read_source(spark, source, "game_details").select(*LINE_KEY).distinct()
    dated_lines = _join_game_headers(line_keys, source).select(
        *LINE_KEY, "game_date_est"
    )
    daily_teams = dedup_by_key(dated_lines, ["player_id", "game_date_est"])
    return scd2_backfill(daily_teams, scd_spec, date.max).drop("game_date_est")


@job
def player_rolling_form(
    spark: SparkSession, source: str, games: int = 5, warehouse: str | None = None
) -> DataFrame:
    """Compute each player's cumulative points and rolling average over the last ``games`` games."""
    scored_lines = _game_lines(spark, source, warehouse).where("pts IS NOT NULL")
    lines = scored_lines.select(*LINE_KEY, "game_date_est", "pts")
    order_cols = ["game_date_est", "game_id", "team_id"]
    cumulative_df = running_totals(
        lines, ["player_id"], order_cols, F.col("pts"), recent=max(games, 2)
    )
    recent_points = F.slice("recent", 1, games)
    return cumulative_df.select(
        "player_id",
        "game_id",
        "team_id",
        "game_date_est",
        F.col("position").cast("int").alias("game_no"),
        "pts",
        F.col("running_total").alias("career_points"),
        element(F.col("recent"), 2).alias("previous_pts"),
        (array_sum(recent_points) / F.array_size(recent_points)).alias(f"form_{games}"),
    )


@job
def team_season_standings(spark: SparkSession, source: str) -> DataFrame:
    """Return each team's win-loss record, points and longest winning streak per season."""
    completed_games = read_source(spark, source, "games").where(
        "season IS NOT NULL AND home_team_id <> visitor_team_id AND home_team_wins IN (0, 1)"
    )
    group_cols = ["team_id", "season"]
    won = F.col("won")
    # Gaps and islands: wins in the same streak share the same cumulative loss count.
    cumulative_df = running_totals(
        game_sides(completed_games),
        group_cols,
        ["game_date_est", "game_id"],
        (~won).cast("int"),
    )
    aggregations = {
        "wins": F.count_if(won),
        "losses": F.count_if(~won),
        "points_for": sum_or_zero(F.col("points_for")),
        "points_against": sum_or_zero(F.col("points_against")),
    }
    return (
        cumulative_df.groupBy(*group_cols, "running_total")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .groupBy(*group_cols)
        .agg(
            *[F.sum(name).alias(name) for name in aggregations],
            F.max("wins").alias("longest_win_streak"),
        )
    )
