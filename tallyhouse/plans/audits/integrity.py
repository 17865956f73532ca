"""Pre-load integrity audits. In ``strict`` mode, any violation fails the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.quality import (
    duplicate_keys,
    enum_violations,
    key_report,
    find_orphan_keys,
    require_no_violations,
    rule_report,
)
from tallyhouse.operators.rows import union_labelled
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.games.model import LINE_KEY, game_sides, read_line_points
from tallyhouse.sources.raw import read_source

INTENDED_KEYS = {
    "player_seasons": ("player_name", "season"),
    "teams": ("team_id",),
    "games": ("game_id",),
    "game_details": LINE_KEY,
    "web_events": ("user_id", "event_time"),
}

# Guard, forward and centre.
START_POSITIONS = ("G", "F", "C")

# Consistency rules that every box-score row must satisfy.
BOX_SCORE_RULES = {
    "field_goals_were_attempted": "fgm <= fga",
    "three_pointers_were_attempted": "fg3m <= fg3a",
    "free_throws_were_attempted": "ftm <= fta",
    "three_pointers_are_field_goals": "fg3m <= fgm",
    "rebounds_add_up": "reb = bigint(oreb) + dreb",
    "points_add_up": "pts = 2 * bigint(fgm) + fg3m + ftm",
}


@job
def game_detail_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate box-score keys and whether their rows conflict."""
    return duplicate_keys(read_source(spark, source, "game_details"), LINE_KEY)


@job
def primary_key_audit(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Check each input's primary key, and whether the date could replace the fact's game ID."""
    inputs = {name: read_source(spark, source, name) for name in INTENDED_KEYS}
    reports = {
        name: key_report(inputs[name], key) for name, key in INTENDED_KEYS.items()
    }
    game_dates = inputs["games"].select("game_id", "game_date_est")
    lines = lookup_join(
        inputs["game_details"].select(*LINE_KEY).distinct(), game_dates, ["game_id"]
    )
    reports["fact_by_date"] = key_report(
        lines, ["game_date_est", "team_id", "player_id"]
    )
    audit = union_labelled(reports, "check_name")
    if strict:
        require_no_violations(
            audit.filter("NOT passed"), "intended keys are null or repeated"
        )
    return audit


@job
def start_position_enum_audit(
    spark: SparkSession,
    source: str,
    column: str = "start_position",
    labels: tuple[str, ...] = START_POSITIONS,
    strict: bool = False,
) -> DataFrame:
    """Report values of a categorical box-score column that are not in the allowed ``labels``."""
    audit = (
        enum_violations(read_source(spark, source, "game_details"), column, labels)
        .groupBy(F.col(column).alias("value"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("game_id").alias("game_count"),
        )
    )
    if strict:
        require_no_violations(
            audit, f"{column} has values other than {', '.join(labels)}"
        )
    return audit


@job
def box_score_rule_audit(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Count the box-score rows that violate each consistency rule."""
    audit = rule_report(read_source(spark, source, "game_details"), BOX_SCORE_RULES)
    if strict:
        require_no_violations(
            audit.filter("failed_rows > 0"), "box scores contradict themselves"
        )
    return audit


@job
def orphan_reference_audit(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """List orphaned foreign keys, which cause dropped fact rows or dangling graph edges."""
    details, games, teams = (
        read_source(spark, source, name) for name in ("game_details", "games", "teams")
    )
    team_ids = F.array_distinct(F.array("home_team_id", "visitor_team_id"))
    referenced_teams = games.select(F.explode(team_ids).alias("team_id"))
    checks = {
        "detail_without_game": find_orphan_keys(details, "game_id", games, "game_id"),
        "detail_without_team": find_orphan_keys(details, "team_id", teams, "team_id"),
        "game_without_team": find_orphan_keys(
            referenced_teams, "team_id", teams, "team_id"
        ),
        "game_without_detail": find_orphan_keys(games, "game_id", details, "game_id"),
    }
    audit = union_labelled(checks, "check_name")
    if strict:
        require_no_violations(audit, "ids refer to rows that do not exist")
    return audit


@job
def box_score_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each team's recorded game score with the sum of its players' points."""
    lines = read_line_points(spark, source)
    totals = lines.groupBy("game_id", "team_id").agg(F.sum("pts").alias("line_points"))
    recorded_points = F.col("points_for")
    line_points = F.col("line_points")
    status = (
        F.when(recorded_points.isNull(), "no_score")
        .when(line_points.isNull(), "no_lines")
        .when(recorded_points == line_points, "match")
        .otherwise("mismatch")
    )
    sides = game_sides(read_source(spark, source, "games"))
    return sides.join(totals, ["game_id", "team_id"], "left").select(
        "game_id",
        "side",
        "team_id",
        recorded_points.alias("recorded_points"),
        line_points,
        status.alias("status"),
    )
