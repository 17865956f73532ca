"""Game outcome prediction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.learning import linear_predictions
from tallyhouse.plans.games.model import game_sides
from tallyhouse.scratch import materialize
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Warehouse

# Smoothing prior: tied games added to each team's record to shrink small samples towards zero.
PRIOR_GAMES = 6
# Margins are clipped to this value so that mistyped scores do not dominate.
MAX_MARGIN = 30
# Lookback window, in days, for the recent-form features.
RECENT_DAYS = 365

FORM_FEATURES = ("wins_ever", "margin_ever", "wins_recent", "margin_recent")


def compute_team_form(games: DataFrame) -> DataFrame:
    """Compute smoothed net wins and margin per prior game for each team and game date."""
    margin = F.col("points_for").cast("long") - F.col("points_against")
    clipped_margin = F.sign(margin) * F.least(F.abs(margin), F.lit(MAX_MARGIN))
    daily_totals = (
        game_sides(games)
        .filter("team_id IS NOT NULL")
        .groupBy("team_id", "game_date_est")
        .agg(
            F.count("*").alias("games"),
            F.sum(F.when(F.col("won"), 1).otherwise(-1)).alias("wins"),
            F.sum(clipped_margin).alias("margin"),
        )
    )
    team_window = Window.partitionBy("team_id").orderBy(F.unix_date("game_date_est"))
    lookback_windows = {
        "ever": team_window.rangeBetween(Window.unboundedPreceding, -1),
        "recent": team_window.rangeBetween(-RECENT_DAYS, -1),
    }
    features = {
        f"{metric}_{suffix}": F.sum(metric).over(window)
        / (F.sum("games").over(window) + PRIOR_GAMES)
        for suffix, window in lookback_windows.items()
        for metric in ("wins", "margin")
    }
    return (
        daily_totals.withColumns(features)
        .select("team_id", "game_date_est", *FORM_FEATURES)
        .fillna(0)
    )


@job
def home_win_model(
    spark: SparkSession, source: str, season: int = 2022, warehouse: str | None = None
) -> DataFrame:
    """Train on earlier seasons to predict home win probability from both teams' form."""
    games = read_source(spark, source, "games").filter("home_team_wins IN (0, 1)")
    team_form = materialize(compute_team_form(games)).select(
        "team_id", "game_date_est", F.struct(*FORM_FEATURES)
    )
    for side in ("home", "visitor"):
        join_keys = [f"{side}_team_id", "game_date_est"]
        games = games.join(team_form.toDF(*join_keys, side), join_keys, "left")
    games = games.withColumns(
        {
            name: F.expr(f"coalesce(home.{name}, 0) - coalesce(visitor.{name}, 0)")
            for name in FORM_FEATURES
        }
    )
    predictions = linear_predictions(
        examples=games.filter(F.col("season") < season).withColumnRenamed(
            "home_team_wins", "label"
        ),
        cases=games.filter(F.col("season") == season),
        features=FORM_FEATURES,
        family="binomial",
        folder=Warehouse(spark, warehouse).new_folder("models/home_win"),
    )
    return predictions.selectExpr(
        "game_id", "prediction AS win_probability", "home_team_wins"
    )
