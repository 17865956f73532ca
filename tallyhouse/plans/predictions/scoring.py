"""Next-season points prediction."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.cumulative import deduplicate_periods
from tallyhouse.operators.learning import linear_predictions
from tallyhouse.plans.players.model import SCORING_CAREER, read_seasons
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import Warehouse


def _build_features() -> dict[str, Column]:
    """Build scoring level, trend and experience features from the current and prior seasons."""
    career_window = SCORING_CAREER.timeline()
    points = F.col("points")
    experience = F.col("season") - F.first("season").over(career_window)
    return {
        "level": points,
        "above_last": points - F.coalesce(F.lag(points).over(career_window), points),
        "above_career": points - F.avg(points).over(career_window),
        "experience": experience,
        "level_by_experience": points * F.log1p(experience),
    }


@job
def next_season_points_model(
    spark: SparkSession, source: str, season: int = 2021, warehouse: str | None = None
) -> DataFrame:
    """Train on consecutive seasons up to ``season`` to predict next season's points per game."""
    season_col = F.col("season")
    career_window = SCORING_CAREER.timeline()
    seasons_with_points = read_seasons(spark, source).filter(
        F.isnotnull("pts") & (season_col <= season + 1)
    )
    next_points = F.when(
        F.lead(season_col).over(career_window) == season_col + 1,
        F.lead("points").over(career_window),
    )
    features = _build_features()
    season_features = materialize(
        deduplicate_periods(seasons_with_points, SCORING_CAREER)
        .withColumn("points", F.when(F.abs("pts") < math.inf, F.col("pts")))
        .withColumns({**features, "label": next_points})
        .fillna(0, list(features))
    )
    predictions = linear_predictions(
        examples=season_features.filter((season_col < season) & F.isnotnull("label")),
        cases=season_features.filter(season_col == season),
        features=list(features),
        family="gaussian",
        folder=Warehouse(spark, warehouse).new_folder("models/next_season_points"),
    )
    return predictions.selectExpr(
        "player_name",
        "pts AS last_pts",
        "greatest(prediction, 0) AS predicted_pts",
        "label AS actual_pts",
    )
