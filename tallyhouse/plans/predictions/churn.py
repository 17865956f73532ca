"""User churn prediction."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.arrays import element, last_element
from tallyhouse.functions.bitmaps import date_bitmap, count_active_days
from tallyhouse.operators.datelist import build_datelists
from tallyhouse.operators.learning import linear_predictions
from tallyhouse.plans.activity.model import AS_OF, read_hits, with_string_ids
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import Warehouse


def _build_features(active_dates: Column, cutoff: Column) -> dict[str, Column]:
    """Build recency and frequency features at ``cutoff`` from ``active_dates`` (newest first)."""
    inactive_days = F.datediff(cutoff, element(active_dates, 1))
    lifetime_days = F.datediff(element(active_dates, 1), last_element(active_dates)) + 1
    # Visits per day over the user's active lifetime, smoothed towards 1/5 for short lifetimes.
    visit_rate = F.array_size(active_dates) / (lifetime_days + 4)
    activity_bitmap = date_bitmap(active_dates, cutoff)
    return {
        "idle": F.log1p(inactive_days),
        "visits": F.log(F.array_size(active_dates)),
        "rate": visit_rate,
        "missed_visits": F.log1p(inactive_days * visit_rate),
        "last_week": F.log1p(count_active_days(activity_bitmap, 7)),
        "last_fortnight": F.log1p(count_active_days(activity_bitmap, 14)),
    }


@job
def user_churn_model(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    horizon_days: int = 7,
    training_periods: int = 3,
    warehouse: str | None = None,
) -> DataFrame:
    """Train on earlier periods to predict which users will churn in the next ``horizon_days``.

    Training features are computed at several earlier cutoffs whose labels were known by ``as_of``.
    Later hits are used only to report the actual outcome in ``churned``.
    """
    horizon = timedelta(days=horizon_days)
    hits = with_string_ids(read_hits(spark, source)).filter(
        F.col("date") <= as_of + horizon
    )
    cutoffs = [
        F.lit(as_of - horizon * offset) for offset in range(training_periods + 1)
    ]
    cutoff = F.col("cutoff")
    features = _build_features(F.col("known"), cutoff)
    is_retained = F.exists(
        "dates_active", lambda day: day.between(cutoff + 1, cutoff + horizon_days)
    )
    user_features = materialize(
        build_datelists(hits, "user_id")
        .withColumn("cutoff", F.explode(F.array(*cutoffs)))
        .filter(last_element(F.col("dates_active")) <= cutoff)
        .withColumn("known", F.filter("dates_active", lambda day: day <= cutoff))
        .withColumns({**features, "label": ~is_retained})
        .drop("dates_active", "known")
    )
    predictions = linear_predictions(
        examples=user_features.filter(cutoff < as_of),
        cases=user_features.filter(cutoff == as_of),
        features=list(features),
        family="binomial",
        folder=Warehouse(spark, warehouse).new_folder("models/user_churn"),
    )
    return predictions.selectExpr(
        "user_id", "prediction AS churn_probability", "label AS churned"
    )
