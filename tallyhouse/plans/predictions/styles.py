"""Player clustering by playing style."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.learning import fit_and_save, with_features
from tallyhouse.plans.games.model import dedup_lines
from tallyhouse.scratch import materialize_and_measure
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Warehouse

STYLE_STAT_COLUMNS = ("pts", "reb", "ast", "stl", "blk")


@job
def player_style_clusters(
    spark: SparkSession,
    source: str,
    clusters: int = 4,
    seed: int = 1,
    warehouse: str | None = None,
) -> DataFrame:
    """Cluster players by their standardised averages, as an alternative to scoring classes."""
    box_scores = dedup_lines(
        read_source(spark, source, "game_details"), STYLE_STAT_COLUMNS
    )
    averages = {f"avg_{stat}": F.avg(stat) for stat in STYLE_STAT_COLUMNS}
    style_struct = F.struct(*averages)
    players, has_distinct_styles = materialize_and_measure(
        box_scores.dropna(subset=STYLE_STAT_COLUMNS)
        .groupBy("player_id")
        .agg(*[average.alias(name) for name, average in averages.items()]),
        F.min(style_struct) != F.max(style_struct),
    )
    if not has_distinct_styles:
        # There is nothing to cluster, and Spark's k-means fails on a single distinct point.
        return players.withColumn("cluster_id", F.lit(0))

    scaler = StandardScaler(inputCol="averages", outputCol="features", withMean=True)
    kmeans = KMeans(k=clusters, seed=seed, tol=0.01, predictionCol="cluster_id")
    player_features = with_features(players, list(averages), "averages")
    model_dir = Warehouse(spark, warehouse).new_folder("models/player_styles")
    model = fit_and_save(Pipeline(stages=[scaler, kmeans]), player_features, model_dir)
    return model.transform(player_features).drop("averages", "features")
