"""Spark ML training helpers that ensure scoring uses the persisted model."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import cached

# Just enough ridge penalty to keep a fit solvable when features are constant or collinear.
RIDGE = 1e-4


def with_features(
    df: DataFrame, input_cols: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble the given numeric columns into a feature vector column."""
    return VectorAssembler(inputCols=list(input_cols), outputCol=output_col).transform(
        df
    )


def fit_and_save(estimator: Estimator, examples: DataFrame, folder: str) -> Model:
    """Fit on the cached ``examples``, save the model to a new folder and return it reloaded."""
    with cached(examples):
        model = estimator.fit(examples)
    model.save(folder)
    return type(model).load(folder)


def linear_predictions(
    examples: DataFrame,
    cases: DataFrame,
    features: Sequence[str],
    family: str,
    folder: str,
) -> DataFrame:
    """Fit a GLM to the ``label`` of ``examples`` and add a ``prediction`` column to ``cases``.

    ``family`` is ``gaussian`` for a continuous target and ``binomial`` for a probability. Two
    all-zero examples, labelled 0 and 1, act as a weak prior, so that a model can be fitted even if
    the training set is empty or contains a single class.
    """
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        *[F.lit(0.0).alias(name) for name in features], F.col("id").alias("label")
    )
    training = examples.select(*features, F.col("label").cast("double")).unionByName(
        prior
    )
    estimator = GeneralizedLinearRegression(family=family, regParam=RIDGE, tol=1e-4)
    model = fit_and_save(
        estimator, with_features(training, features).select("features", "label"), folder
    )
    return model.transform(with_features(cases, features)).drop("features")
