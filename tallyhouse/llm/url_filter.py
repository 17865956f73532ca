"""Rule-based URL classification, falling back to logistic regression on character n-grams.

Parsing, feature hashing, scoring and training gradients are all column expressions. Classification
is a projection, so it needs no shuffle and is unaffected by host skew.

A null URL, or one without ``://``, has an empty host and path and is classified like any other.
Empty input produces empty output. URLs are never truncated, and all of a URL's n-grams are held in
memory at once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_lower
from tallyhouse.llm.columns import array_literal, bind, null_to_empty
from tallyhouse.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Captures the host and path of a URL.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)
# Number of past updates that L-BFGS retains.
LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule name shown in the output, such as ``net/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from after the first ``://`` to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, 2)


def _ngram_buckets(part: Column, field: str, length: int, buckets: int) -> Column:
    """Hash a URL part's n-grams into buckets, padding it with ``#``, which it cannot contain."""
    padded = F.concat(F.lit("#"), part, F.lit("#"))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    return F.transform(
        ngrams, lambda ngram: F.pmod(F.hash(F.lit(field), ngram), F.lit(buckets))
    )


def _features(host: Column, path: Column, buckets: int) -> Column:
    parts = {"host": host, "path": path}.items()
    return F.concat(
        *[
            _ngram_buckets(part, name, n, buckets)
            for name, part in parts
            for n in NGRAM_LENGTHS
        ]
    )


def _feature_scale(features: Column) -> Column:
    """Return the per-n-gram scale factor that gives long and short URLs similar weight."""
    return 1 / F.sqrt(F.greatest(F.size(features), F.lit(1)))


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram bucket, followed by the intercept."""

    weights: np.ndarray

    def logit(self, features: Column) -> Column:
        """Compute the log odds of blocking from an array of bucket indices."""
        weights = array_literal(self.weights, "double")

        def weighted_sum(buckets: Column) -> Column:
            total = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return total * _feature_scale(buckets)

        return bind(features, weighted_sum) + float(self.weights[-1])

    def block_probability(self, host: Column, path: Column) -> Column:
        """Predict the probability that a URL with this host and path should be blocked."""
        return 1 / (
            1 + F.exp(-self.logit(_features(host, path, len(self.weights) - 1)))
        )


def _loss_and_gradient(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the total log loss and its gradient in a single aggregation by bucket."""
    logit = F.col("logit")
    label = F.col("label")
    features = F.col("features")
    intercept_index = len(weights) - 1
    errors = examples.withColumn("logit", UrlModel(weights).logit(features)).select(
        F.array_append(features, intercept_index).alias("buckets"),
        _feature_scale(features).alias("scale"),
        (1 / (1 + F.exp(-logit)) - label).alias("error"),
        (
            F.greatest(logit, F.lit(0)) - logit * label + F.log1p(F.exp(-F.abs(logit)))
        ).alias("loss"),
    )
    feature_value = F.when(F.col("bucket") == intercept_index, 1.0).otherwise(
        F.col("scale")
    )
    bucket_sums = (
        errors.withColumn("bucket", F.explode_outer("buckets"))
        .groupBy("bucket")
        .agg(F.sum(F.col("error") * feature_value), F.sum("loss"))
    )
    gradient, losses = np.zeros((2, len(weights)))
    for bucket, derivative, loss in bucket_sums.collect():
        gradient[bucket], losses[bucket] = derivative, loss
    return losses[intercept_index], gradient


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    passes: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search, for at most ``passes`` objective evaluations."""
    x, (loss, gradient) = x0, objective(x0)
    history = []
    step_size = 1.0
    initial_norm = np.linalg.norm(gradient)
    for _ in range(passes - 1):
        if np.linalg.norm(gradient) <= 1e-3 * initial_norm:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= initial_norm
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        step = step_size * direction
        new_loss, new_gradient = objective(x + step)
        if new_loss < loss + 1e-4 * (gradient @ step):
            history = [*history, (step, new_gradient - gradient)][-LBFGS_HISTORY_SIZE:]
            x = x + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
        else:
            step_size /= 2
    return x


def fit_url_model(
    labelled: DataFrame,
    url: str = "url",
    verdict: str = "verdict",
    max_examples: int = 4000,
    buckets: int = 2**13,
    l2_penalty: float = 0.1,
    passes: int = 20,
) -> UrlModel:
    """Train on the ``max_examples`` distinct (URL, verdict) pairs with the lowest URL hashes.

    Null URLs and verdicts other than ``allow`` and ``block`` are ignored. The objective is the
    total loss plus ``l2_penalty * ||weights||^2 / 2``. With no examples, every URL scores 0.5.
    """
    pairs = labelled.select(url, verdict).toDF("url", "verdict")
    sample = (
        pairs.filter(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
        .orderBy(F.xxhash64("url"), "url", "verdict")
        .limit(max_examples)
    )
    training_data = materialize(
        sample.select(
            _features(url_host("url"), url_path("url"), buckets).alias("features"),
            (F.col("verdict") == BLOCK).cast("double").alias("label"),
        )
    )
    # The sample is bounded, so use one partition to avoid a shuffle and fix the summation order.
    examples = training_data.coalesce(1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _loss_and_gradient(examples, weights)
        return (
            loss + l2_penalty * (weights @ weights) / 2,
            gradient + l2_penalty * weights,
        )

    return UrlModel(_minimise(objective, np.zeros(buckets + 1), passes))


def apply_rules(df: DataFrame, rules: Sequence[UrlRule], url: str = "url") -> DataFrame:
    """Add or replace ``host``, ``path``, and the longest matching ``rule`` with its ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. Ties in length are broken by list order.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matched_field(field: str) -> Column:
        matches = [
            F.when(r.fits(F.col("host"), F.col("path")), getattr(r, field))
            for r in sorted_rules
        ]
        return F.coalesce(*matches, F.lit(None).cast("string"))

    parsed = df.withColumns({"host": url_host(url), "path": url_path(url)})
    return parsed.withColumns(
        {"rule": get_matched_field("name"), "verdict": get_matched_field("verdict")}
    )


def classify_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Apply the rules and add ``block_score``, falling back to the model where no rule matches.

    The model blocks only scores strictly above ``threshold``. All rows are preserved, including
    duplicates.
    """
    score = model.block_probability(F.col("host"), F.col("path"))
    prediction = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored = apply_rules(df, rules, url).withColumn("block_score", score)
    return scored.withColumn("verdict", F.coalesce("verdict", prediction))
