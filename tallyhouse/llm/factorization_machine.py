"""A second-order factorisation machine for binary labels (Rendle, 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse example is an array of (index, value) records with unique indices.
FEATURE_DTYPE = np.dtype([("index", np.int32), ("value", np.float32)])


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Small datasets run extra epochs to reach ``min_steps`` updates."""

    rank: int = 8
    epochs: int = 2
    min_steps: int = 3000
    rate: float = 0.05
    linear_penalty: float = 0.002
    factor_penalty: float = 0.02
    seed: int = 0


def _sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * float(np.tanh(logit / 2))


@dataclass
class FactorizationMachine:
    """A binary classifier with linear terms and pairwise feature interactions.

    Row ``i`` of ``weights`` holds feature ``i``'s linear weight followed by its factor vector.
    The interaction weight of two features is the dot product of their factor vectors.
    """

    bias: float
    weights: np.ndarray

    def _terms(self, example: np.ndarray) -> np.ndarray:
        return self.weights[example["index"]] * example["value"][:, None].astype(
            np.float64
        )

    def _logit(self, terms: np.ndarray, sums: np.ndarray) -> float:
        # Sum all pairwise interactions in linear time: (square of the sum - sum of squares) / 2.
        return (
            self.bias
            + sums[0]
            + (sums[1:] @ sums[1:] - np.square(terms[:, 1:]).sum()) / 2
        )

    def probability(self, example: np.ndarray) -> float:
        """Return the predicted probability of label 1."""
        terms = self._terms(example)
        return _sigmoid(self._logit(terms, terms.sum(axis=0)))

    def gradient(self, example: np.ndarray, label: float) -> tuple[float, np.ndarray]:
        """Return the log loss gradients for the bias and the example's rows of ``weights``."""
        terms = self._terms(example)
        sums = terms.sum(axis=0)
        error = _sigmoid(self._logit(terms, sums)) - label
        grads = sums - terms
        grads[:, 0] = 1
        return error, grads * (error * example["value"])[:, None]


def fit_factorization_machine(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimise L2-regularised log loss with AdaGrad. Unseen features keep zero weights."""
    rng = np.random.default_rng(config.seed)
    seen = np.zeros(n_features, bool)
    for example in examples:
        seen[example["index"]] = True
    weights = np.zeros((n_features, config.rank + 1), np.float32)
    weights[seen, 1:] = rng.normal(0, 0.01, (seen.sum(), config.rank))
    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    model = FactorizationMachine(float(np.log(prior_odds)), weights)
    if not examples:
        return model

    penalty = np.array([config.linear_penalty] + [config.factor_penalty] * config.rank)
    grad_sq_sums = np.full(weights.shape, 0.1)
    bias_grad_sq_sum = 0.1
    for _ in range(max(config.epochs, -(-config.min_steps // len(examples)))):
        for row in rng.permutation(len(examples)):
            indices = examples[row]["index"]
            error, grads = model.gradient(examples[row], labels[row])
            grads += penalty * weights[indices]
            grad_sq_sums[indices] += np.square(grads)
            weights[indices] -= config.rate * grads / np.sqrt(grad_sq_sums[indices])
            bias_grad_sq_sum += error**2
            model.bias -= config.rate * error / bias_grad_sq_sum**0.5
    return model
