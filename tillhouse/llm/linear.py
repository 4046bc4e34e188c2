"""Linear models over hashed n-grams."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from tillhouse.llm.features import N_FAMILIES, N_FEATURES, SparseFeatures
from tillhouse.sources.hadoop import HadoopFolder

STEPS = 60
L2_PENALTY = 1e-4
_MOMENTUM = 0.9
# Each row has unit norm in every feature family and in the bias, which bounds the curvature of the logistic loss.
_STEP_SIZE = 4 / (N_FAMILIES + 1)
_WEIGHTS_FILE = "weights.json"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    @classmethod
    def undecided(cls) -> LinearModel:
        """Return an all-zero model, which predicts a probability of 0.5 for every text."""
        return cls(np.zeros(N_FEATURES), 0.0)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        """Load a model written by :meth:`save`. Raises if its feature count differs from ``N_FEATURES``."""
        params = json.loads(HadoopFolder(spark, folder).read(_WEIGHTS_FILE))
        if len(params["weights"]) != N_FEATURES:
            raise ValueError(
                f"{folder} holds {len(params['weights'])} weights, not {N_FEATURES}"
            )
        return cls(np.array(params["weights"]), params["bias"])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Store the model exactly, so that later jobs judge alike. A folder that already holds one is refused."""
        HadoopFolder(spark, folder).publish(
            _WEIGHTS_FILE,
            json.dumps({"bias": self.bias, "weights": self.weights.tolist()}),
        )

    def margins(self, features: SparseFeatures) -> np.ndarray:
        return features.times(self.weights) + self.bias

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        return sigmoid(self.margins(features))


def minimize_risk(
    features: SparseFeatures,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    steps: int = STEPS,
) -> LinearModel:
    """Minimize an L2-regularized risk using Nesterov accelerated gradient descent.

    ``gradient_fn`` maps the margins of all rows to the gradient of the risk with respect to those margins.
    """
    params, velocity = np.zeros((2, N_FEATURES + 1))
    penalty = np.append(np.full(N_FEATURES, L2_PENALTY), 0)
    for _ in range(steps):
        lookahead = params + _MOMENTUM * velocity
        margin_gradient = gradient_fn(features.times(lookahead[:-1]) + lookahead[-1])
        gradient = np.append(
            features.transposed_times(margin_gradient), margin_gradient.sum()
        )
        velocity = _MOMENTUM * velocity - _STEP_SIZE * (gradient + penalty * lookahead)
        params += velocity
    return LinearModel(params[:-1], float(params[-1]))


def fit_logistic(
    features: SparseFeatures, is_positive: np.ndarray, steps: int = STEPS
) -> LinearModel:
    """Fit a logistic regression with balanced class weights."""
    class_sizes = np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    return minimize_risk(
        features,
        lambda margins: (sigmoid(margins) - is_positive) / (2 * class_sizes),
        steps,
    )


def calibrate_model(
    model: LinearModel, features: SparseFeatures, is_positive: np.ndarray
) -> LinearModel:
    """Calibrate a model's probabilities with Platt scaling. The rows must be held out from training."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([model.margins(features), np.ones(features.n_rows)])
    # Use an upper bound on the Hessian so that the Newton steps never overshoot.
    inverse_hessian_bound = np.linalg.pinv(design.T @ design / 4)
    platt_params = np.array([1.0, 0.0])
    for _ in range(2000):
        platt_params -= (
            inverse_hessian_bound
            @ design.T
            @ (sigmoid(design @ platt_params) - targets)
        )
    return LinearModel(
        model.weights * platt_params[0],
        float(model.bias * platt_params[0] + platt_params[1]),
    )
