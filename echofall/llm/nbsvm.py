"""Support vector machine with naive Bayes features (NBSVM), based on Wang and Manning (2012).

Each example is an array of active feature indices, and each feature's value is its log-count ratio
between the classes. Even and odd indices form two feature groups that are L2-normalised separately.
This makes long and short examples comparable and keeps a large group from dominating a small one.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np

log = logging.getLogger(__name__)

_MAX_EPOCHS = 30
_TOLERANCE = 0.1
_NEWTON_STEPS = 50


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of class 1 to class 0, or 0 if unseen."""
    counts = np.zeros((2, num_features))
    for features, label in zip(examples, labels):
        counts[int(label), features] += 1
    seen = counts.any(axis=0)
    likelihoods = (counts[:, seen] + 1) / (counts[:, seen] + 1).sum(
        axis=1, keepdims=True
    )
    ratios = np.zeros(num_features)
    ratios[seen] = np.log(likelihoods[1] / likelihoods[0])
    return ratios


def _scale_features(
    rows: np.ndarray | int, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    values = ratios[features]
    group_ids = 2 * rows + (features & 1)
    norms = np.sqrt(np.bincount(group_ids, values * values))
    return values / np.where(norms > 0, norms, 1.0)[group_ids]


def fit_linear_svm(
    examples: Sequence[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with hinge loss, using dual coordinate descent (Hsieh et al., 2008)."""
    vectors = [_scale_features(0, features, ratios) for features in examples]
    signs = np.where(labels, 1.0, -1.0)
    weights = np.zeros_like(ratios)
    bias = 0.0
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(examples)):
            features, vector, sign = examples[row], vectors[row], signs[row]
            gradient = sign * (weights[features] @ vector + bias) - 1
            # The bias is treated as the weight of an extra feature with constant value 1.
            dual = min(max(duals[row] - gradient / (vector @ vector + 1), 0.0), cost)
            if delta := (dual - duals[row]) * sign:
                weights[features] += delta * vector
                bias, duals[row], max_violation = (
                    bias + delta,
                    dual,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < _TOLERANCE:
            break
    else:
        log.warning(
            "The hinge fit has not converged: its steepest slope was still %.2f",
            max_violation,
        )
    return weights, bias


def compute_margins(
    rows: np.ndarray,
    features: np.ndarray,
    num_examples: int,
    model: tuple[np.ndarray, np.ndarray, float],
) -> np.ndarray:
    """Compute the margins of ``num_examples`` examples given as sparse (row, feature) pairs."""
    ratios, weights, bias = model
    return (
        np.bincount(
            rows,
            _scale_features(rows, features, ratios) * weights[features],
            num_examples,
        )
        + bias
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to class 1 probabilities (Platt, 1999)."""
    num_positive = np.count_nonzero(labels)
    num_negative = np.count_nonzero(~labels)
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones_like(margins)])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        coefficients += step / max(np.abs(step).max(), 1.0)
    return coefficients
