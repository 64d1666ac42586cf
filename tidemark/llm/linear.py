"""Small linear classifiers, fitted on the driver from bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression, the last one being the intercept; both classes weigh the same in total.

    Accelerated gradient steps of a fixed length that suits the rows' norms, so results repeat exactly.
    With fewer than two classes all weights are 0.
    """
    x = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    weights = np.zeros(x.shape[1])
    if len(set(labels.tolist())) < 2:
        return weights
    share = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum())
    step = 4 / float((share * (x.astype(np.float64) ** 2).sum(axis=1)).sum() + 4 * penalty)
    ahead = weights
    for k in range(steps):
        slope = x.T @ (share * (sigmoid(x @ ahead) - labels)).astype(x.dtype) + penalty * ahead
        new = ahead - step * slope
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights


def margin(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return rows @ weights[:-1].astype(rows.dtype) + weights[-1]


def fit_svm(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of a support vector machine with squared hinge loss, the last one being the intercept; classes weigh the same.

    Newton steps: each solves the ridge regression over the rows that lie within the margin.
    """
    x = np.hstack([rows, np.ones((len(rows), 1))])
    sign = np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    weights, inside = np.zeros(x.shape[1]), np.ones(len(x), bool)
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-9
    for _ in range(steps):
        part = x[inside] * share[inside, None]
        weights = np.linalg.solve(part.T @ x[inside] + ridge, part.T @ sign[inside])
        now = sign * (x @ weights) < 1
        if np.array_equal(now, inside) or not now.any():
            break
        inside = now
    return weights
