"""Linear support vector machines for small sparse training sets, and their calibration."""

from __future__ import annotations

import numpy as np


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int,
              cost: float = 1.0, passes: int = 30, seed: int = 7) -> np.ndarray:
    """Weights (bias last) that minimise L2-regularised hinge loss, by dual coordinate descent.

    ``rows`` holds (feature numbers, values) of each example, features
    numbered below ``size``; ``labels`` are +1 or -1. Each class gets the
    same total cost, however many examples it has. Every step solves one
    example's dual variable exactly; passes end early once none moves.
    """
    weights = np.zeros(size + 1)
    positive = max(1, int((labels > 0).sum()))
    negative = max(1, len(labels) - positive)
    bound = np.where(labels > 0, cost * len(labels) / (2 * positive), cost * len(labels) / (2 * negative))
    norms = np.array([float(v @ v) + 1.0 for _, v in rows])
    alpha = np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            slope = labels[i] * (weights[at] @ values + weights[-1]) - 1.0
            new = min(max(alpha[i] - slope / norms[i], 0.0), bound[i])
            if step := new - alpha[i]:
                alpha[i] = new
                weights[at] += step * labels[i] * values
                weights[-1] += step * labels[i]
                largest = max(largest, abs(step) * norms[i])
        if largest < 1e-3:
            break
    return weights


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """(slope, offset) that turn a margin into the probability of label +1.

    Newton steps on the logistic loss with softened targets, so separable
    margins still give finite values. The slope is never negative.
    """
    positive, negative = (labels > 0).sum(), (labels <= 0).sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ theta)
        gradient = x.T @ (p - target) + 1e-3 * theta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
        theta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(theta[0]), 1e-3), float(theta[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
