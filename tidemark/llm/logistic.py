"""A one-feature logistic curve that turns raw scores into probabilities."""

from __future__ import annotations

import numpy as np


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of P(y = 1 | x), by Newton steps on smoothed targets.

    The targets are pulled towards one half by class size, so that perfectly
    separated scores still give finite values. Without both classes the
    slope is zero and the curve gives the smoothed share of ones.
    """
    ones, zeros = float((y == 1).sum()), float((y == 0).sum())
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    if not ones or not zeros:
        share = (ones + 1) / (ones + zeros + 2)
        return 0.0, float(np.log(share / (1 - share)))
    scale = float(np.std(x)) or 1.0
    features = np.column_stack((x / scale, np.ones(len(x))))
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (target - p) - ridge * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def apply_curve(curve: tuple[float, float], x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] * x + curve[1], -500, 500)))
