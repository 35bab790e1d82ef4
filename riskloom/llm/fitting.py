"""Shared training utilities for the small classifiers: bounded sampling and gradient descent."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from riskloom.functions.values import uniform_draw

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key_col``, independently of partitioning.

    Rows are pre-filtered so that no task has to gather much more than ``max_rows`` of them.
    """
    draw = uniform_draw(key_col, "training sample", seed=0)
    fraction = (1.05 * max_rows + 100) / max(df.count(), 1)
    return df.filter(draw < fraction).orderBy(draw, *df.columns).limit(max_rows)


def softplus(margins: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + exp(margin))``, the logistic loss of a negative example."""
    return np.logaddexp(0.0, margins)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities. This is also the derivative of ``softplus``."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def minimise(
    objective: Objective,
    initial_params: np.ndarray,
    lower: np.ndarray | float = -np.inf,
    steps: int = 400,
) -> np.ndarray:
    """Minimise ``objective`` with Adam (Kingma and Ba, 2015) and return the best parameters seen.

    The objective returns its value and its gradient. Parameters are clipped to ``lower`` after each
    update. The learning rate decays linearly, so the descent also converges at non-smooth minima.
    """
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    best_params, best_loss = params, np.inf
    for step in range(1, steps + 1):
        loss, gradient = objective(params)
        if loss < best_loss:
            best_params, best_loss = params, loss
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params = np.maximum(params - 0.2 * (1 - step / steps) * direction, lower)
    return best_params
