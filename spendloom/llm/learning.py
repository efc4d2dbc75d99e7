"""Gradient descent for small models fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize_with_adam(
    initial_weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    steps: int,
    learning_rate: float,
) -> Weights:
    """Minimise a loss with Adam, decaying the learning rate linearly to zero."""
    weights = {
        name: values.astype(np.float64) for name, values in initial_weights.items()
    }
    first_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
