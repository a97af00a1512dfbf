"""Gradient descent for small models trained on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np


def minimize_adam(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place using Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, grad, m, v in zip(
            weights, grad_fn(), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
