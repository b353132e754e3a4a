"""Gradient descent for small models trained on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM, _SMOOTHING = 0.9, 0.999


def minimize(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update ``weights`` in place using Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        bias_correction = (1 - _SMOOTHING**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / steps)
        for weight, grad, m, v in zip(
            weights, grad_fn(), first_moments, second_moments, strict=True
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SMOOTHING) * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
