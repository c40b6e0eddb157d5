"""Gradient descent for small models trained on bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM, _SMOOTHING = 0.9, 0.999


def optimize_with_adam(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update ``weights`` in place using Adam, with a learning rate that decays linearly to zero.

    ``compute_gradients`` samples a batch and returns the loss gradient for each weight array.
    """
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        bias_correction = (1 - _SMOOTHING**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / steps)
        for weight, m, v, gradient in zip(
            weights, first_moments, second_moments, compute_gradients()
        ):
            m += (1 - _MOMENTUM) * (gradient - m)
            v += (1 - _SMOOTHING) * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
