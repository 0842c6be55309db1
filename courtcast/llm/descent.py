"""Gradient descent for small classifiers trained on bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

Arrays = Sequence[np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def optimize_adam(
    weights: Arrays,
    compute_gradients: Callable[[], Arrays],
    num_steps: int,
    rate: float,
) -> None:
    """Update `weights` in place with Adam (Kingma and Ba 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _MEAN_DECAY**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, compute_gradients(), first_moments, second_moments, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
