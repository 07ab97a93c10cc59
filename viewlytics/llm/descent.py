"""Gradient descent optimizer for training small models."""

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    first_step: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay and ``floor`` as the lower bound.

    Epsilon is 1, the gradient contribution of a single example, so much smaller gradients produce
    proportionally small updates. This keeps rare features from gaining as much weight as frequent
    features that explain the same examples.
    """
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        update = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1)
        )
        params = np.maximum(
            params - first_step * (1 - (step - 1) / num_steps) * update, floor
        )
    return params
