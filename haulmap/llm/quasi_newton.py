"""Minimise a smooth convex function in few evaluations using L-BFGS (Liu and Nocedal, 1989)."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 40
# Armijo condition: a step must achieve this fraction of the decrease predicted by the gradient.
SUFFICIENT_DECREASE = 1e-4


def minimise(
    value_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a point where the gradient norm is within ``tolerance`` or rounding error prevents further progress."""
    x, (value, gradient), history = (
        x0,
        value_and_gradient(x0),
        deque(maxlen=HISTORY_SIZE),
    )
    while np.linalg.norm(gradient) > tolerance:
        step = _search_direction(gradient, history)
        while (trial := value_and_gradient(x + step))[
            0
        ] > value + SUFFICIENT_DECREASE * (step @ gradient):
            step /= 2
            if value + step @ gradient == value:
                return x
        if not step @ (grad_delta := trial[1] - gradient) > 0:
            return x
        history.append((step, grad_delta))
        x, (value, gradient) = x + step, trial
    return x


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction from previous steps and gradient deltas using the two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
