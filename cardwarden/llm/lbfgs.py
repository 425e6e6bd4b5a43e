"""Limited-memory BFGS (L-BFGS) minimization of smooth convex functions (Nocedal, 1980)."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 6
MAX_BACKTRACKING_STEPS = 30

# Armijo condition: a step must achieve this fraction of the decrease predicted by the gradient.
# Optimization stops once the relative decrease in the objective is at most TOLERANCE.
SUFFICIENT_DECREASE = 1e-4
TOLERANCE = 1e-6


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Return the solution after at most ``max_iter`` iterations. ``objective`` must return its value and gradient."""
    x, history = x0, deque(maxlen=HISTORY_SIZE)
    value, gradient = objective(x)
    for _ in range(max_iter):
        step = -_quasi_newton_step(gradient, history)
        for _ in range(MAX_BACKTRACKING_STEPS):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        gradient_diff = new_gradient - gradient
        if value - new_value <= TOLERANCE * abs(value) or step @ gradient_diff <= 0:
            break
        history.append((step, gradient_diff))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion over ``history``."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ direction / (step @ gradient_diff))
        direction -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    direction *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for step, gradient_diff in history:
        direction += (
            alphas.pop() - gradient_diff @ direction / (step @ gradient_diff)
        ) * step
    return direction
