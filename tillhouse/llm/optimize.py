"""L-BFGS optimizer for small convex models fitted on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 20


def minimize(
    objective: Objective,
    x0: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize ``objective``, which returns a loss and its gradient, starting from ``x0``."""
    x, (loss, grad) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(grad, history)
        new_loss, new_grad = objective(x + step)
        while new_loss > loss + 1e-4 * (grad @ step) and np.abs(step).max() > 1e-12:
            step = step / 2
            new_loss, new_grad = objective(x + step)
        if step @ (new_grad - grad) > 1e-12:
            history.append((step, new_grad - grad))
        x = x + step
        improvement = loss - new_loss
        loss = new_loss
        grad = new_grad
        if improvement <= tolerance * max(abs(loss), 1.0):
            break
    return x


def _apply_inverse_hessian(
    grad: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1.0)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
