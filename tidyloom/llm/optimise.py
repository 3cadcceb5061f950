"""L-BFGS optimiser for smooth convex losses, used to fit small models on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 12
_SUFFICIENT_DECREASE, _SMALLEST_STEP = 1e-4, 1e-12


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iterations: int,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Minimise a loss with L-BFGS, starting from zero. ``loss_fn`` maps parameters to the loss and its gradient."""
    params = np.zeros(n_params)
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = _compute_search_direction(gradient, history)
        step_size = 1.0
        while (trial := loss_fn(params + step_size * direction))[
            0
        ] > loss + _SUFFICIENT_DECREASE * step_size * gradient @ direction:
            if (step_size := step_size / 2) < _SMALLEST_STEP:
                return params
        param_delta = step_size * direction
        grad_delta = trial[1] - gradient
        loss_decrease = loss - trial[0]
        params, (loss, gradient) = params + param_delta, trial
        if (
            loss_decrease <= tolerance * max(abs(loss), 1)
            or param_delta @ grad_delta <= 0
        ):
            break
        history.append((param_delta, grad_delta))
    return params


def _compute_search_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction = direction * (param_delta @ grad_delta / (grad_delta @ grad_delta))
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - grad_delta @ direction / (param_delta @ grad_delta))
            * param_delta
        )
    return direction
