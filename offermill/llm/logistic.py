"""Logistic regression on a bounded training sample, for dense or sparse features."""

from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-5

type Product = Callable[[np.ndarray], np.ndarray]


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores, one row per example, to class log-probabilities."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_softmax(
    product: Product,
    transposed_product: Product,
    labels: np.ndarray,
    shape: tuple[int, int],
    penalty: float,
) -> np.ndarray:
    """Fit a (features, classes) weight matrix that minimises log loss plus an L2 ``penalty``.

    The feature matrix ``X`` is defined by its products ``X @ weights`` and ``X.T @ errors``.
    """
    one_hot = np.eye(shape[1])[labels]

    def objective(flat_weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_probabilities = log_softmax(product(flat_weights.reshape(shape)))
        gradient = (
            transposed_product(np.exp(log_probabilities) - one_hot).ravel()
            + penalty * flat_weights
        )
        return (
            -(log_probabilities * one_hot).sum()
            + penalty / 2 * flat_weights @ flat_weights,
            gradient,
        )

    return _minimise(objective, np.zeros(shape).ravel()).reshape(shape)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strongly convex ``objective`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_newton_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        params = params + step
        if improvement <= _CONVERGENCE_TOLERANCE * max(loss, 1):
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
