"""Optimisation of smooth, convex losses for small models fitted on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 12
_MIN_STEP_SIZE = 1e-10


def minimize(
    loss_fn: Loss, num_params: int, max_iterations: int, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise `loss_fn` with L-BFGS, starting from zero. `loss_fn` returns (loss, gradient)."""
    params = np.zeros(num_params)
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            new_loss, new_gradient = loss_fn(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
            if np.abs(step).max() < _MIN_STEP_SIZE:
                return params
        grad_diff = new_gradient - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        converged = loss - new_loss <= tolerance * max(abs(loss), 1.0)
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return params


def fit_weights(
    loss_fn: Loss,
    feature_counts: np.ndarray,
    num_states: int,
    l2_reg: float,
    max_iterations: int,
) -> np.ndarray:
    """Fit a weight matrix with one row per feature by minimising `loss_fn` plus an L2 penalty.

    Preconditioning by `feature_counts` gives frequent features smaller steps, which converges in
    far fewer iterations. Features that never occur keep a weight of zero.
    """
    active_features = np.flatnonzero(feature_counts)
    scale = feature_counts[active_features, None] ** -0.25

    def to_weight_matrix(params: np.ndarray) -> np.ndarray:
        weights = np.zeros((len(feature_counts), num_states))
        weights[active_features] = params.reshape(-1, num_states) * scale
        return weights

    def penalized_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = to_weight_matrix(params)
        loss, gradient = loss_fn(weights)
        penalty = l2_reg * (weights**2).sum() / 2
        return (
            loss + penalty,
            ((gradient + l2_reg * weights)[active_features] * scale).ravel(),
        )

    return to_weight_matrix(
        minimize(penalized_loss, len(active_features) * num_states, max_iterations)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


def sum_by_feature(
    feature_columns: np.ndarray, errors: np.ndarray, num_features: int
) -> np.ndarray:
    """Sum the items' errors by feature. Each item has one feature per column.

    The last axis of `errors` indexes states. Each item's errors must sum to zero across states.
    """
    totals = np.zeros((errors.shape[-1], num_features))
    for state in range(1, len(totals)):
        state_errors = errors[..., state].ravel()
        totals[state] = sum(
            np.bincount(column.ravel(), state_errors, num_features)
            for column in feature_columns
        )
    totals[0] = -totals.sum(axis=0)
    return totals.T


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
