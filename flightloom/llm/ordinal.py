"""Cumulative-link ordinal regression on sparse binary features.

A single weight vector scores each example, and P(grade > k) = logistic(score - thresholds[k]), where the thresholds
are in increasing order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 500
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-10


@dataclass(frozen=True)
class TrainingExamples:
    """Each example's grade (consecutive from 0) and occurrence count. Example `rows[i]` has feature `features[i]`."""

    grades: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    features: np.ndarray


def fit_cumulative_link(
    examples: TrainingExamples, prior_scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return MAP estimates of the weights and thresholds, with a normal prior of the given scale on each weight."""
    n_features = len(prior_scales)
    n_thresholds = examples.grades.max()

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights, and the first threshold followed by its increments, which softplus keeps positive."""
        increments = np.append(
            params[n_features], np.logaddexp(0, params[n_features + 1 :])
        )
        return params[:n_features] * prior_scales, increments

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack(params)
        scores = np.bincount(
            examples.rows, weights[examples.features], len(examples.grades)
        )
        loss, score_grad, threshold_grad = _negative_log_likelihood(
            examples, scores, increments.cumsum()
        )
        weight_grad = (
            np.bincount(examples.features, score_grad[examples.rows], n_features)
            * prior_scales
        )
        increment_grad = threshold_grad[::-1].cumsum()[::-1] * np.append(
            1, _logistic(params[n_features + 1 :])
        )
        standardised = params[:n_features]
        return loss + standardised @ standardised / 2, np.append(
            weight_grad + standardised, increment_grad
        )

    weights, increments = unpack(
        _minimise_lbfgs(objective, np.zeros(n_features + n_thresholds))
    )
    return weights, increments.cumsum()


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _negative_log_likelihood(
    examples: TrainingExamples, scores: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood and its gradients with respect to the scores and the thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = bounds[examples.grades] - scores
    upper = bounds[examples.grades + 1] - scores
    # Compute logistic(upper) - logistic(lower) as a product of three factors to avoid losing precision in the tails.
    width_factor = np.maximum(-np.expm1(lower - upper), np.finfo(float).eps)
    loss = examples.counts @ (
        np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width_factor)
    )
    upper_grad = -examples.counts * (
        _logistic(-upper) + (1 - width_factor) / width_factor
    )
    lower_grad = examples.counts * (
        _logistic(lower) + (1 - width_factor) / width_factor
    )
    threshold_grad = (
        np.bincount(examples.grades, upper_grad)[:-1]
        + np.bincount(examples.grades, lower_grad)[1:]
    )
    return loss, -(upper_grad + lower_grad), threshold_grad


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise `objective` using limited-memory BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply `gradient` by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
