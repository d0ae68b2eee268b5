"""Ordinal regression with a cumulative-link model (McCullagh, 1980), for bounded datasets with sparse binary features.

P(grade > k) = sigmoid(score - threshold[k]), where the score is the sum of the active features' weights. All grades
share the weights and differ only in their thresholds.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from sensorlake.llm.arrays import reduce_segments


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    objective: Callable,
    params: np.ndarray,
    max_iterations: int = 500,
    tolerance: float = 1e-10,
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with backtracking line search. The objective returns (loss, gradient)."""
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (param_delta @ grad_delta))
                * param_delta
            )
        step = direction / max(1.0, np.abs(direction).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-12:
            step = step / 2
        if loss - trial[0] <= tolerance * abs(loss):
            break
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def fit_cumulative_link(
    features: np.ndarray,
    offsets: np.ndarray,
    ranks: np.ndarray,
    counts: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and increasing thresholds that maximise the penalised likelihood.

    Example i has feature indices `features[offsets[i]:offsets[i + 1]]` and grade `ranks[i]`, and represents
    `counts[i]` rows. Ranks must be contiguous from 0, with at least two distinct values. `penalties` holds each
    feature's ridge penalty. Thresholds stay ordered because the gaps between them are fitted in log space.
    """
    n_features = len(penalties)
    n_thresholds = ranks.max()

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = reduce_segments(np.add, weights[features], offsets)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = cutpoints[ranks] - scores
        upper = cutpoints[ranks + 1] - scores
        # Avoid catastrophic cancellation: sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * width.
        width = -np.expm1(lower - upper)
        loss = counts @ (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width)
        )
        grad_lower = counts * (_sigmoid(lower) + 1 / width - 1)
        grad_upper = -counts * (_sigmoid(-upper) + 1 / width - 1)
        grad_weights = -np.bincount(
            features, np.repeat(grad_lower + grad_upper, np.diff(offsets)), n_features
        )
        grad_cutpoints = np.bincount(ranks, grad_lower, len(cutpoints)) + np.bincount(
            ranks + 1, grad_upper, len(cutpoints)
        )
        grad_gaps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        return loss + penalties @ weights**2 / 2, np.concatenate(
            [grad_weights + penalties * weights, grad_gaps]
        )

    return unpack_params(_minimise(objective, np.zeros(n_features + n_thresholds)))
