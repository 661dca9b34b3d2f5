"""Least-squares estimation of Holt-Winters weights and initial states, vectorized across series.

For fixed weights, the one-step errors are linear in the series and the initial state. The optimal
initial state is therefore a small regression, and only the three weights need searching: a grid search
followed by a local search with decreasing step sizes. This runs inside Spark tasks.
"""

from __future__ import annotations

import numpy as np

GRID_DIVISIONS = 10
REFINEMENT_STEPS = (0.05, 0.025, 0.0125)
BLOCK_SERIES = 512
# SSE values within this tolerance are ties, so floating-point noise cannot affect the selected weights.
TIE_TOLERANCE = 1e-9


def search_weights(series: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the best ``(alpha, beta, gamma)`` and initial state for each row of ``series``.

    A state consists of the level, the trend and ``period`` seasonal components.
    """
    num_months = series.shape[1]
    state_size = 2 + period
    # Search on the residuals of an initial estimate so that perfectly regular series are fitted exactly.
    initial_state = _estimate_initial_state(series, period)
    residuals, _ = smooth(series, initial_state, np.zeros(3))

    grid = _weight_grid()
    error_matrices, _ = _fit_initial_state(np.eye(num_months), grid, state_size)
    weights = grid[
        _argmin_with_tolerance(
            np.stack([_sum_of_squares(residuals @ matrix) for matrix in error_matrices])
        )
    ]

    blocks = [
        slice(offset, offset + BLOCK_SERIES)
        for offset in range(0, len(series), BLOCK_SERIES)
    ]
    refined_weights, state_corrections = zip(
        *(_refine_weights(residuals[b], weights[b], state_size) for b in blocks)
    )
    return np.concatenate(refined_weights), initial_state + np.concatenate(
        state_corrections
    )


def smooth(series, initial_state, weights) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step errors and the final state. Arguments are broadcast over their leading axes."""
    alpha, beta, gamma = np.moveaxis(weights, -1, 0)
    level, trend, *season = np.moveaxis(initial_state, -1, 0)
    errors = []
    for value in np.moveaxis(series, -1, 0):
        level, seasonal = level + trend, season.pop(0)
        error = value - (level + seasonal)
        level = level + alpha * error
        trend = trend + alpha * beta * error
        season.append(seasonal + gamma * error)
        errors.append(error)
    errors = np.ascontiguousarray(np.stack(np.broadcast_arrays(*errors), axis=-1))
    return errors, np.stack([level, trend, *season], axis=-1)


def _estimate_initial_state(series: np.ndarray, period: int) -> np.ndarray:
    first_cycle = series[:, :period]
    second_cycle = series[:, period : 2 * period]
    trend = (second_cycle - first_cycle).mean(axis=1, keepdims=True) / period
    level = first_cycle.mean(axis=1, keepdims=True) - (period + 1) / 2 * trend
    return np.hstack(
        [level, trend, first_cycle - level - np.arange(1, period + 1) * trend]
    )


def _refine_weights(series, weights, state_size) -> tuple[np.ndarray, np.ndarray]:
    """Run a pattern search: step each weight up and down, keep the best trial, then halve the step size."""
    rows = np.arange(len(series))
    directions = np.vstack([np.zeros(3), -np.eye(3), np.eye(3)])[:, None]
    for step in REFINEMENT_STEPS:
        trials = _clip_weights(weights + step * directions)
        errors, initial_states = _fit_initial_state(series[:, None], trials, state_size)
        best = _argmin_with_tolerance(_sum_of_squares(errors[:, :, 0]))
        weights = trials[best, rows]
    return weights, initial_states[best, rows, 0]


def _weight_grid() -> np.ndarray:
    points = [
        (alpha, beta, gamma)
        for alpha in range(GRID_DIVISIONS + 1)
        for beta in range(alpha + 1)
        for gamma in range(GRID_DIVISIONS - alpha + 1)
    ]
    return _clip_weights(np.array(points) / GRID_DIVISIONS)


def _clip_weights(weights: np.ndarray) -> np.ndarray:
    """Clip weights to ``0 <= beta <= alpha <= 1`` and ``0 <= gamma <= 1 - alpha``."""
    alpha, beta, gamma = np.moveaxis(weights.round(12).clip(0, 1) + 0.0, -1, 0)
    return np.stack(
        [alpha, np.minimum(beta, alpha), np.minimum(gamma, 1 - alpha)], axis=-1
    )


def _sum_of_squares(errors: np.ndarray) -> np.ndarray:
    return np.einsum("...t,...t->...", errors, errors)


def _argmin_with_tolerance(sse: np.ndarray) -> np.ndarray:
    min_sse = sse.min(axis=0)
    return np.argmax(sse <= min_sse + TIE_TOLERANCE * (1 + min_sse), axis=0)


def _fit_initial_state(series, weights, state_size) -> tuple[np.ndarray, np.ndarray]:
    """Fit the least-squares initial state per weight set and series, returning its errors and the state."""
    # Constrain the seasonal components to sum to zero via the last one, so they are not confounded with the level.
    basis = np.eye(state_size)[:-1]
    basis[2:, -1] = -1
    unique_weights, inverse_idx = np.unique(
        weights.reshape(-1, 3), axis=0, return_inverse=True
    )
    inverse_idx = inverse_idx.reshape(weights.shape[:-1])
    response, _ = smooth(np.zeros(series.shape[-1]), basis, unique_weights[:, None])
    regression = -np.linalg.solve(response @ response.mT, response).mT

    errors, _ = smooth(series, np.zeros(state_size), weights[..., None, :])
    coefficients = errors @ regression[inverse_idx]
    return errors + coefficients @ response[inverse_idx], coefficients @ basis
