"""Stepwise ARMA order selection and coefficient estimation, vectorized across series.

The search follows Hyndman and Khandakar (2008): fit a few small models, then move to the best
neighbouring order until the AIC stops improving. Coefficients minimise the conditional sum of squares
using damped Gauss-Newton steps. This runs inside Spark tasks.

Coefficient arrays have shape ``(series, 2, lags)``: the AR row, then the MA row, both zero-padded.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MAX_ORDER = 5
INITIAL_ORDERS = np.array([(1, 0), (0, 1), (2, 2)])
NEIGHBOUR_OFFSETS = np.array([(p, q) for p in (-1, 0, 1) for q in (-1, 0, 1) if p or q])
MAX_ITERATIONS = 20
CONVERGENCE_TOLERANCE = 1e-4
# Minimum root modulus. Roots closer to the unit circle make forecasts unstable.
MIN_ROOT = 1.01


def search_arma(centered: np.ndarray, order: tuple[int, int] | None = None):
    """Return orders, coefficients, residuals and AIC for each row of ``centered``.

    If ``order`` is given, only that model is fitted. Otherwise the search starts from white noise,
    which is also the fallback when no other model can be fitted.
    """
    num_series, length = centered.shape
    coefficients = np.zeros((num_series, 2, MAX_ORDER))
    with np.errstate(all="ignore"):
        scale = np.sqrt(_sum_of_squares(centered))
        valid_idx = np.flatnonzero(np.isfinite(scale) & (scale > 0))
        scaled = centered[valid_idx] / scale[valid_idx, None]
        orders = np.tile(order or (0, 0), (num_series, 1))
        if order:
            coefficients[valid_idx], _ = _fit(
                scaled, orders[valid_idx], coefficients[valid_idx]
            )
        else:
            orders[valid_idx], coefficients[valid_idx] = _stepwise_search(scaled)
        residuals = _residuals(centered, coefficients)
        return (
            orders,
            coefficients,
            residuals,
            _aic(_sum_of_squares(residuals), orders, length),
        )


def _stepwise_search(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    num_series, length = series.shape
    orders = np.zeros((num_series, 2), int)
    coefficients = np.zeros((num_series, 2, MAX_ORDER))
    aic = _aic(_sum_of_squares(series), orders, length)
    visited = np.zeros((num_series, MAX_ORDER + 1, MAX_ORDER + 1), bool)
    visited[:, 0, 0] = True

    active = np.arange(num_series)
    offsets = INITIAL_ORDERS
    lags = INITIAL_ORDERS.max()
    while len(active):
        candidate_orders = (orders[active, None] + offsets).clip(0, MAX_ORDER)
        candidate_mask = np.zeros_like(visited)
        candidate_mask[
            active[:, None], candidate_orders[..., 0], candidate_orders[..., 1]
        ] = True
        trials = np.argwhere(candidate_mask & ~visited)
        visited |= candidate_mask
        series_idx = trials[:, 0]
        trial_orders = trials[:, 1:]
        trial_coefficients, sse = _fit(
            series[series_idx], trial_orders, coefficients[series_idx, :, :lags]
        )
        trial_aic = _aic(sse, trial_orders, length)

        ranked = np.lexsort((trial_aic, series_idx))
        best = ranked[np.unique(series_idx[ranked], return_index=True)[1]]
        best = best[trial_aic[best] < aic[series_idx[best]]]
        improved = series_idx[best]
        orders[improved], aic[improved] = trial_orders[best], trial_aic[best]
        coefficients[improved, :, :lags] = trial_coefficients[best]
        if offsets is NEIGHBOUR_OFFSETS:
            active = improved
        offsets = NEIGHBOUR_OFFSETS
        lags = min(lags + 1, MAX_ORDER)
    return orders, coefficients


def _fit(series, orders, initial_coefficients) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the sum of squared residuals subject to stationarity and invertibility."""
    num_series, _, lags = initial_coefficients.shape
    free_mask = np.arange(lags) < orders[..., None]
    coefficients = initial_coefficients * free_mask
    coefficients[~_is_admissible(coefficients)] = 0
    residuals = _residuals(series, coefficients)
    sse = _sum_of_squares(residuals)
    damping = np.full(num_series, 0.01)

    active = np.arange(num_series)
    for _ in range(MAX_ITERATIONS):
        if not len(active):
            break
        inputs = np.stack([series[active], residuals[active]])
        jacobian = _lagged(
            _inverse_ma_filter(inputs, coefficients[active, 1]), lags
        ).swapaxes(0, 1)
        jacobian = np.multiply(jacobian, free_mask[active, ..., None], order="C")
        jacobian = jacobian.reshape(len(active), 2 * lags, -1)
        normal_matrix = jacobian @ jacobian.mT
        normal_matrix += (
            damping[active, None, None]
            * np.maximum(normal_matrix, 1)
            * np.eye(2 * lags)
        )
        step = np.linalg.solve(normal_matrix, jacobian @ residuals[active, :, None])

        trial = coefficients[active] + step.reshape(-1, 2, lags)
        trial_residuals = _residuals(series[active], trial)
        trial_sse = _sum_of_squares(trial_residuals)
        relative_improvement = 1 - trial_sse / sse[active]
        is_accepted = _is_admissible(trial) & (relative_improvement > 0)
        improved = active[is_accepted]
        coefficients[improved], residuals[improved] = (
            trial[is_accepted],
            trial_residuals[is_accepted],
        )
        sse[improved] = trial_sse[is_accepted]
        damping[active] = np.maximum(
            damping[active] * np.where(is_accepted, 0.4, 8), 1e-6
        )
        active = active[np.abs(relative_improvement) > CONVERGENCE_TOLERANCE]
    return coefficients, sse


def _residuals(series: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    innovations = series.copy()
    for lag, weight in enumerate(coefficients[:, 0].T, 1):
        innovations[:, lag:] -= weight[:, None] * series[:, :-lag]
    return _inverse_ma_filter(innovations, coefficients[:, 1])


def _inverse_ma_filter(values: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Solve ``out[t] = values[t] - sum(ma[j] * out[t - j])`` along the last axis."""
    out = np.moveaxis(values, -1, 0).copy()
    weights = list(ma.T.copy())
    history = []
    for current in out:
        for weight, previous in zip(weights, reversed(history)):
            current -= weight * previous
        history.append(current)
    return np.moveaxis(out, 0, -1).copy()


def _lagged(values: np.ndarray, lags: int) -> np.ndarray:
    """Build a zero-padded ``(..., lags, n)`` lag matrix from ``(..., n)`` values, starting at lag 1."""
    padded = np.concatenate(
        [np.zeros((*values.shape[:-1], lags)), values[..., :-1]], axis=-1
    )
    return sliding_window_view(padded, values.shape[-1], axis=-1)[..., ::-1, :]


def _is_admissible(coefficients: np.ndarray) -> np.ndarray:
    """Check that all AR and MA roots exceed ``MIN_ROOT`` in modulus (Schur-Cohn step-down test)."""
    lags = coefficients.shape[-1]
    terms = coefficients * [[1], [-1]] * MIN_ROOT ** np.arange(1, lags + 1)
    admissible = np.ones(len(terms), bool)
    for _ in range(lags):
        terms, reflection = terms[..., :-1], terms[..., -1:]
        admissible &= (np.abs(reflection) < 1).all(axis=(1, 2))
        terms = (terms + reflection * terms[..., ::-1]) / (1 - reflection * reflection)
    return admissible


def _sum_of_squares(values: np.ndarray) -> np.ndarray:
    return np.square(values).sum(axis=-1)


def _aic(sse: np.ndarray, orders: np.ndarray, length: int) -> np.ndarray:
    return length * np.log(sse / length) + 2 * orders.sum(axis=-1)
