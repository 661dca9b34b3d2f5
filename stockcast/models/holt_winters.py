"""Exponential smoothing with additive trend and additive yearly seasonality (Winters, 1960).

A *state* is a struct of ``level``, ``trend`` and ``season1`` to ``season12``, the seasonal components
of the next twelve months. With ``e`` as the one-step forecast error, the monthly update is::

    level  <- level + trend + alpha * e
    trend  <- trend + alpha * beta * e
    season <- season + gamma * e            (current month's component only)

With fixed weights this is a Spark expression. Only weight optimisation runs in NumPy.
"""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockcast.functions import vectors
from stockcast.functions.evaluation import evaluate_once
from stockcast.functions.matrices import matrix_udf
from stockcast.models.weight_search import search_weights, smooth
from stockcast.settings import MONTHS_PER_YEAR, SmoothingWeights

PERIOD = MONTHS_PER_YEAR
# The initial state requires two full years; shorter series get a null fit and null forecasts.
MIN_MONTHS = 2 * PERIOD
# SQL expression over the output columns of holt_winters_fit.
SQUARED_ERRORS = (
    "zip_with(pieces, fitted, (y, predicted) -> (y - predicted) * (y - predicted))"
)

# Seasonality is stored as twelve fields instead of an array because Spark folds a flat struct much faster.
_STATE_FIELDS = ("level", "trend", *(f"season{step}" for step in range(1, PERIOD + 1)))
STATE_TYPE = f"struct<{', '.join(f'{field} double' for field in _STATE_FIELDS)}>"
_LEARNED_TYPE = pa.struct(
    dict.fromkeys(("alpha", "beta", "gamma"), pa.float64())
    | dict.fromkeys(("start", "fitted", "state"), pa.list_(pa.float64()))
)


def holt_winters_fit(
    series: DataFrame, weights: SmoothingWeights | None = None
) -> DataFrame:
    """Add ``weights``, the initial state (``start``), the final state (``state``) and ``fitted``.

    ``fitted`` holds the one-step-ahead prediction for each month. Columns that are unused
    downstream are not computed.

    With fixed ``weights``, the initial level and trend come from the means of the first two years,
    and the seasonal components from the detrended first year. Otherwise, both the weights and the
    initial state are optimised per item to minimise the squared one-step error.
    """
    return (
        _fit_with_learned_weights(series)
        if weights is None
        else _fit_with_fixed_weights(series, weights)
    )


def holt_winters_forecast(
    series: DataFrame,
    steps: int = MONTHS_PER_YEAR,
    weights: SmoothingWeights | None = None,
) -> DataFrame:
    """Fit each series with fixed or learned weights, then add its ``forecast``."""
    fit = holt_winters_fit(series, weights)
    return fit.selectExpr(*series.columns, f"{forecast('state', steps)} AS forecast")


def holt_winters_fitted(fit: DataFrame) -> DataFrame:
    """Explode a fit into one row per item and historical month, with ``actual``, ``fitted`` and ``residual``."""
    exploded = fit.selectExpr(
        "item", "first_month", "fitted", "posexplode_outer(pieces) AS (t, actual)"
    )
    return exploded.selectExpr(
        "item",
        "add_months(first_month, t) AS year_month",
        "actual",
        "get(fitted, t) AS fitted",
        "actual - get(fitted, t) AS residual",
    )


def fit_summary(fit: DataFrame) -> DataFrame:
    """Return one row per item with its weights, initial state and sum of squared errors."""
    season_fields = ", ".join(f"start.{field}" for field in _STATE_FIELDS[2:])
    return fit.selectExpr(
        "item",
        "weights.*",
        "start.level AS level0",
        "start.trend AS trend0",
        f"array({season_fields}) AS season0",
        f"{vectors.total(SQUARED_ERRORS)} AS sse",
    )


def recent_states(
    series: DataFrame, weights: SmoothingWeights, months: int
) -> DataFrame:
    """Add ``states``: the final state followed by the previous ``months`` states, newest first."""
    weights_expr = _weights_literal(weights)
    oldest_state = _state_after(vectors.drop_last("pieces", months), weights_expr)
    next_state = vectors.let(advance("past", "y", weights_expr), past="states[0]")
    recent_values = vectors.take_last("pieces", months)
    return evaluate_once(series, start=_default_initial_state()).selectExpr(
        *series.columns,
        f"aggregate({recent_values}, array({oldest_state}), (states, y) -> array({next_state}) || states) AS states",
    )


def forecast_from_state(state: str, step: int = 1) -> str:
    """Return SQL for the forecast ``step`` months ahead of ``state``."""
    trend = f"{state}.trend" if step == 1 else f"{step} * {state}.trend"
    return f"({state}.level + {trend} + {state}.season{(step - 1) % PERIOD + 1})"


def forecast(state: str, steps: int = MONTHS_PER_YEAR) -> str:
    """Return SQL for an array of the next ``steps`` forecasts from ``state``."""
    return f"array({', '.join(forecast_from_state(state, step) for step in range(1, steps + 1))})"


def advance(state: str, actual: str, weights: str, **extra_fields: str) -> str:
    """Return SQL for a one-month state update. ``weights`` is a struct of ``alpha``, ``beta``, ``gamma``."""
    level, trend, season, *remaining_seasons = (
        f"{state}.{field}" for field in _STATE_FIELDS
    )
    error = f"({actual} - {forecast_from_state(state)})"
    updated_values = [
        f"{level} + {trend} + {weights}.alpha * {error}",
        f"{trend} + {weights}.alpha * {weights}.beta * {error}",
        *remaining_seasons,
        f"{season} + {weights}.gamma * {error}",
    ]
    return _state_struct(updated_values, **extra_fields)


def _fit_with_fixed_weights(series: DataFrame, weights: SmoothingWeights) -> DataFrame:
    weights_expr = _weights_literal(weights)
    initial_acc = _state_struct(
        [f"start.{field}" for field in _STATE_FIELDS], fitted="array_repeat(0D, 0)"
    )
    next_acc = advance(
        "past",
        "y",
        weights_expr,
        fitted=f"array_append(past.fitted, {forecast_from_state('past')})",
    )
    return evaluate_once(series, start=_default_initial_state()).selectExpr(
        *series.columns,
        f"{weights_expr} AS weights",
        "start",
        f"{_state_after('pieces', weights_expr)} AS state",
        f"aggregate(pieces, {initial_acc}, (past, y) -> {next_acc}).fitted AS fitted",
    )


def _fit_with_learned_weights(series: DataFrame) -> DataFrame:
    fit_udf = matrix_udf(_fit_batch, _LEARNED_TYPE, MIN_MONTHS)
    return evaluate_once(series, learned=fit_udf("pieces")).selectExpr(
        *series.columns,
        "struct(learned.alpha, learned.beta, learned.gamma) AS weights",
        f"{_state_from_array('learned.start')} AS start",
        f"{_state_from_array('learned.state')} AS state",
        "learned.fitted",
    )


def _state_struct(values: list[str], **extra_fields: str) -> str:
    fields = dict(zip(_STATE_FIELDS, values, strict=True)) | extra_fields
    return (
        f"struct({', '.join(f'{value} AS {field}' for field, value in fields.items())})"
    )


def _state_from_array(values: str) -> str:
    return _state_struct(
        [f"get({values}, {position})" for position in range(len(_STATE_FIELDS))]
    )


def _weights_literal(weights: SmoothingWeights) -> str:
    return f"struct({', '.join(f'{value}D AS {name}' for name, value in asdict(weights).items())})"


def _state_after(values: str, weights: str) -> str:
    return f"aggregate({values}, start, (past, y) -> {advance('past', 'y', weights)})"


def _default_initial_state() -> str:
    first_year, second_year = (
        f"slice(pieces, {position}, {PERIOD})" for position in (1, PERIOD + 1)
    )
    season = [f"get(pieces, {t}) - level - {t + 1} * trend" for t in range(PERIOD)]
    initial_state = vectors.let(
        _state_struct(["level", "trend", *season]),
        first_mean=vectors.mean(first_year),
        trend=f"({vectors.mean(second_year)} - first_mean) / {PERIOD}",
        level=f"first_mean - {(PERIOD + 1) / 2}D * trend",
    )
    return f"if(size(pieces) >= {MIN_MONTHS}, {initial_state}, NULL)"


def _fit_batch(series: np.ndarray) -> dict[str, np.ndarray]:
    weights, initial_state = search_weights(series, PERIOD)
    errors, final_state = smooth(series, initial_state, weights)
    return dict(
        zip(
            _LEARNED_TYPE.names,
            [*weights.T, initial_state, series - errors, final_state],
            strict=True,
        )
    )
