"""Naive reference implementations of the library's formulas, one series or pair at a time."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from functools import cache

import numpy as np

from stockcast.queries.forecasts_sql import PLANNED_SERIES
from tests.support.compare import fetch_sql_rows


@cache
def planned_history(tables: str) -> dict[str, list[float]]:
    return {row["item"]: row["y"] for row in fetch_sql_rows(PLANNED_SERIES, tables)}


def group_monthly_values(rows: list[dict], column: str, *key_cols: str) -> dict:
    """Group a column's monthly values in time order by ``key_cols``, or by item if omitted."""
    values = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.get("year_month") or row["month"]):
        values[
            tuple(row[name] for name in key_cols) if key_cols else row["item"]
        ].append(row[column])
    return dict(values)


def holt_winters_initial_state(y) -> tuple[float, float, list[float]]:
    first_year_mean = sum(y[:12]) / 12
    second_year_mean = sum(y[12:24]) / 12
    trend = (second_year_mean - first_year_mean) / 12
    level = first_year_mean - 6.5 * trend
    return level, trend, [y[i] - level - (i + 1) * trend for i in range(12)]


def run_holt_winters(y, alpha, beta, gamma, level, trend, season) -> tuple[list, list]:
    """Return one-step fitted values and 12 forecasts. Weights may be arrays for a grid search."""
    season, fitted = list(season), []
    for t, value in enumerate(y):
        fitted.append(level + trend + season[t % 12])
        error = value - fitted[-1]
        level, trend = level + trend + alpha * error, trend + alpha * beta * error
        season[t % 12] = season[t % 12] + gamma * error
    return fitted, [
        level + h * trend + season[(len(y) + h - 1) % 12] for h in range(1, 13)
    ]


def run_holt_winters_from_fit(y, fit: dict) -> tuple[list, list]:
    param_names = ("alpha", "beta", "gamma", "level0", "trend0", "season0")
    return run_holt_winters(y, *(fit[name] for name in param_names))


def squared_error(y, fitted):
    return sum((actual - predicted) ** 2 for actual, predicted in zip(y, fitted))


def min_squared_error(y, weights) -> float:
    """Return the minimum SSE over all initial states. Fitted values are linear in that state."""
    errors = np.array(y) - run_holt_winters(y, *weights, 0, 0, [0] * 12)[0]
    level, trend, *season = np.eye(14)
    design_matrix = np.array(
        run_holt_winters(np.zeros(len(y)), *weights, level, trend, season)[0]
    )
    return squared_error(
        errors, design_matrix @ np.linalg.lstsq(design_matrix, errors)[0]
    )


def arma_prediction(x: list, residuals: list, ar, ma) -> float:
    return sum(c * v for c, v in zip(ar, x[::-1])) + sum(
        c * e for c, e in zip(ma, residuals[::-1])
    )


def arma_residuals(x: list, ar, ma) -> list[float]:
    residuals = []
    for t, value in enumerate(x):
        residuals.append(value - arma_prediction(x[:t], residuals, ar, ma))
    return residuals


def aic(x: list, ar=(), ma=()) -> float:
    return len(x) * np.log(np.mean(np.square(arma_residuals(x, ar, ma)))) + 2 * (
        len(ar) + len(ma)
    )


def arima_forecast(y, fit: dict) -> np.ndarray:
    x = list(np.diff(np.array(y), fit["d"]) - fit["mean"])
    residuals = arma_residuals(x, fit["ar"], fit["ma"])
    for _ in range(12):
        x.append(arma_prediction(x, residuals, fit["ar"], fit["ma"]))
        residuals.append(0)
    forecast = np.array(x[-12:]) + fit["mean"]
    for diff_order in reversed(range(fit["d"])):
        forecast = np.diff(y, diff_order)[-1] + forecast.cumsum()
    return forecast


def linear_trend_forecast(y) -> np.ndarray:
    return np.polyval(np.polyfit(range(len(y)), y, 1), range(len(y), len(y) + 12))


def compute_error_metrics(actuals: list, forecasts: list) -> dict:
    """Compute MAD, MSE and MAPE as exact fractions, then round half to even to 2 decimals."""
    pairs = [
        (_to_fraction(a), abs(_to_fraction(a) - _to_fraction(f)))
        for a, f in zip(actuals, forecasts)
    ]
    sums = {
        "mad": sum(abs_error for _, abs_error in pairs),
        "mse": sum(abs_error * abs_error for _, abs_error in pairs),
        "mape": sum(
            100 * abs_error / abs(actual) for actual, abs_error in pairs if actual
        ),
    }
    return {
        name: float(round(Fraction(total) / len(pairs), 2))
        for name, total in sums.items()
    }


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def _to_fraction(value: float) -> Fraction:
    return Fraction(Decimal(repr(value)))
