"""Prediction intervals for Holt-Winters forecasts."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame

from stockcast.functions import vectors
from stockcast.functions.evaluation import evaluate_once
from stockcast.models import holt_winters
from stockcast.operators.backtest import hold_out
from stockcast.operators.outlook import forecast_horizon
from stockcast.settings import MONTHS_PER_YEAR

# Three smoothing weights, level, trend, and seasonal components constrained to sum to 0.
_NUM_FITTED_PARAMS = 3 + 2 + MONTHS_PER_YEAR - 1


def forecast_margins(
    series: DataFrame, years: int = 1, coverage: float = 0.95, scale: float = 1.3
) -> DataFrame:
    """Forecast each of the last ``years`` from prior months, with the interval half-width as ``margin``.

    The one-step variance is the larger of the one-step mean squared errors over the full training history
    and over its last year, corrected for the number of fitted parameters (Akaike's final prediction
    error). Later steps add the error propagated through the level and trend (Hyndman et al., 2008).
    Bulk orders make the errors heavy-tailed, so the normal quantile is multiplied by ``scale``.
    ``actual`` is the observed value for the month.
    """
    origins = series.selectExpr("*", f"explode(sequence(1, {years})) AS years_back")
    fitted = holt_winters.holt_winters_fit(
        hold_out(origins, f"(years_back * {MONTHS_PER_YEAR})")
    )
    mse = vectors.let(
        f"greatest({vectors.mean('squares')}, {vectors.mean('recent')})",
        squares=holt_winters.SQUARED_ERRORS,
        recent=vectors.take_last("squares", MONTHS_PER_YEAR),
    )
    correction = f"try_divide(size(pieces) + {_NUM_FITTED_PARAMS}, size(pieces) - {_NUM_FITTED_PARAMS})"
    propagation_terms = vectors.transform_steps(
        MONTHS_PER_YEAR, "pow(weights.alpha * (1 + step * weights.beta), 2)"
    )
    forecasts = evaluate_once(
        fitted,
        forecast=holt_winters.forecast("state"),
        variance=f"{mse} * {correction}",
        carried=propagation_terms,
    )
    variance_factor = f"1 + {vectors.total('slice(carried, 1, step - 1)')}"
    margin = f"{scale * NormalDist().inv_cdf((1 + coverage) / 2)}D * sqrt(variance * ({variance_factor})) AS margin"
    horizon = forecast_horizon(forecasts, "variance", "carried", "actuals")
    return horizon.selectExpr(
        "item", "year_month", "forecast", margin, "get(actuals, step - 1) AS actual"
    )
