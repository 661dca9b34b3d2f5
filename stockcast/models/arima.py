"""Non-seasonal ARIMA(p, d, q) with per-item order selection.

The stationarity test, differencing and forecast are Spark expressions. Only the search for
``p``, ``q`` and the coefficients runs in NumPy. With ``x`` as the mean-centered differenced series::

    x[t] = sum(ar[i] * x[t - i]) + sum(ma[j] * e[t - j]) + e[t]

Lags are 1-based, and pre-sample terms are 0.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions import vectors
from stockcast.functions.evaluation import evaluate_once
from stockcast.functions.matrices import matrix_udf
from stockcast.models.arma_search import MAX_ORDER, search_arma
from stockcast.settings import MONTHS_PER_YEAR

# The 5% critical value of the KPSS level-stationarity test (Kwiatkowski et al., 1992), and the number
# of autocovariance lags in its long-run variance, chosen for three to eight years of monthly data.
KPSS_CRITICAL = 0.463
KPSS_LAGS = 3
MAX_DIFFERENCES = 2

Order = tuple[int, int, int]

_ARMA_TYPE = pa.struct(
    {"p": pa.int32(), "q": pa.int32(), "mean": pa.float64(), "aic": pa.float64()}
    | dict.fromkeys(("ar", "ma", "last_values", "last_errors"), pa.list_(pa.float64()))
)


def arima_differencing(series: DataFrame) -> DataFrame:
    """Add the KPSS statistics of the series and its first differences, and the differencing order ``d``.

    ``d`` is the number of differences needed to pass the test, capped at 2. A constant series has
    a null statistic and is treated as stationary.
    """
    with_kpss = evaluate_once(
        series, kpss0=_kpss("pieces"), kpss1=_kpss(vectors.differences("pieces"))
    )
    d = f"if(kpss0 > {KPSS_CRITICAL}D, if(kpss1 > {KPSS_CRITICAL}D, 2, 1), 0)"
    return with_kpss.selectExpr("*", f"{d} AS d")


def auto_arima_fit(series: DataFrame, order: Order | None = None) -> DataFrame:
    """Add a ``fit`` struct with ``p``, ``d``, ``q``, ``mean``, ``ar``, ``ma`` and ``aic``.

    The struct also holds ``last_values`` and ``last_errors`` (newest first), which seed the forecast.
    ``order`` fixes ``(p, d, q)`` for all items. ``aic`` is null if the differenced series is constant.
    """
    if order is None:
        with_diff_order = arima_differencing(series)
        fit_batch = _fit_arma_batch
    else:
        p, d, q = order
        if not (
            0 <= p <= MAX_ORDER and 0 <= q <= MAX_ORDER and 0 <= d <= MAX_DIFFERENCES
        ):
            raise ValueError(f"Unsupported ARIMA order {order}")
        with_diff_order = series.withColumn("d", F.lit(d))
        fit_batch = partial(_fit_arma_batch, order=(p, q))

    first_diff = vectors.differences("pieces")
    second_diff = vectors.let(vectors.differences("changes"), changes=first_diff)
    differenced = (
        f"CASE d WHEN 0 THEN pieces WHEN 1 THEN {first_diff} ELSE {second_diff} END"
    )
    fit_expr = """struct(
        arma.p, d, arma.q, arma.mean,
        slice(arma.ar, 1, arma.p) AS ar, slice(arma.ma, 1, arma.q) AS ma,
        nanvl(arma.aic, NULL) AS aic, arma.last_values, arma.last_errors) AS fit"""
    stationary = evaluate_once(with_diff_order, differenced=differenced)
    with_arma = evaluate_once(
        stationary, arma=matrix_udf(fit_batch, _ARMA_TYPE)("differenced")
    )
    return with_arma.select(*series.columns, F.expr(fit_expr))


def forecast_from_arima_fit(fit: DataFrame, steps: int = MONTHS_PER_YEAR) -> DataFrame:
    """Add ``forecast`` by running the ARMA recursion with zero future errors and inverting the differencing."""
    remaining_ma = vectors.drop_first("fit.ma", "step - 1")
    next_value = (
        f"{vectors.dot('fit.ar', 'x')} + {vectors.dot(remaining_ma, 'fit.last_errors')}"
    )
    arma_forecast = f"""aggregate(sequence(1, {steps}), fit.last_values,
        (x, step) -> array({next_value}) || x,
        x -> transform(reverse(slice(x, 1, {steps})), value -> value + fit.mean))"""

    last = "try_element_at(pieces, -1)"
    second_last = "try_element_at(pieces, -2)"
    first_diff = vectors.running_total("w", f"{last} - {second_last}")
    integrated = f"""CASE fit.d
        WHEN 0 THEN w
        WHEN 1 THEN {vectors.running_total("w", last)}
        ELSE {vectors.running_total(first_diff, last)} END"""
    null_forecast = vectors.transform_steps(steps, "double(NULL)")
    return fit.selectExpr(
        "*",
        f"coalesce({vectors.let(integrated, w=arma_forecast)}, {null_forecast}) AS forecast",
    )


def auto_arima_forecast(
    series: DataFrame, steps: int = MONTHS_PER_YEAR, order: Order | None = None
) -> DataFrame:
    """Select and fit an ARIMA model for each series, then add its ``forecast``."""
    return forecast_from_arima_fit(auto_arima_fit(series, order), steps).drop("fit")


def _kpss(values: str) -> str:
    """Return SQL for the KPSS statistic, using Bartlett weights in the long-run variance."""
    weighted_lags = " + ".join(
        f"{2 * (1 - lag / (KPSS_LAGS + 1))}D * coalesce(get(e, t - {lag}), 0D)"
        for lag in range(1, KPSS_LAGS + 1)
    )
    statistic = vectors.let(
        "try_divide(walk.squares, size(e) * variance)",
        average=vectors.mean("v"),
        e="transform(v, value -> value - average)",
        walk="""aggregate(e, struct(0D AS at, 0D AS squares),
            (w, x) -> struct(w.at + x AS at, w.squares + (w.at + x) * (w.at + x) AS squares))""",
        variance=vectors.total(f"transform(e, (x, t) -> x * (x + {weighted_lags}))"),
    )
    return vectors.let(
        f"if(array_min(v) < array_max(v), nanvl({statistic}, NULL), NULL)", v=values
    )


def _fit_arma_batch(
    values: np.ndarray, order: tuple[int, int] | None = None
) -> dict[str, np.ndarray]:
    is_constant = (values == values[:, :1]).all(axis=1)
    mean = np.where(is_constant, values[:, 0], values.mean(axis=1))
    centered = values - mean[:, None]
    orders, coefficients, residuals, aic = search_arma(centered, order)

    def get_latest_lags(rows: np.ndarray) -> np.ndarray:
        return np.pad(rows[:, ::-1], [(0, 0), (0, MAX_ORDER)])[:, :MAX_ORDER]

    return {
        "p": orders[:, 0],
        "q": orders[:, 1],
        "mean": mean,
        "aic": np.where(np.isfinite(aic), aic, np.nan),
        "ar": coefficients[:, 0],
        "ma": coefficients[:, 1],
        "last_values": get_latest_lags(centered),
        "last_errors": get_latest_lags(residuals),
    }
