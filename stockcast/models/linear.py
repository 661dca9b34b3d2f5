"""Linear trend model: least-squares regression of demand on the zero-based month index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockcast.functions import vectors
from stockcast.functions.evaluation import evaluate_once
from stockcast.settings import MONTHS_PER_YEAR


def linear_trend_fit(series: DataFrame) -> DataFrame:
    """Add ``line``, a struct of ``slope`` and ``intercept``. A single-month series has zero slope."""
    cross_product_sum = vectors.total("transform(pieces, (y, t) -> (t - middle) * y)")
    line = vectors.let(
        f"named_struct('slope', slope, 'intercept', {vectors.mean('pieces')} - slope * middle)",
        n="double(size(pieces))",
        middle="(n - 1) / 2",
        slope=f"if(n > 1, {cross_product_sum} / (n * (n * n - 1) / 12), 0D)",
    )
    return evaluate_once(series, line=line)


def forecast_from_linear_fit(fit: DataFrame, steps: int = MONTHS_PER_YEAR) -> DataFrame:
    """Add ``forecast`` by extrapolating the fitted line."""
    prediction = "line.intercept + line.slope * (size(pieces) - 1 + step)"
    return fit.selectExpr(
        "*", f"{vectors.transform_steps(steps, prediction)} AS forecast"
    )


def linear_trend_forecast(series: DataFrame, steps: int = MONTHS_PER_YEAR) -> DataFrame:
    """Fit a linear trend to each series, then add its ``forecast``."""
    return forecast_from_linear_fit(linear_trend_fit(series), steps).drop("line")
