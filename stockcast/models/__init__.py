"""Forecasting models that run on all items at once.

A model is a function ``(series, steps) -> DataFrame``. It reads the ``pieces`` array of each row
and adds ``forecast``, an array of ``steps`` values, preserving all other columns. Models never shuffle,
so several can run on the same rows in one stage. Each series is forecast independently, and a series
that a model cannot handle gets null values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from stockcast.models.arima import auto_arima_forecast
from stockcast.models.holt_winters import holt_winters_forecast
from stockcast.models.linear import linear_trend_forecast

Model = Callable[[DataFrame, int], DataFrame]

MODELS: Mapping[str, Model] = {
    "arima": auto_arima_forecast,
    "holt_winters": holt_winters_forecast,
    "linear_trend": linear_trend_forecast,
}
