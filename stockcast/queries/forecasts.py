"""Forecast queries: linear trend, Holt-Winters and ARIMA models, and next year's forecast reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.functions.months import month_period
from stockcast.functions.numbers import round_half_even
from stockcast.models import arima, holt_winters, linear
from stockcast.operators import backtest, intervals, outlook, panel
from stockcast.queries.inputs import planned_series
from stockcast.settings import Calendar, SmoothingWeights
from stockcast.sources.tables import read_table


def linear_trend_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear trend to each item's training months and forecast the test year."""
    forecasts = linear.forecast_from_linear_fit(
        linear.linear_trend_fit(_training_series(spark, tables))
    )
    monthly = outlook.forecast_horizon(forecasts, "line")
    return monthly.select("item", "year_month", "line.*", "forecast")


def holt_winters_given_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Return each item's fitted values and next year's forecast using the planner's smoothing weights."""
    fit = holt_winters.holt_winters_fit(
        planned_series(spark, tables), SmoothingWeights()
    )
    monthly = fit.selectExpr(
        "*", f"fitted || {holt_winters.forecast('state')} AS smoothed"
    ).selectExpr(
        "item",
        "first_month",
        "size(pieces) AS known",
        "posexplode_outer(smoothed) AS (t, value)",
    )
    return monthly.selectExpr(
        "item",
        "add_months(first_month, t) AS year_month",
        "if(t < known, 'fitted', 'forecast') AS kind",
        "value",
    )


def holt_winters_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Return each item's fitted smoothing weights, initial state and squared error."""
    return holt_winters.fit_summary(_fit_holt_winters(spark, tables))


def holt_winters_fitted(spark: SparkSession, tables: str) -> DataFrame:
    """Return each item's in-sample one-step-ahead Holt-Winters predictions and residuals."""
    return holt_winters.holt_winters_fitted(_fit_holt_winters(spark, tables))


def holt_winters_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast next year's monthly demand with Holt-Winters fitted on each item's full history."""
    series = planned_series(spark, tables)
    return outlook.forecast_horizon(holt_winters.holt_winters_forecast(series))


def forecast_from_first_sale(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast next year from each item's history since its first sale; if too short, return only a status."""
    monthly = outlook.forecast_from_first_sale(
        planned_series(spark, tables), SmoothingWeights()
    )
    return monthly.select("item", "year_month", "months", "status", "forecast")


def arima_differencing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the KPSS stationarity statistics and differencing order for each training series."""
    kpss_results = arima.arima_differencing(_training_series(spark, tables))
    return kpss_results.select("item", "kpss0", "kpss1", "d")


def auto_arima_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ARIMA orders and coefficients selected for each item's training series."""
    fit = arima.auto_arima_fit(_training_series(spark, tables))
    return fit.select("item", "fit.*").drop("last_values", "last_errors")


def auto_arima_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast the test year with a per-item ARIMA model."""
    forecasts = arima.auto_arima_forecast(_training_series(spark, tables))
    return outlook.forecast_horizon(forecasts).drop("pieces")


def best_model_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast next year's demand using the most accurate model on each item's holdout year."""
    monthly = outlook.best_model_forecast(planned_series(spark, tables))
    return monthly.select("item", "year_month", "model", "mad", "pieces")


def next_year_forecast_report(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot next year's forecast into the planners' report: one row per item, one column per month."""
    forecasts = holt_winters.holt_winters_forecast(planned_series(spark, tables))
    return outlook.pivot_forecast(forecasts, Calendar().plan_months)


def demand_outlook(spark: SparkSession, tables: str) -> DataFrame:
    """Union each item's history with next year's forecast for the outlook charts."""
    history = panel.unpack_series(planned_series(spark, tables))
    return outlook.union_history_and_forecast(
        history, holt_winters_forecast(spark, tables)
    )


def forecast_tracking(spark: SparkSession, tables: str) -> DataFrame:
    """Compare next year's forecast with actuals through the latest sales month."""
    series = planned_series(spark, tables, Calendar().through_plan_year())
    return outlook.forecast_tracking(series, until=_latest_sales_month(spark, tables))


def forecast_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Return 95% prediction intervals for the test and plan years, with actuals where available."""
    series = planned_series(spark, tables, Calendar().through_plan_year())
    has_actuals = F.col("year_month") <= _latest_sales_month(spark, tables)
    # Test-year forecasts must match the backtest's, which are published to two decimal places.
    is_test_year = F.year("year_month") == Calendar().last_year
    forecast = F.when(is_test_year, round_half_even(F.col("forecast"), 2)).otherwise(
        F.col("forecast")
    )
    return intervals.forecast_margins(series, years=2).select(
        "item",
        "year_month",
        forecast.alias("forecast"),
        (forecast - F.col("margin")).alias("low"),
        (forecast + F.col("margin")).alias("high"),
        F.when(has_actuals, F.col("actual")).alias("actual"),
    )


def _latest_sales_month(spark: SparkSession, tables: str) -> Column:
    return (
        read_table(spark, tables, "ledger_lines")
        .agg(month_period(F.max("sold_at")))
        .scalar()
    )


def _training_series(spark: SparkSession, tables: str) -> DataFrame:
    return backtest.hold_out(planned_series(spark, tables))


def _fit_holt_winters(spark: SparkSession, tables: str) -> DataFrame:
    return holt_winters.holt_winters_fit(planned_series(spark, tables))
