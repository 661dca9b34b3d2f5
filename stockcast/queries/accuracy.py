"""Backtesting and forecast accuracy queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import backtest, panel, scoring
from stockcast.queries.inputs import planned_series
from stockcast.settings import Calendar
from stockcast.sources.tables import read_table


def temporal_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split each item's sales history into training and test months, and add the months to forecast."""
    monthly = panel.monthly_rollup(read_table(spark, tables, "ledger_lines"))
    return backtest.temporal_split(panel.resample_monthly(monthly))


def holdout_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's out-of-sample forecast for the test year, with actuals and errors."""
    errors = scoring.forecast_errors(
        backtest.align_actuals(_holdout_predictions(spark, tables))
    )
    return errors.select(
        "item",
        "model",
        "year_month",
        "forecast",
        "actual",
        "abs_error",
        "squared_error",
        "pct_error",
    )


def forecast_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mean absolute, squared and percentage error per item and model on the holdout year."""
    return scoring.forecast_metrics(_holdout_predictions(spark, tables))


def backtest_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the published test-year table. The seasonal model's predictions are in-sample."""
    return scoring.pivot_backtest(_published(spark, tables))


def model_metrics_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the published accuracy table: error metrics for ``backtest_report`` in wide format."""
    return scoring.pivot_metrics(_published(spark, tables))


def backtest_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the backtest chart data: the full history and each model's test-year predictions."""
    history = panel.unpack_series(planned_series(spark, tables))
    return backtest.stack_backtest(history, _published(spark, tables))


def in_sample_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much training on the test year inflates the seasonal model's published accuracy."""
    gaps = scoring.in_sample_gap(planned_series(spark, tables))
    return gaps.withColumnRenamed("test_pieces", f"actual_{Calendar().last_year}")


def rolling_origin_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Compute forecast error by horizon over two years of monthly refits."""
    return scoring.errors_by_horizon(planned_series(spark, tables))


def _holdout_predictions(spark: SparkSession, tables: str) -> DataFrame:
    return backtest.holdout_predictions(planned_series(spark, tables))


def _published(spark: SparkSession, tables: str) -> DataFrame:
    return backtest.published_predictions(planned_series(spark, tables))
