"""Error metrics and accuracy reports for the predictions of ``stockcast.operators.backtest``.

``mad`` is the mean absolute error, ``mse`` the mean squared error and ``mape`` the mean absolute
percentage error. Zero-demand months have a percentage error of 0 and are included in every mean.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions import vectors
from stockcast.functions.evaluation import evaluate_once
from stockcast.functions.months import calendar_parts
from stockcast.functions.numbers import round_half_even
from stockcast.models import MODELS
from stockcast.operators import backtest
from stockcast.settings import SmoothingWeights

METRICS = ("mad", "mse", "mape")

_PCT_ERROR = "if(actual = 0, 0D, try_divide(100 * abs(actual - forecast), abs(actual)))"


def forecast_errors(aligned: DataFrame, places: int | None = 2) -> DataFrame:
    """Round the forecasts from ``align_actuals``, unless ``places`` is None, and add error columns."""
    if places is not None:
        aligned = aligned.withColumn(
            "forecast", round_half_even(F.col("forecast"), places)
        )
    return aligned.selectExpr(
        "*",
        "abs(actual - forecast) AS abs_error",
        "(actual - forecast) * (actual - forecast) AS squared_error",
        f"{_PCT_ERROR} AS pct_error",
    )


def with_scores(predictions: DataFrame, models: Iterable[str] = MODELS) -> DataFrame:
    """Add ``scores``, a map from model to the three error metrics of its rounded forecasts.

    The metrics are also rounded to 2 decimal places, and a ``mape`` that rounds to 0 becomes null.
    """
    entries = ", ".join(f"'{name}', {_metrics_expr(name)}" for name in models)
    return evaluate_once(predictions, scores=f"map({entries})")


def forecast_metrics(
    predictions: DataFrame, models: Iterable[str] = MODELS
) -> DataFrame:
    """Return one row of metrics per item and model, with the count of ``zero_actuals``."""
    scores = with_scores(predictions, models).selectExpr(
        "item",
        "explode(scores) AS (model, score)",
        "size(filter(actuals, actual -> actual = 0)) AS zero_actuals",
    )
    return scores.select("item", "model", "score.*", "zero_actuals")


def pivot_backtest(predictions: DataFrame, models: Iterable[str] = MODELS) -> DataFrame:
    """Return each model's forecast and the ``actual`` per item and test month, to 2 decimal places."""
    rounded_cols = (
        round_half_even(F.col(name), 2).alias(name) for name in [*models, "actual"]
    )
    test_months = backtest.held_out_months(predictions, models)
    return test_months.select("item", *calendar_parts("year_month"), *rounded_cols)


def pivot_metrics(predictions: DataFrame, models: Iterable[str] = MODELS) -> DataFrame:
    """Return ``<model>_<metric>`` columns per item, computed from values rounded as in ``pivot_backtest``."""
    with_rounded_actuals = predictions.withColumn(
        "actuals", F.expr(_round_array_expr("actuals"))
    )
    metric_cols = (
        f"scores['{name}'].{metric} AS {name}_{metric}"
        for name in models
        for metric in METRICS
    )
    return with_scores(with_rounded_actuals, models).selectExpr("item", *metric_cols)


def in_sample_gap(series: DataFrame) -> DataFrame:
    """Compute the gap between the seasonal model's holdout and in-sample ``mad`` on the last year."""
    holdout_models = {"holdout": MODELS["holt_winters"]}
    predictions = backtest.holdout_predictions(
        backtest.with_seasonal_fit(series), holdout_models
    )
    in_sample_metrics = vectors.let(
        _metrics_expr("in_sample"), actuals=_round_array_expr("actuals")
    )
    scored = evaluate_once(
        predictions,
        mad_in_sample=f"{in_sample_metrics}.mad",
        mad_holdout=f"{_metrics_expr('holdout')}.mad",
    )
    errors = scored.selectExpr(
        "item",
        f"{vectors.total('actuals')} AS test_pieces",
        "mad_in_sample",
        "mad_holdout",
    )
    return errors.withColumn(
        "gap", round_half_even(F.expr("mad_holdout - mad_in_sample"), 2)
    )


def errors_by_horizon(
    series: DataFrame, weights: SmoothingWeights = SmoothingWeights()
) -> DataFrame:
    """Compute unrounded metrics per item, model and horizon ``step``, over two years of rolling ``origins``."""
    return (
        forecast_errors(backtest.rolling_origin_forecasts(series, weights), places=None)
        .groupBy("item", "model", "step")
        .agg(
            F.expr("int(count(*)) AS origins"),
            F.expr("avg(abs_error) AS mad"),
            F.expr("avg(squared_error) AS mse"),
            F.expr("avg(pct_error) AS mape"),
        )
    )


def _round_array_expr(array_col: str) -> str:
    return f"transform({array_col}, value -> rint(value * 100) / 100)"


def _metrics_expr(forecasts_col: str) -> str:
    def monthly_errors_expr(error_sql: str) -> str:
        return f"zip_with(actuals, rounded, (actual, forecast) -> {error_sql})"

    # Means of two-decimal errors often land on a rounding tie. Summing whole hundredths is exact,
    # so ties round half to even instead of depending on floating-point error.
    return vectors.let(
        f"""named_struct(
            'mad', rint({vectors.mean("hundredths")}) / 100,
            'mse', rint(try_divide(squares, size(actuals) * 100)) / 100,
            'mape', nullifzero(rint({vectors.mean("percents")} * 100)) / 100)""",
        rounded=_round_array_expr(forecasts_col),
        hundredths=monthly_errors_expr("rint(abs(actual - forecast) * 1e6) / 1e4"),
        squares=vectors.total("transform(hundredths, error -> error * error)"),
        percents=monthly_errors_expr(_PCT_ERROR),
    )
