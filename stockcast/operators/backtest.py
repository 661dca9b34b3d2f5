"""Backtest forecast models against historical demand.

``hold_out`` splits a series into training ``pieces`` and ``actuals``. Adding a forecast column per
model produces a *predictions* table, which still has one row per item and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from stockcast.functions import vectors
from stockcast.models import MODELS, Model, holt_winters
from stockcast.settings import MONTHS_PER_YEAR, SmoothingWeights


def temporal_split(
    monthly: DataFrame, test_size: float = 0.2, future_months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Label each month with its split (``role``) and its position within that split (``step``).

    Series may have any length but must have no gaps. The last ``test_size`` fraction, rounded up, is
    ``test`` and the rest is ``train``. Another ``future_months`` rows are appended with null pieces.
    """
    indexed = monthly.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY item ORDER BY year_month) AS position",
        "int(count(*) OVER (PARTITION BY item)) AS length",
    )
    # Use a decimal literal: floating-point error can push the product just above an integer.
    extended = indexed.selectExpr(
        "*",
        f"length - int(ceil(length * {test_size}BD)) AS train",
        f"explode(sequence(0, if(position = length, {future_months}, 0))) AS ahead",
    )
    return extended.selectExpr(
        "item",
        "add_months(year_month, ahead) AS year_month",
        "if(ahead > 0, 'future', if(position > train, 'test', 'train')) AS role",
        "if(ahead > 0, ahead, if(position > train, position - train, position)) AS step",
        "if(ahead > 0, NULL, pieces) AS pieces",
    )


def hold_out(series: DataFrame, months: int | str = MONTHS_PER_YEAR) -> DataFrame:
    """Move the last ``months`` of ``pieces`` into ``actuals`` to exclude them from training."""
    return series.selectExpr(
        "* EXCEPT (pieces)",
        f"{vectors.drop_last('pieces', months)} AS pieces",
        f"{vectors.take_last('pieces', months)} AS actuals",
    )


def run_models(
    series: DataFrame,
    models: Mapping[str, Model] = MODELS,
    steps: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Add each model's forecast as a column named after the model."""
    for name, model in models.items():
        series = model(series, steps).withColumnRenamed("forecast", name)
    return series


def holdout_predictions(
    series: DataFrame,
    models: Mapping[str, Model] = MODELS,
    months: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Hold out the last ``months``, train each model on the rest and forecast the holdout period."""
    return run_models(hold_out(series, months), models, months)


def with_seasonal_fit(series: DataFrame) -> DataFrame:
    """Fit Holt-Winters on the full history and add two twelve-month array columns.

    ``next_year`` is the forecast. ``in_sample`` holds the one-step fitted values for the last year,
    which overstate accuracy because those months are part of the training data.
    """
    return holt_winters.holt_winters_fit(series).selectExpr(
        *series.columns,
        f"{holt_winters.forecast('state')} AS next_year",
        f"{vectors.take_last('fitted', MONTHS_PER_YEAR)} AS in_sample",
    )


def published_predictions(
    series: DataFrame,
    in_sample: bool = True,
    store: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute all model predictions and the ``next_year`` forecast for a monthly run.

    With ``in_sample``, Holt-Winters reuses its fitted values instead of refitting without the test year.

    A task holds one Python worker per parameter search in its stage. ``store`` is called between searches.
    If it materializes the data, as a checkpoint does, the searches run sequentially on a single worker.
    """

    def refit(df: DataFrame, steps: int) -> DataFrame:
        return MODELS["holt_winters"](store(df), steps)

    fitted = store(with_seasonal_fit(series))
    if not in_sample:
        return holdout_predictions(
            fitted.drop("in_sample"), {**MODELS, "holt_winters": refit}
        )
    other_models = {
        name: model for name, model in MODELS.items() if name != "holt_winters"
    }
    return holdout_predictions(
        fitted.withColumnRenamed("in_sample", "holt_winters"), other_models
    )


def rolling_origin_forecasts(
    series: DataFrame,
    weights: SmoothingWeights = SmoothingWeights(),
    origins: int = 24,
    steps: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Forecast from each of the last ``origins`` months, returning ``model``, ``step``, ``forecast``, ``actual``.

    No refit is needed. With fixed weights, the Holt-Winters state after each month equals that of a
    refit, and the linear trend is a regression over an expanding window.
    """
    monthly = holt_winters.recent_states(series, weights, origins).selectExpr(
        "item", "pieces", "states", "posexplode_outer(pieces) AS (t, y)"
    )
    expanding_window = "OVER (PARTITION BY item ORDER BY t ROWS UNBOUNDED PRECEDING)"
    item_origins = monthly.selectExpr(
        "item",
        "t",
        f"slice(pieces, t + 2, {steps}) AS actuals",
        "get(states, size(pieces) - 1 - t) AS state",
        f"regr_slope(y, t) {expanding_window} AS slope",
        f"avg(y) {expanding_window} AS mean",
    )
    # Earlier origins would leak future data through the model's initial state.
    valid_origins = item_origins.filter(
        f"state IS NOT NULL AND t + 1 >= {holt_winters.MIN_MONTHS}"
    )
    horizon = valid_origins.selectExpr(
        "*", f"{holt_winters.forecast('state', steps)} AS seasonal"
    ).selectExpr("*", "posexplode(actuals) AS (offset, actual)")
    model_forecasts = """array(
        struct('holt_winters' AS model, get(seasonal, offset) AS forecast),
        struct('linear_trend' AS model, mean + slope * (t / 2 + offset + 1) AS forecast))"""
    return horizon.selectExpr(
        "item", "offset + 1 AS step", f"inline({model_forecasts})", "actual"
    )


def held_out_months(
    predictions: DataFrame, models: Iterable[str] = MODELS
) -> DataFrame:
    """Return one row per item and holdout month, with ``step``, a column per model and ``actual``."""
    monthly = predictions.selectExpr(
        "item",
        "add_months(first_month, size(pieces)) AS test_start",
        "posexplode_outer(actuals) AS (offset, actual)",
        *models,
    )
    return monthly.selectExpr(
        "item",
        "add_months(test_start, offset) AS year_month",
        "offset + 1 AS step",
        *(f"get({name}, offset) AS {name}" for name in models),
        "actual",
    )


def align_actuals(predictions: DataFrame, models: Iterable[str] = MODELS) -> DataFrame:
    """Unpivot to one row per item, holdout month and ``model``, with ``forecast`` and ``actual``."""
    structs = ", ".join(
        f"struct('{name}' AS model, {name} AS forecast)" for name in models
    )
    monthly = held_out_months(predictions, models)
    return monthly.selectExpr(
        "item", "year_month", "step", f"inline(array({structs}))", "actual"
    )


def stack_backtest(panel: DataFrame, predictions: DataFrame) -> DataFrame:
    """Union the history (as model ``actual``) with the test predictions for the backtest charts."""
    history = panel.selectExpr(
        "item", "'actual' AS model", "year_month", "pieces AS value", "pieces AS actual"
    )
    test_predictions = (
        align_actuals(predictions).withColumnRenamed("forecast", "value").drop("step")
    )
    return history.unionByName(test_predictions)
