"""Next year's demand outlook: monthly forecasts, the planner sheet and forecast-vs-actual tracking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions import vectors
from stockcast.functions.evaluation import evaluate_once
from stockcast.functions.months import month_label
from stockcast.functions.numbers import sum_amount, sum_quantity, round_to_long
from stockcast.models import MODELS, Model
from stockcast.models.holt_winters import MIN_MONTHS, holt_winters_forecast
from stockcast.operators.backtest import hold_out, holdout_predictions, run_models
from stockcast.operators.panel import calendar_spine, unpack_series
from stockcast.operators.pricing import attach_prices
from stockcast.operators.scoring import with_scores
from stockcast.settings import Calendar, SmoothingWeights


def forecast_horizon(forecasts: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode forecasts to one row per month, with ``year_month``, ``step``, ``forecast`` and rounded ``pieces``."""
    monthly = forecasts.selectExpr(
        "item",
        "add_months(first_month, size(pieces)) AS next_month",
        "posexplode_outer(forecast) AS (offset, forecast)",
        *extra_cols,
    )
    return monthly.selectExpr(
        "item",
        "add_months(next_month, offset) AS year_month",
        "offset + 1 AS step",
        "forecast",
        *extra_cols,
    ).withColumn("pieces", round_to_long("forecast"))


def forecast_column(month: date) -> str:
    """Return the planner sheet's column name for a month, such as ``m2021_01``."""
    return f"m{month:%Y_%m}"


def pivot_forecast(forecasts: DataFrame, months: Sequence[date]) -> DataFrame:
    """Build the planner sheet: one row per item, with a rounded forecast column for each of ``months``."""
    rounded = evaluate_once(
        forecasts, whole="transform(forecast, value -> try_cast(rint(value) AS bigint))"
    )
    month_cols = (
        f"get(whole, {idx}) AS {forecast_column(month)}"
        for idx, month in enumerate(months)
    )
    return rounded.selectExpr("item", *month_cols)


def format_outlook_rows(monthly: DataFrame, kind: str) -> DataFrame:
    """Format monthly rows for the outlook charts, with month labels and rounded pieces."""
    return monthly.select(
        "item",
        month_label("year_month").alias("month_label"),
        F.lit(kind).alias("kind"),
        round_to_long("pieces").alias("pieces"),
    )


def union_history_and_forecast(panel: DataFrame, horizon: DataFrame) -> DataFrame:
    """Union each item's history with its forecast for the outlook charts."""
    return format_outlook_rows(panel, "actual").unionByName(
        format_outlook_rows(horizon, "forecast")
    )


def trim_to_first_sale(series: DataFrame) -> DataFrame:
    """Drop the leading zeros before each item's first sale, which would otherwise inflate the trend.

    Adds the remaining length as ``months``, and a ``status`` indicating whether it suffices for a seasonal model.
    """
    first_sale_pos = "array_position(transform(pieces, y -> y != 0), true)"
    trimmed = series.selectExpr(
        "*", f"int(coalesce(nullif({first_sale_pos}, 0) - 1, size(pieces))) AS idle"
    ).selectExpr(
        "item",
        "add_months(first_month, idle) AS first_month",
        f"{vectors.drop_first('pieces', 'idle')} AS pieces",
        "size(pieces) - idle AS months",
    )
    status = f"""CASE
        WHEN months = 0 THEN 'no_demand' WHEN months < {MIN_MONTHS} THEN 'too_short' ELSE 'ok' END"""
    return trimmed.selectExpr("*", f"{status} AS status")


def forecast_from_first_sale(
    series: DataFrame, weights: SmoothingWeights | None = None
) -> DataFrame:
    """Forecast each item using history since its first sale. Insufficient history yields null forecasts."""
    forecasts = holt_winters_forecast(trim_to_first_sale(series), weights=weights)
    return forecast_horizon(forecasts, "months", "status")


def best_model_forecast(
    series: DataFrame, models: Mapping[str, Model] = MODELS
) -> DataFrame:
    """Forecast each item with the ``model`` that had the lowest ``mad`` on its holdout year."""
    candidates = """transform(map_entries(map_filter(scores, (name, score) -> score.mad IS NOT NULL)),
        entry -> struct(entry.value.mad, entry.key AS model))"""
    best_models = with_scores(holdout_predictions(series, models), models).selectExpr(
        "item",
        "first_month",
        "pieces || actuals AS history",
        f"inline(array(array_min({candidates})))",
    )
    for name, model in models.items():
        # Null out the series this model was not selected for, so each item is refitted only once.
        masked = best_models.withColumn(
            "pieces", F.expr(f"if(model = '{name}', history, NULL)")
        )
        best_models = run_models(masked, {name: model})
    cases = " ".join(f"WHEN '{name}' THEN {name}" for name in models)
    forecasts = best_models.selectExpr(
        "* EXCEPT (pieces)", "history AS pieces", f"CASE model {cases} END AS forecast"
    )
    return forecast_horizon(forecasts, "model", "mad")


def forecast_tracking(series: DataFrame, until: Column) -> DataFrame:
    """Forecast the last year of each series from prior years and compare with actuals through ``until``."""
    horizon = forecast_horizon(
        holt_winters_forecast(hold_out(series)).selectExpr(
            "*",
            "zip_with(actuals, forecast, (actual, value) -> actual - rint(value)) AS errors",
        ),
        "actuals",
        "errors",
    )
    return horizon.filter(F.col("year_month") <= until).selectExpr(
        "item",
        "year_month",
        "pieces AS forecast",
        "get(actuals, step - 1) AS actual",
        "get(errors, step - 1) AS error",
        f"{vectors.total('slice(actuals, 1, step)')} AS actual_to_date",
        f"{vectors.total('slice(errors, 1, step)')} AS error_to_date",
    )


def revenue_outlook(
    series: DataFrame, price_exceptions: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Aggregate company-wide pieces and revenue by month: actuals, plus forecasts for the plan year.

    ``series`` must extend through the plan year. Sales in that year affect neither forecasts nor prices.
    """
    priced = attach_prices(hold_out(series), price_exceptions, calendar)
    full_series = holt_winters_forecast(priced).withColumn(
        "pieces", F.concat("pieces", "actuals")
    )
    is_plan_year = f"year(year_month) = {calendar.plan_year}"
    item_months = unpack_series(full_series, "forecast", "unit_price").withColumn(
        "forecast",
        round_to_long(
            F.expr(f"if({is_plan_year}, get(forecast, month(year_month) - 1), NULL)")
        ),
    )
    # A calendar spine with no item keeps every month in the result, even if there are no sales.
    single_row = series.sparkSession.range(1, numPartitions=1).select()
    spine = calendar_spine(single_row, calendar.through_plan_year())
    forecast_aggs = {
        "forecast_pieces": "coalesce(sum(forecast), 0)",
        "forecast_amount": "coalesce(sum(forecast * unit_price), 0)",
        "unpriced": "count(item) - count(unit_price)",
    }
    return (
        item_months.unionByName(spine, allowMissingColumns=True)
        .groupBy("year_month")
        .agg(
            sum_quantity().alias("actual_pieces"),
            sum_amount().alias("actual_amount"),
            *(
                F.expr(f"if({is_plan_year}, {sql}, NULL) AS {name}")
                for name, sql in forecast_aggs.items()
            ),
        )
    )
