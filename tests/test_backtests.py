from statistics import median

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from stockcast.models import MODELS
from stockcast.models.holt_winters import holt_winters_forecast
from stockcast.operators import backtest, scoring
from stockcast.operators.relational import filter_series
from stockcast.queries import accuracy, forecasts
from tests.support.builders import SERIES_BY_PATTERN, make_series_df
from tests.support.by_hand import (
    compute_error_metrics,
    linear_trend_forecast,
    group_monthly_values,
    planned_history,
)
from tests.support.compare import index_by_key, result_of, collect_rows

ROUNDING_TOLERANCE = 0.005 + 1e-6


def assert_error_metrics(
    row: dict, actuals: list, predicted: list, prefix: str = ""
) -> None:
    expected = compute_error_metrics(actuals, predicted)
    assert (row[f"{prefix}mad"], row[f"{prefix}mse"]) == (
        expected["mad"],
        expected["mse"],
    )
    assert row[f"{prefix}mape"] == (
        approx(expected["mape"], abs=0.011) if expected["mape"] else None
    )


def test_holdout_aligns_each_model_with_test_year_actuals(spark, tables):
    rows = result_of(accuracy.holdout_backtest, spark, tables)
    history = planned_history(tables)
    predicted = group_monthly_values(rows, "forecast", "item", "model")
    arima = group_monthly_values(
        result_of(forecasts.auto_arima_forecast, spark, tables), "forecast"
    )
    train_df = make_series_df(spark, {item: y[:48] for item, y in history.items()})
    holt_winters = index_by_key(collect_rows(holt_winters_forecast(train_df)), "item")

    assert group_monthly_values(rows, "actual", "item", "model") == {
        (item, model): y[48:] for item, y in history.items() for model in MODELS
    }
    for item, y in history.items():
        assert predicted[item, "linear_trend"] == approx(
            linear_trend_forecast(y[:48]), abs=ROUNDING_TOLERANCE
        )
        assert predicted[item, "arima"] == list(np.round(arima[item], 2))
        assert predicted[item, "holt_winters"] == list(
            np.round(holt_winters[item]["forecast"], 2)
        )
    for row in rows:
        abs_error = abs(row["actual"] - row["forecast"])
        pct_error = 100 * abs_error / abs(row["actual"]) if row["actual"] else 0
        assert (row["abs_error"], row["squared_error"], row["pct_error"]) == (
            abs_error,
            abs_error * abs_error,
            pct_error,
        )


def test_metrics_match_rounded_mean_holdout_errors(spark, tables):
    holdout = result_of(accuracy.holdout_backtest, spark, tables)
    predicted = group_monthly_values(holdout, "forecast", "item", "model")
    metrics = index_by_key(
        result_of(accuracy.forecast_metrics, spark, tables), "item", "model"
    )
    assert metrics.keys() == predicted.keys()
    for (item, model), row in metrics.items():
        actuals = planned_history(tables)[item][48:]
        assert_error_metrics(row, actuals, predicted[item, model])
        assert row["zero_actuals"] == actuals.count(0)


def test_mape_denominator_includes_zero_demand_months(spark, odd_tables):
    metrics = index_by_key(
        result_of(accuracy.forecast_metrics, spark, odd_tables), "item", "model"
    )

    def get_metrics(item: str) -> list:
        return [metrics[item, "linear_trend"][name] for name in scoring.METRICS]

    assert get_metrics("half zero") == [10, 100, 25]
    assert get_metrics("stops") == [10, 100, None]
    assert get_metrics("line") == [0, 0, None]


def test_tuned_models_are_comparable_to_linear_trend_on_holdout(spark, sample_tables):
    rows = result_of(accuracy.forecast_metrics, spark, sample_tables)
    median_mad = {
        model: median(r["mad"] for r in rows if r["model"] == model) for model in MODELS
    }
    assert max(median_mad.values()) <= 1.2 * median_mad["linear_trend"]


def test_backtest_history_unions_actuals_and_predictions(spark, tables):
    rows = result_of(accuracy.backtest_history, spark, tables)
    values = group_monthly_values(rows, "value", "item", "model")
    actuals = group_monthly_values(rows, "actual", "item", "model")
    arima = group_monthly_values(
        result_of(forecasts.auto_arima_forecast, spark, tables), "forecast"
    )
    fitted = group_monthly_values(
        result_of(forecasts.holt_winters_fitted, spark, tables), "fitted"
    )
    assert len(rows) == 96 * len(planned_history(tables))
    for item, y in planned_history(tables).items():
        assert values[item, "actual"] == actuals[item, "actual"] == y
        assert all(actuals[item, model] == y[48:] for model in MODELS)
        assert values[item, "arima"] == arima[item]
        assert values[item, "holt_winters"] == fitted[item][48:]
        assert values[item, "linear_trend"] == approx(
            linear_trend_forecast(y[:48]), abs=1e-7
        )


def test_reports_round_and_score_backtest_history(spark, tables):
    values = group_monthly_values(
        result_of(accuracy.backtest_history, spark, tables), "value", "item", "model"
    )
    report = result_of(accuracy.backtest_report, spark, tables)
    metrics = index_by_key(
        result_of(accuracy.model_metrics_report, spark, tables), "item"
    )
    columns = {name: group_monthly_values(report, name) for name in [*MODELS, "actual"]}
    assert {row["year"] for row in report} == {2020}
    assert metrics.keys() == columns["actual"].keys() == planned_history(tables).keys()
    for (item, model), unrounded in values.items():
        assert columns[model][item] == list(np.round(unrounded[-12:], 2))
        if model != "actual":
            assert_error_metrics(
                metrics[item],
                columns["actual"][item],
                columns[model][item],
                f"{model}_",
            )


def test_gap_is_holdout_mad_minus_in_sample_mad(spark, tables):
    gaps = index_by_key(result_of(accuracy.in_sample_gap, spark, tables), "item")
    report_metrics = index_by_key(
        result_of(accuracy.model_metrics_report, spark, tables), "item"
    )
    holdout_metrics = index_by_key(
        result_of(accuracy.forecast_metrics, spark, tables), "item", "model"
    )
    assert gaps.keys() == report_metrics.keys()
    for item, row in gaps.items():
        assert row["actual_2020"] == sum(planned_history(tables)[item][48:])
        assert row["mad_in_sample"] == report_metrics[item]["holt_winters_mad"]
        assert row["mad_holdout"] == holdout_metrics[item, "holt_winters"]["mad"]
        assert row["gap"] == round(row["mad_holdout"] - row["mad_in_sample"], 2)


def test_in_sample_mad_understates_holt_winters_error_after_level_shift(
    spark, odd_tables
):
    gaps = index_by_key(result_of(accuracy.in_sample_gap, spark, odd_tables), "item")
    assert gaps["jump"]["mad_holdout"] == 100 and gaps["jump"]["gap"] > 0
    assert gaps["constant"]["mad_holdout"] == gaps["constant"]["gap"] == 0


def test_all_models_can_be_scored_out_of_sample(spark):
    series_df = make_series_df(spark, SERIES_BY_PATTERN)
    backtest_df = backtest.align_actuals(
        backtest.published_predictions(series_df, in_sample=False)
    )
    level_shift_df = filter_series(backtest_df, item="jump", model="holt_winters")
    assert [row.forecast for row in level_shift_df.collect()] == [100] * 12


def test_backtest_supports_custom_model(spark):
    def forecast_last_value(series_df, steps):
        return series_df.withColumn(
            "forecast", F.array_repeat(F.element_at("pieces", -1), steps)
        )

    backtest_df = backtest.holdout_predictions(
        make_series_df(spark, SERIES_BY_PATTERN),
        {"naive": forecast_last_value},
        months=3,
    )
    assert (
        index_by_key(
            collect_rows(scoring.forecast_metrics(backtest_df, ["naive"])), "item"
        )["line"]["mad"]
        == 4
    )


def test_rolling_origins_require_two_years_of_history(spark):
    errors_df = scoring.errors_by_horizon(
        make_series_df(spark, {"young": SERIES_BY_PATTERN["line"][:27]})
    )
    assert {(row.step, row.origins) for row in errors_df.collect()} == {
        (1, 3),
        (2, 2),
        (3, 1),
    }
