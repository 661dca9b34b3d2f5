from itertools import product

import numpy as np
import pytest
from pytest import approx

from stockcast.models.holt_winters import (
    fit_summary,
    holt_winters_fit,
    holt_winters_forecast,
)
from stockcast.queries import forecasts
from stockcast.settings import SmoothingWeights
from tests.support import by_hand
from tests.support.builders import SERIES_BY_PATTERN, SEASONAL_PATTERN, make_series_df
from tests.support.compare import index_by_key, result_of, collect_rows

SMOOTHING_PARAM_GRID = (
    np.array(
        [(a, b, g) for a in range(11) for b in range(a + 1) for g in range(11 - a)]
    )
    / 10
)


def test_fitted_weights_satisfy_constraints_and_beat_grid_search(spark, tables):
    fits = index_by_key(result_of(forecasts.holt_winters_fit, spark, tables), "item")
    history = by_hand.planned_history(tables)
    assert fits.keys() == history.keys()
    for item, y in history.items():
        fit = fits[item]
        assert (
            0 <= fit["beta"] <= fit["alpha"] <= 1
            and 0 <= fit["gamma"] <= 1 - fit["alpha"]
        )
        fitted, _ = by_hand.run_holt_winters_from_fit(y, fit)
        assert fit["sse"] == approx(
            by_hand.squared_error(y, fitted), rel=1e-9, abs=1e-9
        )
        grid_fitted, _ = by_hand.run_holt_winters(
            y, *SMOOTHING_PARAM_GRID.T, *by_hand.holt_winters_initial_state(y)
        )
        assert (
            fit["sse"]
            <= by_hand.squared_error(y, grid_fitted).min() * (1 + 1e-8) + 1e-8
        )


def test_fitted_values_and_forecasts_are_consistent_with_published_fit(spark, tables):
    fits = index_by_key(result_of(forecasts.holt_winters_fit, spark, tables), "item")
    fitted_rows = result_of(forecasts.holt_winters_fitted, spark, tables)
    forecast_rows = result_of(forecasts.holt_winters_forecast, spark, tables)
    fitted = by_hand.group_monthly_values(fitted_rows, "fitted")
    forecast = by_hand.group_monthly_values(forecast_rows, "forecast")

    assert by_hand.group_monthly_values(
        fitted_rows, "actual"
    ) == by_hand.planned_history(tables)
    for item, y in by_hand.planned_history(tables).items():
        expected_fitted, expected_forecast = by_hand.run_holt_winters_from_fit(
            y, fits[item]
        )
        assert fitted[item] == approx(expected_fitted, abs=1e-8)
        assert forecast[item] == approx(expected_forecast, abs=1e-8)
    assert all(row["residual"] == row["actual"] - row["fitted"] for row in fitted_rows)
    assert all(row["pieces"] == round(row["forecast"]) for row in forecast_rows)
    assert all(
        (row["year_month"].year, row["year_month"].month) == (2021, row["step"])
        for row in forecast_rows
    )


@pytest.mark.parametrize(
    "weights", [None, SmoothingWeights(), SmoothingWeights(1, 1, 0)]
)
def test_extrapolates_noise_free_series_exactly(spark, weights):
    series_df = make_series_df(
        spark, SERIES_BY_PATTERN | {"odd length": SERIES_BY_PATTERN["seasonal"][:31]}
    )
    result = index_by_key(
        collect_rows(holt_winters_forecast(series_df, 18, weights)), "item"
    )

    def expected_seasonal_forecast(t0):
        return approx(
            [100 + 2 * t + SEASONAL_PATTERN[t % 12] for t in range(t0, t0 + 18)]
        )

    assert result["zero"]["forecast"] == [0] * 18
    assert result["constant"]["forecast"] == [205] * 18
    assert result["line"]["forecast"] == approx(list(range(220, 256, 2)))
    assert result["seasonal"]["forecast"] == expected_seasonal_forecast(60)
    assert result["odd length"]["forecast"] == expected_seasonal_forecast(31)


@pytest.mark.parametrize("weights", [None, SmoothingWeights()])
def test_invalid_series_return_nulls_without_affecting_other_items(spark, weights):
    invalid_series = {
        "short": [5] * 23,
        "empty": [],
        "missing": None,
        "holed": [5] * 30 + [None],
    }
    series_df = make_series_df(spark, invalid_series | {"fine": [5] * 24})
    result = index_by_key(
        collect_rows(holt_winters_forecast(series_df, weights=weights)), "item"
    )
    assert all(result[item]["forecast"] == [None] * 12 for item in invalid_series)
    assert result["fine"]["forecast"] == [5] * 12


def test_search_finds_optimal_weights_between_grid_points(spark):
    level = 500.0
    season = list(SEASONAL_PATTERN)
    y = []
    for t, error in enumerate(np.random.default_rng(1).normal(0, 10, 480)):
        y.append(level + season[t % 12] + error)
        level += 0.45 * error
        season[t % 12] += 0.25 * error
    fit = fit_summary(holt_winters_fit(make_series_df(spark, {"walk": y}))).first()
    fine_grid = product(
        np.arange(0.25, 0.55, 0.025), [0, 0.0125, 0.025], np.arange(0.15, 0.35, 0.025)
    )
    best_sse, best_weights = min(
        (by_hand.min_squared_error(y, weights), weights) for weights in fine_grid
    )
    assert (fit.alpha, fit.beta, fit.gamma) == approx(best_weights)
    assert by_hand.squared_error(
        y, by_hand.run_holt_winters_from_fit(y, fit)[0]
    ) == approx(best_sse)


def test_fit_is_independent_of_other_items(spark, sample_tables):
    all_fits = index_by_key(
        result_of(forecasts.holt_winters_fit, spark, sample_tables), "item"
    )
    subset = dict(sorted(by_hand.planned_history(sample_tables).items())[::25])
    for row in collect_rows(
        fit_summary(holt_winters_fit(make_series_df(spark, subset).repartition(5)))
    ):
        assert row == all_fits[row["item"]]
