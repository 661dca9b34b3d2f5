import numpy as np
import pytest
from pytest import approx

from stockcast.models.arima import auto_arima_fit, auto_arima_forecast
from stockcast.queries import forecasts
from stockcast.queries.forecasts_sql import ARIMA_DIFFERENCING
from tests.support import by_hand
from tests.support.builders import SERIES_BY_PATTERN, make_series_df
from tests.support.compare import index_by_key, result_of, collect_rows, fetch_sql_rows


def simulate_arma(ar, ma, length=1500, seed=2) -> list[float]:
    x, errors = [], []
    for error in np.random.default_rng(seed).normal(size=length):
        x.append(by_hand.arma_prediction(x[-5:], errors[-5:], ar, ma) + error)
        errors.append(error)
    return x


def aic_gain_over_baselines(y: list, fit: dict) -> float:
    """Return the AIC improvement over the better of the white noise and AR(1) baselines."""
    differenced = np.diff(np.array(y[:48]), fit["d"])
    x = differenced - differenced.mean()
    baseline_aic = min(
        by_hand.aic(list(x)), by_hand.aic(list(x), [x[1:] @ x[:-1] / (x @ x)])
    )
    return baseline_aic - fit["aic"]


def test_fits_are_stable_report_correct_aic_and_beat_baselines(spark, tables):
    fits = index_by_key(result_of(forecasts.auto_arima_fit, spark, tables), "item")
    diff_orders = index_by_key(fetch_sql_rows(ARIMA_DIFFERENCING, tables), "item")
    assert fits.keys() == diff_orders.keys()
    for item, y in by_hand.planned_history(tables).items():
        fit = fits[item]
        differenced = np.diff(np.array(y[:48]), fit["d"])
        assert (len(fit["ar"]), fit["d"], len(fit["ma"])) == (
            fit["p"],
            diff_orders[item]["d"],
            fit["q"],
        )
        if np.ptp(differenced) == 0:
            assert (fit["p"], fit["q"], fit["mean"], fit["aic"]) == (
                0,
                0,
                differenced[0],
                None,
            )
            continue
        inverse_roots = [
            *np.roots([1, *np.negative(fit["ar"])]),
            *np.roots([1, *fit["ma"]]),
        ]
        assert all(abs(root) < 1 for root in inverse_roots)
        assert fit["aic"] == approx(
            by_hand.aic(list(differenced - fit["mean"]), fit["ar"], fit["ma"])
        )
        assert aic_gain_over_baselines(y, fit) > -1e-6


def test_order_search_improves_aic_on_realistic_demand(spark, sample_tables):
    history = by_hand.planned_history(sample_tables)
    fits = result_of(forecasts.auto_arima_fit, spark, sample_tables)
    gains = [
        aic_gain_over_baselines(history[f["item"]], f)
        for f in fits
        if f["aic"] is not None
    ]
    assert np.mean(gains) > 2


def test_forecasts_are_consistent_with_published_fit(spark, tables):
    fits = index_by_key(result_of(forecasts.auto_arima_fit, spark, tables), "item")
    result = by_hand.group_monthly_values(
        result_of(forecasts.auto_arima_forecast, spark, tables), "forecast"
    )
    assert result.keys() == fits.keys()
    for item, y in by_hand.planned_history(tables).items():
        assert result[item] == approx(
            by_hand.arima_forecast(y[:48], fits[item]), abs=1e-7
        )


def test_extrapolates_constant_linear_and_quadratic_series(spark):
    result = index_by_key(
        collect_rows(auto_arima_forecast(make_series_df(spark, SERIES_BY_PATTERN))),
        "item",
    )
    assert result["constant"]["forecast"] == [205] * 12
    assert result["line"]["forecast"] == list(range(220, 244, 2))
    assert result["curve"]["forecast"] == [t * t for t in range(60, 72)]


def test_recovers_coefficients_from_long_simulated_series(spark):
    series_df = make_series_df(spark, {"known": simulate_arma([0.6, -0.3], [0.5])})
    fit = auto_arima_fit(series_df, order=(2, 0, 1)).first().fit
    assert fit.ar + fit.ma == approx([0.6, -0.3, 0.5], abs=0.08)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 0), (2, 2, 3), (5, 1, 5)])
def test_fit_and_forecast_use_fixed_order(spark, order):
    y = list(np.cumsum(simulate_arma([0.5], [0.3], length=60)))
    series_df = make_series_df(spark, {"walk": y})
    [fit_row] = collect_rows(auto_arima_fit(series_df, order))
    assert tuple(fit_row["fit"][name] for name in "pdq") == order
    forecast = auto_arima_forecast(series_df, order=order).first().forecast
    assert forecast == approx(by_hand.arima_forecast(y, fit_row["fit"]))


def test_rejects_unsupported_order(spark):
    with pytest.raises(ValueError, match="order"):
        auto_arima_fit(make_series_df(spark, SERIES_BY_PATTERN), order=(6, 0, 0))


def test_failed_search_falls_back_without_affecting_other_items(spark):
    edge_cases = {
        "overflows": [1e200, -1e200] * 24,
        "one month": [7],
        "empty": [],
        "infinite": [float("inf")] * 48,
        "fine": simulate_arma([0.8], [], length=48),
    }
    series_df = make_series_df(spark, edge_cases).coalesce(1)
    fits = index_by_key(collect_rows(auto_arima_fit(series_df)), "item")
    result = index_by_key(collect_rows(auto_arima_forecast(series_df, 3)), "item")
    assert (fits["overflows"]["fit"]["p"], fits["overflows"]["fit"]["q"]) == (0, 0)
    assert result["overflows"]["forecast"] == [0, 0, 0]
    assert result["one month"]["forecast"] == [7, 7, 7]
    assert result["empty"]["forecast"] == result["infinite"]["forecast"] == [None] * 3
    assert np.isfinite(result["fine"]["forecast"]).all()


def test_fit_is_independent_of_other_items(spark, sample_tables):
    all_fits = index_by_key(
        result_of(forecasts.auto_arima_fit, spark, sample_tables), "item"
    )
    subset = {
        item: y[:48]
        for item, y in sorted(by_hand.planned_history(sample_tables).items())[::25]
    }
    for row in collect_rows(
        auto_arima_fit(make_series_df(spark, subset).repartition(5))
    ):
        assert (
            all_fits[row["item"]].items()
            <= (row["fit"] | {"item": row["item"]}).items()
        )
