from collections import defaultdict
from itertools import accumulate

from pytest import approx

from stockcast.models import MODELS
from stockcast.models.arima import auto_arima_forecast
from stockcast.queries import accuracy, forecasts, planning
from stockcast.queries.planning_sql import LATEST_UNIT_PRICE
from stockcast.queries.sales_sql import MONTHLY_ROLLUP
from tests.support.builders import (
    month_from_offset,
    make_monthly_sales,
    make_series_df,
    write_tables,
)
from tests.support.by_hand import (
    linear_trend_forecast,
    group_monthly_values,
    planned_history,
)
from tests.support.compare import (
    assert_same_rows,
    index_by_key,
    result_of,
    collect_rows,
    fetch_sql_rows,
)


def next_year(spark, tables) -> dict[str, list[int]]:
    return group_monthly_values(
        result_of(forecasts.holt_winters_forecast, spark, tables), "pieces"
    )


def test_forecast_report_has_one_column_per_month(spark, tables):
    expected = [
        {"item": item}
        | {f"m2021_{month:02}": value for month, value in enumerate(pieces, 1)}
        for item, pieces in next_year(spark, tables).items()
    ]
    assert_same_rows(
        result_of(forecasts.next_year_forecast_report, spark, tables), expected
    )


def test_demand_outlook_appends_forecast_to_history(spark, tables):
    forecast = next_year(spark, tables)
    expected = [
        {
            "item": item,
            "month_label": f"{month_from_offset(t):%Y-%m}",
            "kind": "actual" if t < 60 else "forecast",
            "pieces": round(value),
        }
        for item, y in planned_history(tables).items()
        for t, value in enumerate(y + forecast[item])
    ]
    assert_same_rows(result_of(forecasts.demand_outlook, spark, tables), expected)


def test_best_model_forecast_uses_lowest_mad_model_per_item(spark, tables):
    rows = result_of(forecasts.best_model_forecast, spark, tables)
    history = planned_history(tables)
    metrics = index_by_key(
        result_of(accuracy.forecast_metrics, spark, tables), "item", "model"
    )
    arima = index_by_key(
        collect_rows(auto_arima_forecast(make_series_df(spark, history))), "item"
    )
    holt_winters = next_year(spark, tables)

    pieces = group_monthly_values(rows, "pieces", "item", "mad", "model")
    assert len(pieces) == len(history) and {row["year_month"].year for row in rows} == {
        2021
    }
    for item, y in history.items():
        mad, model = min((metrics[item, model]["mad"], model) for model in MODELS)
        forecast_by_model = {
            "arima": arima[item]["forecast"],
            "holt_winters": holt_winters[item],
            "linear_trend": linear_trend_forecast(y),
        }
        assert pieces[item, mad, model] == approx(
            forecast_by_model[model], abs=0.5 + 1e-6
        )


def test_forecast_tracking_ends_at_latest_sales_month(spark, tables):
    monthly_sales = index_by_key(
        fetch_sql_rows(MONTHLY_ROLLUP, tables), "item", "year_month"
    )
    months = [
        month_from_offset(t)
        for t in range(60, 60 + max(month for _, month in monthly_sales).month)
    ]
    expected = []
    for item, forecast in next_year(spark, tables).items():
        actual = [
            monthly_sales.get((item, month), {"pieces": 0.0})["pieces"]
            for month in months
        ]
        error = [a - f for a, f in zip(actual, forecast)]
        columns = (
            "year_month",
            "forecast",
            "actual",
            "error",
            "actual_to_date",
            "error_to_date",
        )
        for values in zip(
            months, forecast, actual, error, accumulate(actual), accumulate(error)
        ):
            expected.append({"item": item} | dict(zip(columns, values)))
    assert_same_rows(result_of(forecasts.forecast_tracking, spark, tables), expected)


def test_forecast_tracking_is_empty_before_plan_year(spark, tmp_path):
    tables = write_tables(tmp_path, ledger_lines=make_monthly_sales("S-1", [5] * 60))
    assert forecasts.forecast_tracking(spark, tables).count() == 0


def test_revenue_outlook_sums_actual_and_forecast_revenue(spark, tables):
    forecast = next_year(spark, tables)
    prices = {
        row["item"]: row["unit_price"]
        for row in fetch_sql_rows(LATEST_UNIT_PRICE, tables)
    }
    sales_by_month = defaultdict(list)
    for row in fetch_sql_rows(MONTHLY_ROLLUP, tables):
        if row["item"] in forecast:
            sales_by_month[row["year_month"]].append(row)

    def build_expected_row(t: int) -> dict:
        projected = {
            "forecast_pieces": sum(pieces[t % 12] for pieces in forecast.values()),
            "forecast_amount": sum(
                forecast[item][t % 12] * (prices[item] or 0) for item in forecast
            ),
            "unpriced": sum(prices[item] is None for item in forecast),
        }
        return {
            "year_month": month_from_offset(t),
            "actual_pieces": sum(
                row["pieces"] for row in sales_by_month[month_from_offset(t)]
            ),
            "actual_amount": sum(
                row["amount"] for row in sales_by_month[month_from_offset(t)]
            ),
        } | (projected if t >= 60 else dict.fromkeys(projected))

    assert_same_rows(
        result_of(planning.revenue_outlook, spark, tables),
        [build_expected_row(t) for t in range(72)],
    )
