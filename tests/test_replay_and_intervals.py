"""Test the stock replay against a daily simulation, and prediction intervals against holdout months."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median, stdev

from pytest import approx

from stockcast.queries import accuracy, forecasts, planning
from stockcast.queries.planning_sql import INVENTORY_PLAN
from stockcast.queries.sales_sql import MONTHLY_PANEL
from tests.support.by_hand import group_monthly_values
from tests.support.compare import (
    assert_same_rows,
    index_by_key,
    result_of,
    collect_rows,
    fetch_sql_rows,
)

DAYS = [date(2016, 1, 1) + timedelta(days) for days in range(1827)]


def compute_expected_replay(
    item: str, rop: float, order_size: int, daily_demand: Counter
) -> dict:
    stock = rop + order_size
    on_order = 0
    lost_sales = []
    closing_stock = []
    orders_by_day = Counter()
    for day in DAYS:
        received = orders_by_day[day - timedelta(30)] * order_size
        stock = stock + received - daily_demand[day]
        on_order = on_order - received
        if stock < 0:
            lost_sales.append(-stock)
            stock = 0.0
        while stock + on_order <= rop:
            orders_by_day[day] += 1
            on_order += order_size
        closing_stock.append(stock)
    return {
        "item": item,
        "rop": rop,
        "order_size": order_size,
        "orders": orders_by_day.total(),
        "last_order": max(orders_by_day, default=None),
        "demand": float(sum(daily_demand[day] for day in DAYS)),
        "lost_pieces": float(sum(lost_sales)),
        "short_days": len(lost_sales),
        "mean_stock": sum(closing_stock) / len(DAYS),
        "end_stock": stock,
        "on_order": on_order,
    }


def test_stock_policy_replay_matches_daily_simulation(spark, tables):
    demand_by_item = defaultdict(Counter)
    for line in fetch_sql_rows(
        "SELECT item, sold_at, pieces FROM ledger_lines", tables
    ):
        demand_by_item[line["item"]][line["sold_at"].date()] += line["pieces"] or 0
    orderable_rows = [
        row
        for row in fetch_sql_rows(INVENTORY_PLAN, tables)
        if row["pieces"] > 0 and (row["eoq"] or 0) > 0
    ]
    expected = [
        compute_expected_replay(
            row["item"], row["rop"], math.ceil(row["eoq"]), demand_by_item[row["item"]]
        )
        for row in orderable_rows
    ]
    assert_same_rows(
        collect_rows(planning.stock_policy_replay(spark, tables)), expected
    )


def test_intervals_contain_holdout_and_plan_year_forecasts(spark, tables):
    rows = index_by_key(
        result_of(forecasts.forecast_intervals, spark, tables), "item", "year_month"
    )
    holdout_rows = [
        row
        for row in result_of(accuracy.holdout_backtest, spark, tables)
        if row["model"] == "holt_winters"
    ]
    expected = index_by_key(
        holdout_rows + result_of(forecasts.holt_winters_forecast, spark, tables),
        "item",
        "year_month",
    )
    assert rows.keys() == expected.keys()
    for key, row in rows.items():
        assert row["forecast"] == approx(expected[key]["forecast"], abs=1e-9)
        assert row["low"] <= row["forecast"] <= row["high"] < math.inf
        assert row["item"] != "seasonal" or row["high"] - row["low"] < 1


def test_intervals_meet_holdout_coverage_and_score_thresholds(spark, sample_tables):
    history = group_monthly_values(
        fetch_sql_rows(MONTHLY_PANEL, sample_tables), "pieces"
    )
    coverage = defaultdict(list)
    model_scores = defaultdict(list)
    baseline_scores = defaultdict(list)

    def score_interval(low: float, high: float, actual: float) -> float:
        return high - low + 40 * max(low - actual, actual - high, 0)

    for row in result_of(forecasts.forecast_intervals, spark, sample_tables):
        if row["actual"] is not None:
            year = row["year_month"].year
            half_width = 1.96 * stdev(history[row["item"]][: 12 * (year - 2016)])
            coverage[year].append(row["low"] <= row["actual"] <= row["high"])
            model_scores[row["item"]].append(
                score_interval(row["low"], row["high"], row["actual"])
            )
            baseline_scores[row["item"]].append(
                score_interval(
                    row["forecast"] - half_width,
                    row["forecast"] + half_width,
                    row["actual"],
                )
            )
    assert min(mean(coverage[2020]), mean(coverage[2021])) >= 0.85
    assert median(map(mean, model_scores.values())) <= 1.25 * median(
        map(mean, baseline_scores.values())
    )
