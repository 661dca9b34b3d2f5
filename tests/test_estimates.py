"""Test that sketch and bootstrap estimates stay within their documented error bounds."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, product

import numpy as np
import pytest
from pytest import approx

from stockcast.operators import seasonality, sketches
from stockcast.queries import profiles
from stockcast.queries.profiles_sql import DEMAND_HISTORY, REVENUE_PARETO
from tests.support.builders import make_df, make_series_df
from tests.support.compare import index_by_key, collect_rows, fetch_sql_rows


def assert_frequency_estimates(rows: list[dict], exact_counts: Counter) -> None:
    estimates = index_by_key(rows, "description")
    total = exact_counts.total()
    assert {
        text for text, count in exact_counts.items() if count * 1000 >= total
    } <= estimates.keys()
    for text, row in estimates.items():
        assert exact_counts[text] * 2000 >= total and row["total_lines"] == total
        assert abs(row["lines"] - exact_counts[text]) * 4000 <= total


def assert_pareto(rows: list[dict], amounts: list[Decimal]) -> None:
    ranked = sorted((amount for amount in amounts if amount > 0), reverse=True)
    running_totals = list(accumulate(ranked))
    rank_tolerance = math.ceil(len(ranked) / 100)
    rows = sorted(rows, key=lambda row: row["target_pct"])
    assert [row["target_pct"] for row in rows] == [50, 80, 90, 95, 99]
    for row in rows:
        cutoff_idx = bisect_left(
            running_totals, running_totals[-1] * row["target_pct"] / 100
        )
        valid_cutoffs = ranked[
            max(cutoff_idx - rank_tolerance, 0) : cutoff_idx + rank_tolerance + 1
        ]
        assert row["positive_items"] == len(ranked)
        assert abs(row["top_items"] - (cutoff_idx + 1)) <= rank_tolerance
        assert float(valid_cutoffs[-1]) <= row["cutoff"] <= float(valid_cutoffs[0])
    for lower, higher in zip(rows, rows[1:]):
        assert (
            lower["top_items"] <= higher["top_items"]
            and lower["cutoff"] >= higher["cutoff"]
        )


def test_active_items(spark, tables):
    items_by_period = defaultdict(list)
    for row in fetch_sql_rows("SELECT item, sold_at FROM ledger_lines", tables):
        for period in (f"{row['sold_at']:%Y-%m}", f"{row['sold_at']:%Y}", "all"):
            items_by_period[period].append(row["item"])
    estimates = index_by_key(
        collect_rows(profiles.approx_active_items(spark, tables)), "period"
    )
    assert estimates.keys() == items_by_period.keys()
    for period, sold_items in items_by_period.items():
        assert estimates[period]["lines"] == len(sold_items)
        assert estimates[period]["item_count"] == approx(len(set(sold_items)), rel=0.03)


def test_active_items_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(600_000).selectExpr(
        "concat('S-', id % 200000) AS item",
        "make_timestamp_ntz(2020, 1 + id % 3, 1, 0, 0, 0) AS sold_at",
    )
    estimates = [
        row.item_count for row in sketches.approx_active_items(lines_df).collect()
    ]
    assert estimates == approx([200_000] * 5, rel=0.03)


def test_frequent_descriptions(spark, tables):
    non_null_rows = fetch_sql_rows(
        "SELECT description FROM ledger_lines WHERE description IS NOT NULL", tables
    )
    exact_counts = Counter(row["description"] for row in non_null_rows)
    assert_frequency_estimates(
        collect_rows(profiles.approx_frequent_descriptions(spark, tables)), exact_counts
    )


def test_frequent_descriptions_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(0, 400_000, numPartitions=3).selectExpr("""CASE
            WHEN id % 1000 < 50 THEN concat('just frequent ', id % 1000)
            WHEN id % 2001 < 80 THEN concat('just rare ', id % 2001)
            ELSE string(id) END AS description""")
    exact_counts = Counter(lines_df.toArrow()["description"].to_pylist())
    assert_frequency_estimates(
        collect_rows(sketches.approx_frequent_descriptions(lines_df)), exact_counts
    )


def test_revenue_pareto(spark, tables):
    amounts = [row["amount"] for row in fetch_sql_rows(REVENUE_PARETO, tables)]
    assert_pareto(collect_rows(profiles.approx_revenue_pareto(spark, tables)), amounts)


@pytest.mark.parametrize(
    "cents",
    [
        pytest.param([7], id="one item"),
        pytest.param([300] * 1000, id="all equal"),
        pytest.param(range(10**9, 10**9 + 100), id="few in one band"),
        pytest.param(range(10**9, 10**9 + 20_000), id="many in one band"),
        pytest.param([10**17] + [1] * 500, id="one giant"),
        pytest.param(
            np.random.default_rng(3).lognormal(9, 2, 30_000).astype(int), id="long tail"
        ),
    ],
)
def test_revenue_pareto_on_edge_case_distributions(spark, cents):
    amounts = [Decimal(int(value)).scaleb(-2) for value in cents]
    revenue_df = make_df(
        spark, [(amount,) for amount in amounts], "amount decimal(28,2)"
    )
    assert_pareto(collect_rows(sketches.approx_revenue_pareto(revenue_df)), amounts)


def test_demand_quantiles(spark, tables):
    groups = defaultdict(list)
    for row in fetch_sql_rows(DEMAND_HISTORY, tables):
        groups[row["year_month"], row["sparse"]].append(row["pieces"])
    quantiles = index_by_key(
        collect_rows(profiles.approx_demand_quantiles(spark, tables)),
        "year_month",
        "sparse",
    )
    assert quantiles.keys() == groups.keys()
    for key, values in groups.items():
        ranked, n = sorted(values), len(values)
        assert quantiles[key]["item_count"] == n
        for percentile in (10, 50, 90, 99):
            min_rank = (percentile - 1) * n // 100
            max_rank = math.ceil((percentile + 1) * n / 100)
            assert (
                ranked[max(min_rank, 1) - 1]
                <= quantiles[key][f"p{percentile}"]
                <= ranked[max_rank - 1]
            )


def test_five_year_intervals_approximate_exact_bootstrap_percentiles(spark, tables):
    pieces_by_item_month = defaultdict(list)
    for row in fetch_sql_rows(DEMAND_HISTORY, tables):
        pieces_by_item_month[row["item"], row["year_month"].month].append(row["pieces"])
    intervals = index_by_key(
        collect_rows(profiles.month_of_year_interval(spark, tables)), "item", "month"
    )
    resample_indices = np.array(list(product(range(5), repeat=5)))
    assert intervals.keys() == pieces_by_item_month.keys()
    for key, values in pieces_by_item_month.items():
        means = np.sort(np.array(values)[resample_indices].mean(axis=1))
        row = intervals[key]
        assert row["mean_pieces"] == approx(np.mean(values))
        # The exact bounds rank 79th from each end. With 4,000 resamples, the standard error is 8 ranks.
        assert means[78 - 24] - 1e-9 <= row["low"] <= means[78 + 24] + 1e-9
        assert means[-79 - 24] - 1e-9 <= row["high"] <= means[-79 + 24] + 1e-9


def test_bootstrap_is_reproducible_for_long_histories(spark):
    values = np.random.default_rng(4).normal(100, 20, 40)
    series_df = make_series_df(spark, {"S-1": list(np.repeat(values, 12))})
    interval = seasonality.month_of_year_interval(series_df).first()
    half_width = 1.96 * values.std() / math.sqrt(len(values))
    assert interval.low == approx(values.mean() - half_width, abs=0.5)
    assert interval.high == approx(values.mean() + half_width, abs=0.5)
    assert (
        seasonality.month_of_year_interval(series_df.repartition(7)).first() == interval
    )
