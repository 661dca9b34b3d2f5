import numpy as np
from pyspark.sql import functions as F

from stockcast.functions.numbers import round_half_even
from stockcast.operators.inventory import plan_inventory, policy_scenarios
from stockcast.operators.panel import demand_series, monthly_rollup
from stockcast.operators.pricing import current_prices, latest_unit_price
from stockcast.settings import StockPolicy
from stockcast.sources.tables import read_table
from tests.support.builders import make_df, make_sale
from tests.support.compare import assert_same_rows, collect_rows

DEMAND_SCHEMA = "item string, pieces bigint, unit_price double, amount double"
# The four DEMAND_SCHEMA columns, then daily demand, holding cost, order cost, EOQ and reorder point.
WORKED_EXAMPLES = [
    ("base case", 2460, 10.0, 24600.0, 10, 3.0, 1230, 1420.28, 315.0),
    ("halves go to even", 615, 2.0, 1230.0, 2, 0.6, 62, 356.51, 63.0),
    ("negative demand", -246, 10.0, -2460.0, -1, 3.0, -123, 142.03, -31.5),
    ("given away", 2460, 0.0, 0.0, 10, 0.0, 0, None, 315.0),
    ("unpriced", 2460, None, None, 10, None, None, None, 315.0),
]


def test_worked_examples(spark):
    plan_df = plan_inventory(make_df(spark, WORKED_EXAMPLES, DEMAND_SCHEMA))
    assert [tuple(row) for row in plan_df.collect()] == WORKED_EXAMPLES


def test_flat_order_fee_matches_standard_eoq_formula(spark):
    policy = StockPolicy(order_fee=10, holding_rate=0.25)
    plan = plan_inventory(
        make_df(spark, [("S-1", 1000, 2.0, 2000.0)], DEMAND_SCHEMA), policy
    ).first()
    assert (plan.order_cost, plan.eoq) == (10, 200)


def test_batched_policy_scenarios_match_single_pass(spark, odd_tables):
    demand_df = make_df(spark, WORKED_EXAMPLES, DEMAND_SCHEMA)
    policies_df = read_table(spark, odd_tables, "planning_policies")
    batched_rows = collect_rows(policy_scenarios(demand_df, policies_df, per_pass=2))
    assert len(batched_rows) == len(WORKED_EXAMPLES) * policies_df.count()
    assert_same_rows(
        batched_rows, collect_rows(policy_scenarios(demand_df, policies_df))
    )


def test_unit_price_ignores_fractional_quantities_that_net_to_zero(spark):
    offsetting_sales = [
        make_sale("S-1", "2020-12-01", pieces, 1) for pieces in (0.1, 0.2, -0.3)
    ]
    lines_df = make_df(
        spark,
        [make_sale("S-1", "2020-11-01", 2, 10), *offsetting_sales],
        "ledger_lines",
    )
    assert latest_unit_price(demand_series(lines_df)).first().unit_price == 5
    assert current_prices(monthly_rollup(lines_df)).first().unit_price == 5


def test_rounding_matches_numpy_and_avoids_negative_zero(spark):
    values_df = spark.range(-20_000, 20_000).selectExpr("id / 1000 AS value")
    result_pdf = values_df.select(
        "value", round_half_even(F.col("value"), 2).alias("rounded")
    ).toPandas()
    assert (result_pdf["rounded"] == np.round(result_pdf["value"], 2)).all()
    assert not np.signbit(result_pdf["rounded"][result_pdf["rounded"] == 0]).any()
