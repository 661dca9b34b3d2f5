"""Economic order quantities (EOQ) and reorder points from annual forecasts and unit prices.

When the order cost is a fraction of annual revenue, the price cancels out of the EOQ, which becomes
roughly a fixed fraction of demand: 58% under the default policy. A flat ``order_fee`` gives
the textbook behaviour, where expensive items are ordered in smaller lots.
"""

from __future__ import annotations

import math
from dataclasses import asdict
from functools import reduce
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.cluster import checkpoint
from stockcast.functions import stock, vectors
from stockcast.functions.evaluation import evaluate_once
from stockcast.functions.numbers import round_to_long
from stockcast.models import holt_winters
from stockcast.operators.pricing import attach_prices
from stockcast.settings import MONTHS_PER_YEAR, Settings, StockPolicy, SmoothingWeights

PLAN_SCHEMA = (
    "item string, pieces bigint, unit_price double, amount double, daily_demand bigint, "
    "holding_cost double, order_cost bigint, eoq double, rop double"
)
# Approximate number of policies sent to the tasks in each batch.
POLICIES_PER_BATCH = 1_000

_ANNUAL_PIECES = (
    f"try_cast({vectors.total('transform(forecast, value -> rint(value))')} AS bigint)"
)


def annual_demand(forecasts: DataFrame) -> DataFrame:
    """Sum each item's rounded monthly forecasts into annual ``pieces`` and their revenue, ``amount``."""
    demand = evaluate_once(
        forecasts.select("item", "forecast", "unit_price"), pieces=_ANNUAL_PIECES
    )
    amount = stock.projected_revenue(F.col("pieces"), F.col("unit_price"))
    return demand.select("item", "pieces", "unit_price", amount.alias("amount"))


def plan_inventory(demand: DataFrame, policy: StockPolicy = StockPolicy()) -> DataFrame:
    """Build the inventory plan from the output of ``annual_demand``; see ``PLAN_SCHEMA``."""
    policy_cols = {name: F.lit(value) for name, value in asdict(policy).items()}
    plan = _apply_policy(demand.withColumns(policy_cols), *demand.columns)
    return plan.withColumn("order_cost", round_to_long("order_cost"))


def plan_with_weights(
    series: DataFrame,
    price_exceptions: DataFrame,
    weights: SmoothingWeights = SmoothingWeights(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the inventory plan from a Holt-Winters forecast with the given smoothing weights."""
    priced = attach_prices(series, price_exceptions, settings.calendar)
    demand = annual_demand(holt_winters.holt_winters_forecast(priced, weights=weights))
    return plan_inventory(demand, settings.policy)


def policy_scenarios(
    demand: DataFrame, policies: DataFrame, per_pass: int = POLICIES_PER_BATCH
) -> DataFrame:
    """Compute the inventory plan for every combination of item and policy.

    The policies are counted eagerly. A small table is sent to each task as a single array; a larger
    one is processed in batches of about ``per_pass`` over the checkpointed demand.
    """
    num_batches = max(1, math.ceil(policies.count() / per_pass))
    if num_batches > 1:
        demand = checkpoint(demand)

    def cross_join_batch(batch_idx: int) -> DataFrame:
        batch = policies.filter(
            f"pmod(xxhash64(policy_id), {num_batches}) = {batch_idx}"
        )
        return demand.select(
            "*", F.inline(batch.agg(F.expr("collect_list(struct(*))")).scalar())
        )

    scenarios = reduce(DataFrame.unionByName, map(cross_join_batch, range(num_batches)))
    return _apply_policy(scenarios, "policy_id", "item", "pieces")


def safety_stock_review(
    fitted: DataFrame, policy: StockPolicy = StockPolicy(), service_level: float = 0.95
) -> DataFrame:
    """Compare the policy's fixed-days reserve with the safety stock implied by each item's forecast errors.

    ``safety_stock`` covers the lead time with probability ``service_level``, assuming the monthly
    errors of ``holt_winters_fit`` are independent and as large as in the last two years.
    """
    recent_squared_errors = vectors.take_last(
        holt_winters.SQUARED_ERRORS, 2 * MONTHS_PER_YEAR
    )
    mse = vectors.let(vectors.mean("recent"), recent=recent_squared_errors)
    item_stats = evaluate_once(
        fitted.selectExpr("*", f"{holt_winters.forecast('state')} AS forecast"),
        demand=_ANNUAL_PIECES,
        forecast_rmse=f"sqrt({mse})",
    )
    lead_months = (
        policy.lead_days * MONTHS_PER_YEAR / (policy.weekdays - policy.holidays)
    )
    rmse_multiplier = NormalDist().inv_cdf(service_level) * math.sqrt(lead_months)
    daily_demand = stock.average_daily_demand(
        F.col("demand"), F.lit(policy.weekdays), F.lit(policy.holidays)
    )
    reserves = item_stats.select(
        "item",
        "forecast_rmse",
        (daily_demand * policy.safety_days).alias("policy_reserve"),
        round_to_long(F.col("forecast_rmse") * rmse_multiplier).alias("safety_stock"),
    )
    return reserves.selectExpr("*", "safety_stock - policy_reserve AS shortfall")


def _apply_policy(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute daily demand, costs, EOQ and reorder point from item demand and policy columns."""
    pieces = F.col("pieces")
    daily_demand = stock.average_daily_demand(
        pieces, F.col("weekdays"), F.col("holidays")
    )
    holding_cost = stock.holding_cost(F.col("unit_price"), F.col("holding_rate"))
    order_cost = F.coalesce(
        "order_fee", stock.order_cost(F.col("amount"), F.col("order_rate"))
    )
    return df.select(
        *passthrough_cols,
        daily_demand.alias("daily_demand"),
        holding_cost.alias("holding_cost"),
        order_cost.alias("order_cost"),
        stock.economic_order_quantity(pieces, order_cost, holding_cost).alias("eoq"),
        stock.reorder_point(
            daily_demand, F.col("lead_days"), F.col("safety_days")
        ).alias("rop"),
    )
