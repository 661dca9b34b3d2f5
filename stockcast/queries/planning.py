"""Planning queries: unit prices, order quantities, reorder points and projected revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.cluster import checkpoint
from stockcast.models.holt_winters import holt_winters_fit, holt_winters_forecast
from stockcast.operators import inventory, outlook, pricing
from stockcast.operators.replay import simulate_policy
from stockcast.queries.inputs import all_series, planned_series
from stockcast.settings import Calendar, SmoothingWeights
from stockcast.sources.tables import read_table


def latest_unit_price(spark: SparkSession, tables: str) -> DataFrame:
    """Return each item's planning price: its latest unit price in the test year or a price exception year."""
    priced = pricing.attach_prices(
        all_series(spark, tables), _read_price_exceptions(spark, tables)
    )
    return priced.select("item", "price_month", "unit_price")


def monthly_unit_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Return each item's monthly unit prices, to check whether its planning price is an outlier."""
    series = pricing.with_price_years(
        all_series(spark, tables), _read_price_exceptions(spark, tables)
    )
    return pricing.monthly_unit_prices(series)


def unpriced_items(spark: SparkSession, tables: str) -> DataFrame:
    """List planned items that have no price and suggest an earlier year as a fallback."""
    priced = pricing.attach_prices(
        planned_series(spark, tables), _read_price_exceptions(spark, tables)
    )
    return pricing.unpriced_items(priced)


def inventory_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Compute economic order quantities and reorder points, forecasting with the planner's smoothing weights."""
    return inventory.plan_with_weights(
        planned_series(spark, tables), _read_price_exceptions(spark, tables)
    )


def inventory_policy_scenarios(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ``inventory_plan`` under each policy in ``planning_policies`` for comparison."""
    priced = pricing.attach_prices(
        planned_series(spark, tables), _read_price_exceptions(spark, tables)
    )
    demand = inventory.annual_demand(
        holt_winters_forecast(priced, weights=SmoothingWeights())
    )
    return inventory.policy_scenarios(
        demand, read_table(spark, tables, "planning_policies")
    )


def stock_policy_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Simulate ``inventory_plan`` on historical daily sales and return orders, stockouts and stock levels."""
    return simulate_policy(
        checkpoint(inventory_plan(spark, tables)),
        read_table(spark, tables, "ledger_lines"),
    )


def safety_stock_review(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the safety stock shortfall of ``inventory_plan`` against a 95% cycle service level."""
    return inventory.safety_stock_review(
        holt_winters_fit(planned_series(spark, tables), SmoothingWeights())
    )


def revenue_outlook(spark: SparkSession, tables: str) -> DataFrame:
    """Return company-wide monthly pieces and revenue: actuals to date and next year's projection."""
    series = planned_series(spark, tables, Calendar().through_plan_year())
    return outlook.revenue_outlook(series, _read_price_exceptions(spark, tables))


def _read_price_exceptions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "price_exceptions")
