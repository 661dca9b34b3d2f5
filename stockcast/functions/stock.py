"""Price and stock formulas. They work in doubles, keep negative demand and pass nulls on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.functions.numbers import round_half_even, round_to_long


def unit_price(amount: Column, quantity: Column) -> Column:
    """Return the price per unit, or null if the quantity is zero."""
    return F.try_divide(amount.cast("double"), quantity) + 0.0


def projected_revenue(demand: Column, price: Column) -> Column:
    """Return the revenue from annual demand at the given price."""
    return demand * price + 0.0


def average_daily_demand(demand: Column, weekdays: Column, holidays: Column) -> Column:
    """Return demand per working day in whole units, or null if the year has no working days."""
    working_days = weekdays.cast("long") - holidays
    return F.when(working_days > 0, round_to_long(F.try_divide(demand, working_days)))


def holding_cost(price: Column, rate: Column) -> Column:
    """Return the annual holding cost per unit."""
    return price * rate + 0.0


def order_cost(revenue: Column, rate: Column) -> Column:
    """Compute the cost per order as a share of annual revenue, rounded to whole currency units."""
    return round_half_even(revenue * rate)


def economic_order_quantity(
    demand: Column, order: Column, unit_holding_cost: Column
) -> Column:
    """Return the order size that minimizes annual cost (EOQ) to 2 decimal places, or null if undefined."""
    eoq_squared = F.try_divide(demand * 2.0 * order, unit_holding_cost)
    return F.when(eoq_squared >= 0, round_half_even(F.sqrt(eoq_squared), 2))


def reorder_point(
    daily_demand: Column, lead_days: Column, safety_days: Column
) -> Column:
    """Return the reorder point: lead-time demand plus safety stock."""
    demand_rate = daily_demand.cast("double")
    return demand_rate * lead_days + demand_rate * safety_days + 0.0
