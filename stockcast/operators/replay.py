"""Simulate a stock plan against historical sales to measure the resulting orders and stockouts."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.cluster import task_count
from stockcast.functions.matrices import ROWS_PER_CALL
from stockcast.functions.numbers import sum_quantity, round_to_long
from stockcast.settings import Calendar

_SIMULATION_METRICS = (
    "orders",
    "last_order",
    "demand",
    "lost_pieces",
    "short_days",
    "mean_stock",
    "end_stock",
    "on_order",
)


def simulate_policy(
    plan: DataFrame,
    lines: DataFrame,
    calendar: Calendar = Calendar(),
    lead_days: int = 30,
) -> DataFrame:
    """Simulate daily inventory over the calendar for every item that ``plan`` orders.

    Initial stock is ``rop`` plus one order. Each day, orders placed ``lead_days`` earlier arrive and net
    sales are deducted. Stock is floored at 0, and unmet demand counts as lost sales. Orders of
    ``order_size`` (``eoq`` rounded up) are then placed until stock plus open orders exceeds ``rop``.
    Sales are aggregated by day first, so each item is a single row of bounded size.
    """
    if lead_days < 1:
        raise ValueError("lead_days must be at least 1")
    first_day = F.lit(calendar.first_month)
    num_days = (date(calendar.plan_year, 1, 1) - calendar.first_month).days
    sales = lines.filter(
        F.year("sold_at").between(calendar.first_year, calendar.last_year)
    )
    daily = sales.groupBy("item", F.datediff("sold_at", first_day).alias("day")).agg(
        sum_quantity().alias("pieces")
    )
    by_item = daily.repartition(task_count(lines.sparkSession), "item").groupBy("item")
    histories = by_item.agg(F.expr("collect_list(struct(day, pieces)) AS history"))
    order_size_expr = F.expr(
        "if(rint(eoq) < eoq, rint(eoq) + 1, rint(eoq)) AS order_size"
    )
    policies = plan.filter("pieces > 0 AND eoq > 0").select(
        "item", "rop", order_size_expr
    )

    @F.arrow_udf(", ".join(f"{name} double" for name in _SIMULATION_METRICS))
    def simulate(history: pa.Array, rop: pa.Array, order_size: pa.Array) -> pa.Array:
        chunks = (
            slice(start, start + ROWS_PER_CALL)
            for start in range(0, len(rop), ROWS_PER_CALL)
        )
        return pa.concat_arrays(
            [
                _simulate_inventory(
                    _daily_demand_matrix(history[c], num_days),
                    rop[c].to_numpy(),
                    order_size[c].to_numpy(),
                    lead_days,
                )
                for c in chunks
            ]
        )

    results = policies.join(histories, "item", "left").withColumn(
        "run", simulate("history", "rop", "order_size")
    )
    count_cols = {
        name: round_to_long(name) for name in ("order_size", "orders", "on_order")
    }
    day_cols = {
        "last_order": first_day + F.col("last_order").cast("int"),
        "short_days": F.col("short_days").cast("int"),
    }
    return results.select(*policies.columns, "run.*").withColumns(count_cols | day_cols)


def _daily_demand_matrix(histories: pa.ListArray, num_days: int) -> np.ndarray:
    """Build a dense demand matrix with one row per day and one column per item."""
    sales = histories.flatten()
    item_indices = np.repeat(
        np.arange(len(histories)), histories.value_lengths().fill_null(0).to_numpy()
    )
    demand = np.zeros((num_days, len(histories)))
    demand[sales.field("day").to_numpy(), item_indices] = sales.field(
        "pieces"
    ).to_numpy()
    return demand


def _simulate_inventory(
    demand: np.ndarray, rop: np.ndarray, order_size: np.ndarray, lead_days: int
) -> pa.StructArray:
    stock = rop + order_size
    on_order, orders, lost_sales, stockout_days, stock_sum = np.zeros((5, len(rop)))
    last_order = np.full(len(rop), np.nan)
    in_transit = np.zeros((lead_days, len(rop)))
    for day, daily_demand in enumerate(demand):
        receipts = in_transit[day % lead_days]
        on_order -= receipts
        balance = stock + receipts - daily_demand
        stock = np.maximum(balance, 0)
        lost_sales += stock - balance
        stockout_days += balance < 0
        new_orders = np.maximum((rop - (stock + on_order)) // order_size + 1, 0)
        in_transit[day % lead_days] = new_orders * order_size
        on_order += new_orders * order_size
        orders += new_orders
        last_order[new_orders > 0] = day
        stock_sum += stock
    metrics = [
        orders,
        last_order,
        demand.sum(axis=0),
        lost_sales,
        stockout_days,
        stock_sum / len(demand),
        stock,
        on_order,
    ]
    return pa.StructArray.from_arrays(
        [pa.array(values, mask=np.isnan(values)) for values in metrics],
        _SIMULATION_METRICS,
    )
