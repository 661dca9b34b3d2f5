"""Monthly demand per item, in three representations.

* A *rollup* has a row for each item and month that had sales.
* A *panel* has a row for each item and month of the calendar, with missing months zero-filled.
* A *series* table holds the same data as one row per item: ``first_month`` and the arrays ``pieces``
  and ``amounts``. The forecasting models use this representation.

Lines are partially aggregated per item before any shuffle, so even an item with a third of all lines
causes no skew. Series are partitioned by item, and downstream aggregations and windows by item reuse
that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.cluster import task_count
from stockcast.functions.months import calendar_parts, month_period, month_start
from stockcast.functions.numbers import MONEY_TOTAL_TYPE, net_quantity_sql, sales_totals
from stockcast.settings import MONTHS_PER_YEAR, Calendar


def monthly_rollup(lines: DataFrame) -> DataFrame:
    """Count ``lines`` and sum ``pieces`` and ``amount`` per item and month of sale."""
    grouped = lines.groupBy("item", month_period("sold_at").alias("year_month"))
    return grouped.agg(F.expr("count(*) AS lines"), *sales_totals())


def add_rollups(stacked: DataFrame) -> DataFrame:
    """Re-aggregate a union of rollups into a single rollup."""
    grouped = stacked.groupBy("item", "year_month")
    return grouped.agg(F.expr("sum(lines) AS lines"), *sales_totals())


def with_calendar_parts(monthly: DataFrame) -> DataFrame:
    """Insert ``year`` and ``month`` after ``item`` and ``year_month``."""
    measures = [name for name in monthly.columns if name not in ("item", "year_month")]
    return monthly.select(
        "item", "year_month", *calendar_parts("year_month"), *measures
    )


def pack_series(
    df: DataFrame, calendar: Calendar = Calendar(), time: str = "year_month"
) -> DataFrame:
    """Aggregate ``pieces`` and ``amount`` into series. Items sold only outside the calendar get all zeros.

    Aggregating to one row per item and year, with a sum per month, shuffles a twelfth of the rows
    of a rollup and zero-fills missing months.
    """
    sales = df.selectExpr(
        "item", f"year({time}) AS year", f"month({time}) AS month", "pieces", "amount"
    )
    month_filters = [f"month = {month}" for month in range(1, MONTHS_PER_YEAR + 1)]
    pieces_sql = ", ".join(
        net_quantity_sql("pieces", condition) for condition in month_filters
    )
    amounts_sql = ", ".join(
        f"coalesce(sum(amount) FILTER (WHERE {condition}), 0)"
        for condition in month_filters
    )
    return (
        sales.groupBy("item", "year")
        .agg(
            F.expr(f"array({pieces_sql}) AS pieces"),
            F.expr(f"array({amounts_sql}) AS amounts"),
        )
        .repartition(task_count(df.sparkSession), "item")
        .groupBy("item")
        .agg(
            F.expr(f"DATE '{calendar.first_month}' AS first_month"),
            _zero_fill("pieces", calendar),
            _zero_fill("amounts", calendar),
        )
    )


def unpack_series(series: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode series into a panel, repeating ``passthrough_cols`` for every month."""
    exploded = series.selectExpr(
        "item",
        "first_month",
        "amounts",
        *passthrough_cols,
        "posexplode_outer(pieces) AS (position, pieces)",
    )
    return exploded.selectExpr(
        "item",
        "add_months(first_month, position) AS year_month",
        "pieces",
        f"CAST(get(amounts, position) AS {MONEY_TOTAL_TYPE}) AS amount",
        *passthrough_cols,
    )


def demand_series(lines: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Build the demand series for every item that has a sales line."""
    return pack_series(lines, calendar, time="sold_at")


def densify_monthly(lines: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Build a panel from sales lines. Sales outside the calendar are excluded, but their items are kept."""
    return with_calendar_parts(unpack_series(demand_series(lines, calendar)))


def month_spine(
    df: DataFrame, start_month: Column | str, end_month: Column | str
) -> DataFrame:
    """Repeat each row for every ``year_month`` from ``start_month`` to ``end_month``, inclusive."""
    offsets = F.sequence(F.lit(0), F.months_between(end_month, start_month).cast("int"))
    exploded = df.select("*", F.explode(offsets).alias("_offset"))
    return exploded.withColumn("year_month", F.add_months(start_month, "_offset")).drop(
        "_offset"
    )


def calendar_spine(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Repeat each row for every ``year_month`` of the calendar."""
    start_month = month_start(F.lit(calendar.first_year), F.lit(1))
    return month_spine(df, start_month, F.add_months(start_month, calendar.months - 1))


def resample_monthly(monthly: DataFrame) -> DataFrame:
    """Zero-fill each item's monthly ``pieces`` between its first and last sale, independent of the calendar."""
    next_sale_month = "lead(year_month) OVER (PARTITION BY item ORDER BY year_month)"
    intervals = monthly.selectExpr(
        "item",
        "pieces",
        "year_month AS sold_in",
        f"coalesce(add_months({next_sale_month}, -1), year_month) AS quiet_until",
    )
    return month_spine(intervals, "sold_in", "quiet_until").selectExpr(
        "item", "year_month", "if(year_month = sold_in, pieces, 0D) AS pieces"
    )


def _zero_fill(measure: str, calendar: Calendar) -> Column:
    """Concatenate an item's yearly arrays in calendar order, zero-filling years without sales."""
    yearly_arrays = (
        f"coalesce(first({measure}) FILTER (WHERE year = {year}), array_repeat(0, {MONTHS_PER_YEAR}))"
        for year in range(calendar.first_year, calendar.last_year + 1)
    )
    return F.expr(f"concat({', '.join(yearly_arrays)}) AS {measure}")
