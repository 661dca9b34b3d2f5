"""Unit prices: monthly revenue divided by pieces, taken from the latest month with nonzero pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.evaluation import evaluate_once
from stockcast.functions.stock import unit_price
from stockcast.operators.panel import unpack_series
from stockcast.settings import Calendar


def with_price_years(
    series: DataFrame, exceptions: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Add ``price_years``: the calendar's last year plus the item's in-range years from ``exceptions``."""
    exception_years = (
        exceptions.filter(
            f"price_year BETWEEN {calendar.first_year} AND {calendar.last_year}"
        )
        .groupBy("item")
        .agg(F.expr("collect_set(price_year) AS price_years"))
    )
    price_years = F.expr(
        f"array_append(coalesce(price_years, array()), {calendar.last_year})"
    )
    return series.join(exception_years, "item", "left").withColumn(
        "price_years", price_years
    )


def latest_unit_price(series: DataFrame, years_col: str | None = None) -> DataFrame:
    """Add ``price_month`` and ``unit_price``, restricted to the years in the array ``years_col`` if given.

    A month with revenue but no pieces has no price and is skipped. Both columns are null if no price exists.
    """
    is_eligible = (
        f"array_contains({years_col}, year(add_months(first_month, i)))"
        if years_col
        else "true"
    )
    latest_index = (
        f"array_max(transform(pieces, (y, i) -> if(y != 0 AND {is_eligible}, i, NULL)))"
    )
    price = unit_price(F.expr("get(amounts, latest)"), F.expr("get(pieces, latest)"))
    return evaluate_once(series, latest=latest_index).select(
        *series.columns,
        F.expr("add_months(first_month, latest) AS price_month"),
        price.alias("unit_price"),
    )


def attach_prices(
    series: DataFrame, exceptions: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Add the planning price to each series. Items without one are kept with a null price."""
    series_with_years = with_price_years(series, exceptions, calendar)
    return latest_unit_price(series_with_years, "price_years").drop("price_years")


def monthly_unit_prices(window: DataFrame) -> DataFrame:
    """Return each monthly price and its percentage change from the previous price.

    ``window`` is the output of ``with_price_years``. ``eligible`` flags the months that can supply
    the planning price, and ``chosen`` flags the month that was used.
    """
    panel = unpack_series(
        latest_unit_price(window, "price_years"), "price_years", "price_month"
    )
    price = unit_price(F.col("amount"), F.col("pieces"))
    priced = panel.filter("pieces != 0").withColumn("unit_price", price)
    previous_price = "lag(unit_price) OVER (PARTITION BY item ORDER BY year_month)"
    return priced.selectExpr(
        "item",
        "year_month",
        "unit_price",
        f"try_divide(100 * (unit_price - {previous_price}), abs({previous_price})) AS change_pct",
        "array_contains(price_years, year(year_month)) AS eligible",
        "year_month <=> price_month AS chosen",
    )


def unpriced_items(priced: DataFrame) -> DataFrame:
    """Return the items that ``attach_prices`` left unpriced, with a suggested year and fallback price."""
    unpriced = priced.filter("price_month IS NULL").drop("price_month", "unit_price")
    return latest_unit_price(unpriced).selectExpr(
        "item",
        "price_month AS last_month",
        "year(price_month) AS suggested_year",
        "unit_price AS fallback_price",
    )


def current_prices(monthly: DataFrame) -> DataFrame:
    """Return the latest price of each item in a rollup, regardless of year."""
    latest_sql = (
        "max(struct(year_month, pieces, amount)) FILTER (WHERE pieces != 0) AS latest"
    )
    return (
        monthly.groupBy("item")
        .agg(F.expr(latest_sql))
        .select(
            "item",
            F.expr("latest.year_month AS price_month"),
            unit_price(F.col("latest.amount"), F.col("latest.pieces")).alias(
                "unit_price"
            ),
        )
    )
