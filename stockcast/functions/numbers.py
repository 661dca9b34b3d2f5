"""Rounding and aggregation helpers that keep all reports consistent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sum monetary amounts as decimals so totals do not depend on row order.
MONEY_TOTAL_TYPE = "decimal(28,2)"
# Floating-point error tolerance, relative to the sum of absolute values. Whole and half units sum exactly.
QUANTITY_TOLERANCE = 1e-14


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round half to even by scaling, rounding to the nearest integer and scaling back.

    Unlike ``round`` and ``bround``, this matches numpy for every double. The result is
    never negative zero.
    """
    scale = float(10**decimals)
    return F.rint(value * scale) / scale + 0.0


def round_to_long(value: Column | str) -> Column:
    """Round half to even and cast to long, returning null on overflow instead of raising."""
    return F.rint(value).try_cast("long")


def net_quantity_sql(column: str, where: str) -> str:
    """Build SQL for a quantity sum that is exactly 0 if no rows match or sales and returns cancel out."""
    total = f"sum({column}) FILTER (WHERE {where})"
    tolerance = f"sum(abs({column}) * {QUANTITY_TOLERANCE}) FILTER (WHERE {where})"
    return f"if(abs({total}) > {tolerance}, {total}, 0D)"


def sum_quantity(column: str = "pieces", where: str = "true") -> Column:
    """Sum a quantity over rows matching the SQL predicate ``where``, or return 0 if none match."""
    return F.expr(net_quantity_sql(column, where))


def sum_amount(column: str = "amount", where: str = "true") -> Column:
    """Sum a monetary amount over rows matching the SQL predicate ``where``, or return 0 if none match."""
    return F.expr(
        f"CAST(coalesce(sum({column}) FILTER (WHERE {where}), 0) AS {MONEY_TOTAL_TYPE})"
    )


def sales_totals() -> list[Column]:
    """Return aggregate expressions for total ``pieces`` and ``amount``."""
    return [sum_quantity().alias("pieces"), sum_amount().alias("amount")]
