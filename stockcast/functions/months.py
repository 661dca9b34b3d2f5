"""Date arithmetic. Months are represented by their first day and are independent of time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The monthly run starts at this hour on the first day of the month.
RUN_HOUR = 6


def month_period(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp, "month")


def month_start(year: Column | str, month: Column | str) -> Column:
    """Return the first day of the given year and month."""
    return F.make_date(year, month, F.lit(1))


def month_label(month: Column | str) -> Column:
    """Format a month as ``yyyy-MM``, such as ``2021-01``."""
    return F.date_format(month, "yyyy-MM")


def calendar_parts(timestamp: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date or timestamp."""
    return [F.year(timestamp).alias("year"), F.month(timestamp).alias("month")]


def run_time(month: Column) -> Column:
    """Return the scheduled start time of the given month's run."""
    return month.cast("timestamp_ntz") + F.expr(f"INTERVAL {RUN_HOUR} HOURS")


def first_run_month(received_at: Column) -> Column:
    """Return the month of the first run that starts at or after ``received_at``."""
    shifted_time = received_at - F.expr(f"INTERVAL {RUN_HOUR} HOURS 1 MICROSECOND")
    return F.add_months(month_period(shifted_time), 1)
