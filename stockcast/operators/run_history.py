"""Point-in-time sales history for every monthly run, computed in a single job.

Lines are aggregated by the first run that includes them. Running totals of those aggregates are
forward-filled to produce every later run without rescanning the lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.months import first_run_month, run_time
from stockcast.functions.numbers import sales_totals, sum_amount, sum_quantity
from stockcast.operators.panel import month_spine
from stockcast.settings import Calendar


def with_first_run(lines: DataFrame) -> DataFrame:
    """Add ``run``: the month of the first run that includes the line."""
    return lines.withColumn("run", first_run_month(F.col("received_at")))


def due_runs(df: DataFrame, end_month: date | None = None) -> list[date]:
    """List every month from the earliest ``run`` in ``df`` to ``end_month`` (default: the latest ``run``)."""
    bounds = df.agg(
        F.min("run").alias("first"),
        (F.lit(end_month) if end_month else F.max("run")).alias("last"),
    )
    return [
        row.year_month
        for row in month_spine(
            bounds.filter("first <= last"), "first", "last"
        ).collect()
    ]


def arrival_totals(lines: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Aggregate each run's new lines by item and by file in one pass. ``per_item`` flags the item rows."""
    in_calendar = (
        f"year(sold_at) BETWEEN {calendar.first_year} AND {calendar.last_year}"
    )
    grouped = with_first_run(lines).groupingSets(
        [("item", "run"), ("source_file", "run")], "item", "source_file", "run"
    )
    return grouped.agg(
        F.expr("grouping(item) = 0 AS per_item"),
        F.expr("count(*) AS new_lines"),
        sum_quantity(where=in_calendar).alias("pieces"),
        sum_amount(where=in_calendar).alias("amount"),
    )


def history_by_run(totals: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Return the cumulative totals and best-selling item as of each of ``runs``, from ``arrival_totals``."""
    last_run = f"DATE '{max(runs)}'"
    arrivals = totals.filter(f"run <= {last_run}")
    file_counts = _cumulative_file_counts(arrivals.filter("NOT per_item"), last_run)
    sales = _cumulative_sales(arrivals.filter("per_item"), last_run)
    selected_runs = file_counts.join(sales, "year_month").filter(
        F.col("year_month").isin(*runs)
    )
    return selected_runs.select(
        run_time(F.col("year_month")).alias("run_at"), "*"
    ).drop("year_month")


def _cumulative_file_counts(arrivals: DataFrame, last_run: str) -> DataFrame:
    new_files = (
        arrivals.groupBy("source_file")
        .agg(F.min("run").alias("run"))
        .groupBy("run")
        .count()
    )
    exploded = month_spine(new_files, "run", F.expr(last_run))
    return exploded.groupBy("year_month").agg(F.sum("count").alias("files"))


def _cumulative_sales(increments: DataFrame, last_run: str) -> DataFrame:
    over_clause = "OVER (PARTITION BY item ORDER BY run)"
    running_totals = increments.selectExpr(
        "item",
        "run",
        "new_lines",
        f"sum(new_lines) {over_clause} AS lines",
        f"sum(pieces) {over_clause} AS pieces",
        f"sum(amount) {over_clause} AS amount",
        f"coalesce(add_months(lead(run) {over_clause}, -1), {last_run}) AS unchanged_until",
    )
    return (
        month_spine(running_totals, "run", "unchanged_until")
        .groupBy("year_month")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("count(*) AS item_count"),
            F.expr("sum(if(year_month = run, new_lines, 0)) AS new_lines"),
            *sales_totals(),
            F.expr("min(struct(-amount, item)).item AS top_item"),
        )
    )
