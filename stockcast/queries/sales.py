"""Queries on the stored sales lines: monthly aggregates, audits, exports and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.cluster import new_scratch_path
from stockcast.functions.numbers import sales_totals
from stockcast.operators import audit, panel
from stockcast.plans.outputs import LINES_CSV, OutputFolder
from stockcast.queries.inputs import lines_to_export
from stockcast.settings import Calendar
from stockcast.sources import staging
from stockcast.sources.tables import SCHEMAS, read_table


def monthly_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate line counts, pieces and revenue per item and month with sales, across all years."""
    return panel.with_calendar_parts(panel.monthly_rollup(_lines(spark, tables)))


def monthly_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Return pieces and revenue for every item and month in the calendar window, zero-filling gaps."""
    return panel.densify_monthly(_lines(spark, tables))


def resample_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Resample each item's pieces to monthly totals from its first to last sale, labeled by month end."""
    monthly = panel.resample_monthly(panel.monthly_rollup(_lines(spark, tables)))
    return monthly.selectExpr("item", "last_day(year_month) AS month_end", "pieces")


def window_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Return each item's sales before, within and after the calendar window."""
    return audit.window_reconciliation(_lines(spark, tables))


def quantity_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-item revenue from lines with missing or conflicting quantities, which distort demand and price."""
    return audit.quantity_gaps(_lines(spark, tables))


def overlapping_ledgers(spark: SparkSession, tables: str) -> DataFrame:
    """Find files that mostly duplicate earlier files, causing sales to be double-counted."""
    return audit.overlapping_ledgers(_lines(spark, tables))


def late_ledger_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the monthly figures restated by late-arriving ledgers."""
    return audit.late_restatements(_lines(spark, tables))


def export_lines_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Export the lines as CSV and read the export back."""
    folder = OutputFolder(spark, new_scratch_path(spark, "export"))
    folder.write(LINES_CSV, lines_to_export(spark, tables))
    return folder.read(LINES_CSV)


def stage_lines_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the lines by year, overwrite only the test year's partition, and return yearly control totals."""
    lines = _lines(spark, tables)
    path = new_scratch_path(spark, "lines")
    staging.stage_by_year(lines, path)
    staging.replace_years(lines.filter(f"year(sold_at) = {Calendar().last_year}"), path)
    staged = staging.read_staged(spark, path, f"{SCHEMAS['ledger_lines']}, year int")
    return staged.groupBy("year").agg(
        F.expr("count(*) AS lines"),
        F.expr("count(DISTINCT item) AS item_count"),
        F.expr("count_if(pieces IS NULL) AS null_pieces"),
        *sales_totals(),
        F.expr("min(sold_at) AS first_sale"),
        F.expr("max(sold_at) AS last_sale"),
    )


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ledger_lines")
