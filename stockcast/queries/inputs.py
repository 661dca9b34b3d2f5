"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.cluster import new_scratch_path, spread
from stockcast.operators.cleaning import validate_sheets, clean_lines
from stockcast.operators.items import canonicalize_description_stats, description_stats
from stockcast.operators.panel import demand_series, unpack_series
from stockcast.operators.relational import exclude_items
from stockcast.settings import Calendar
from stockcast.sources.tables import read_table
from stockcast.sources.workbooks import restore_workbooks


def archived_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Read and repartition the workbook archive, since decoding a file costs far more than shuffling it."""
    return spread(read_table(spark, tables, "ledger_workbooks"), "source_file")


def lines_to_export(spark: SparkSession, tables: str) -> DataFrame:
    """Read and repartition the stored lines so that the export uses all cores."""
    return spread(read_table(spark, tables, "ledger_lines"), "source_file", "row_idx")


def workbook_folder(spark: SparkSession, tables: str) -> str:
    """Restore the archived workbooks to a new scratch folder and return its path."""
    folder = new_scratch_path(spark, "workbooks")
    restore_workbooks(archived_workbooks(spark, tables), folder)
    return folder


def sheet_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return cleaned lines from the decoded sheets, keeping the raw descriptions."""
    return clean_lines(validate_sheets(read_table(spark, tables, "ledger_cells")))


def sheet_description_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-description statistics for the decoded sheets after alias mapping."""
    raw_stats = description_stats(sheet_lines(spark, tables))
    return canonicalize_description_stats(
        raw_stats, read_table(spark, tables, "item_aliases")
    )


def all_series(
    spark: SparkSession, tables: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Build the demand series for every item in the stored lines."""
    return demand_series(read_table(spark, tables, "ledger_lines"), calendar)


def full_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Explode ``all_series`` into one row per item and month."""
    return unpack_series(all_series(spark, tables))


def planned_series(
    spark: SparkSession, tables: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return the demand series to forecast, filtering out excluded items."""
    excluded = read_table(spark, tables, "excluded_items")
    return exclude_items(all_series(spark, tables, calendar), excluded)
