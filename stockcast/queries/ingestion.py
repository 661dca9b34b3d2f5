"""Ingestion queries that parse workbooks and decoded sheets into typed sales lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stockcast.cluster import new_scratch_path
from stockcast.operators import cleaning, layout
from stockcast.operators.combine import combined_history
from stockcast.plans.outputs import QUARANTINE, OutputSpec, OutputFolder
from stockcast.queries.inputs import archived_workbooks, sheet_lines, workbook_folder
from stockcast.sources import workbooks
from stockcast.sources.tables import read_table

log = logging.getLogger(__name__)

_DECODED = OutputSpec("decoded_sheets", workbooks.BLOCK_SCHEMA)
_UNREADABLE = OutputSpec("unreadable_files.csv", "source_file string, error string")


def scan_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Read the cell text from each workbook's first sheet, one row per non-empty sheet row.

    Unreadable files produce no rows. They are listed in a report, whose path is logged.
    """
    folder = OutputFolder(spark, new_scratch_path(spark, "scan"))
    files = workbooks.read_workbooks(spark, workbook_folder(spark, tables))
    folder.write(_DECODED, workbooks.decode_workbooks(files))
    blocks = folder.read(_DECODED)
    folder.write(_UNREADABLE, workbooks.unreadable_files(blocks))
    log.info("Unreadable workbooks are listed in %s", folder.path_of(_UNREADABLE))
    return workbooks.cell_grid(blocks)


def locate_header(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sheet's header row and anchor column positions, or the reason its layout is invalid."""
    return layout.locate_header(read_table(spark, tables, "ledger_cells")).drop(
        "last_stripe"
    )


def select_ledger_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Select the six ledger columns as raw strings from every row below a valid header."""
    grid = read_table(spark, tables, "ledger_cells")
    cropped = layout.crop_to_header(grid, layout.locate_header(grid))
    return layout.select_by_anchor(cropped.filter(f"row_idx != {workbooks.FILE_ROW}"))


def clean_ledger_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return valid sheet rows as typed sales lines, deriving missing pieces from cases."""
    return sheet_lines(spark, tables)


def rejected_ledger_rows(
    spark: SparkSession, tables: str, *, strict: bool = False
) -> DataFrame:
    """Quarantine the sheets and rows that fail validation so that clerks can correct them.

    With ``strict``, a fatal row raises ``LedgerError`` once the quarantine is written.
    """
    folder = OutputFolder(spark, new_scratch_path(spark, "rejected"))
    validated = cleaning.validate_sheets(read_table(spark, tables, "ledger_cells"))
    folder.write(QUARANTINE, cleaning.rejected_rows(validated))
    quarantine = folder.read(QUARANTINE)
    if strict:
        cleaning.fail_on_fatal(quarantine)
    return quarantine


def validate_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Report each workbook's status, row counts and control totals as a check before the monthly run."""
    return cleaning.control_totals(
        cleaning.decode_and_validate_workbooks(archived_workbooks(spark, tables))
    )


def union_ledger_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Union workbooks, sheets and stored lines into one monthly sales history per description."""
    workbook_rows = cleaning.decode_and_validate_workbooks(
        archived_workbooks(spark, tables)
    )
    raw_sources = {
        "workbook": cleaning.clean_lines(workbook_rows),
        "sheet": sheet_lines(spark, tables),
    }
    canonical_sources = {"stored": read_table(spark, tables, "ledger_lines")}
    return combined_history(
        raw_sources, canonical_sources, read_table(spark, tables, "item_aliases")
    )
