"""Parse and validate raw ledger text into typed sales lines, recording a reason for each rejection.

Validation gives every row a ``verdict``: ``kept``, or the first rule it fails. Each file also has a
sentinel row, ``FILE_ROW``, whose verdict is its layout status. The clean lines, the quarantine and
the control totals are all derived from these validated rows, so they always reconcile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.numbers import sum_amount
from stockcast.functions.parsing import (
    parse_amount,
    parse_pack_size,
    parse_quantity,
    parse_sale_date,
)
from stockcast.functions.evaluation import evaluate_once
from stockcast.operators.layout import (
    crop_blocks,
    crop_to_header,
    locate_header,
    select_by_anchor,
)
from stockcast.settings import HeaderConfig
from stockcast.sources.workbooks import FILE_ROW, decode_workbooks

KEPT = "verdict = 'kept'"
# Totals, remarks and carried-forward balances lack a date or an amount. Dropping them is expected.
_INCOMPLETE_CONDITION = "verdict IN ('no_date', 'no_amount')"
_REJECTED_CONDITION = "verdict NOT IN ('kept', 'ok')"
# (verdict, failure condition, offending text), in evaluation order.
_VALIDATION_RULES = (
    ("no_date", "date_text IS NULL", "NULL"),
    ("no_amount", "amount_text IS NULL", "NULL"),
    ("bad_date", "sold_at IS NULL", "date_text"),
    ("bad_pack", "pack_size IS NULL", "pack_text"),
    ("bad_cases", "cases IS NULL AND cases_text IS NOT NULL", "cases_text"),
    ("bad_pieces", "pieces IS NULL AND pieces_text IS NOT NULL", "pieces_text"),
    ("bad_amount", "amount IS NULL", "amount_text"),
)


class LedgerError(ValueError):
    """Raised in strict mode when a file is unusable or a row is malformed."""


def validate_rows(raw_rows: DataFrame) -> DataFrame:
    """Parse the text columns of cropped rows and replace ``status`` with ``verdict`` and ``bad_text``."""
    parsed = evaluate_once(
        raw_rows,
        sold_at=parse_sale_date(F.col("date_text")),
        pack_size=parse_pack_size(F.col("pack_text")),
        cases=parse_quantity(F.col("cases_text")),
        pieces=parse_quantity(F.col("pieces_text")),
        amount=parse_amount(F.col("amount_text")),
    )
    verdict_cases = " ".join(
        f"WHEN {condition} THEN '{verdict}'"
        for verdict, condition, _ in _VALIDATION_RULES
    )
    bad_text_cases = " ".join(
        f"WHEN {condition} THEN {text}" for _, condition, text in _VALIDATION_RULES
    )
    return parsed.selectExpr(
        "* EXCEPT (date_text, pack_text, cases_text, pieces_text, amount_text, status)",
        f"CASE WHEN row_idx = {FILE_ROW} THEN status {verdict_cases} ELSE 'kept' END AS verdict",
        f"CASE {bad_text_cases} END AS bad_text",
    )


def validate_sheets(
    grid: DataFrame, header_config: HeaderConfig = HeaderConfig()
) -> DataFrame:
    """Validate every file and ledger row in a cell grid."""
    return validate_rows(
        select_by_anchor(
            crop_to_header(grid, locate_header(grid, header_config)), "status"
        )
    )


def decode_and_validate_workbooks(
    workbooks: DataFrame, header_config: HeaderConfig = HeaderConfig()
) -> DataFrame:
    """Decode and validate workbooks in one pass without a shuffle. Also supports streaming input."""
    cropped = crop_blocks(
        decode_workbooks(workbooks, header_config.probe_rows), header_config
    )
    validated = validate_rows(
        select_by_anchor(cropped, "status", "received_at", "error")
    )
    return validated.withColumn("bad_text", F.coalesce("error", "bad_text")).drop(
        "error"
    )


def clean_lines(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the typed sales lines that passed validation, including any ``extra_cols``."""
    sale_cols = ("sold_at", "description", "pack_size", "cases", "pieces", "amount")
    return impute_pieces(
        validated.filter(KEPT).select("source_file", "row_idx", *sale_cols, *extra_cols)
    )


def impute_pieces(lines: DataFrame) -> DataFrame:
    """Fill null pieces with pack size times cases. Existing values, including 0, are preserved."""
    return lines.withColumn("pieces", F.expr("coalesce(pieces, pack_size * cases)"))


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rejected files and rows with their reasons. ``fatal`` flags those needing a manual fix."""
    return validated.filter(_REJECTED_CONDITION).selectExpr(
        "source_file",
        "row_idx",
        "verdict AS reason",
        "bad_text",
        f"NOT {_INCOMPLETE_CONDITION} AS fatal",
    )


def fail_on_fatal(rejected: DataFrame) -> None:
    """Raise ``LedgerError`` for the first fatal row of ``rejected_rows``, if there is one."""
    fatal_row = rejected.filter("fatal").orderBy("source_file", "row_idx").first()
    if fatal_row is not None:
        location = "" if fatal_row.row_idx == FILE_ROW else f", row {fatal_row.row_idx}"
        detail = "" if fatal_row.bad_text is None else f" {fatal_row.bad_text!r}"
        raise LedgerError(
            f"{fatal_row.source_file}{location}: {fatal_row.reason}{detail}"
        )


def control_totals(validated: DataFrame) -> DataFrame:
    """Summarize each file's status, row counts and sales, and whether it passes strict validation."""
    is_malformed = f"row_idx != {FILE_ROW} AND {_REJECTED_CONDITION} AND NOT {_INCOMPLETE_CONDITION}"
    totals = validated.groupBy("source_file").agg(
        F.expr(f"max(verdict) FILTER (WHERE row_idx = {FILE_ROW}) AS status"),
        F.expr(f"count_if({KEPT}) AS kept"),
        F.expr(f"count_if({_INCOMPLETE_CONDITION}) AS incomplete"),
        F.expr(f"count_if({is_malformed}) AS malformed"),
        sum_amount(where=KEPT).alias("amount"),
        F.expr(f"min(sold_at) FILTER (WHERE {KEPT}) AS first_sale"),
        F.expr(f"max(sold_at) FILTER (WHERE {KEPT}) AS last_sale"),
    )
    return totals.selectExpr("*", "status = 'ok' AND malformed = 0 AS passes")
