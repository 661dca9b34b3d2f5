"""Tests for workbook decoding. The corrupt files used here are synthetic."""

from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from stockcast.operators import cleaning
from stockcast.queries import catalog_sql, ingestion, ingestion_sql, runs
from stockcast.settings import HeaderConfig
from stockcast.sources import workbooks
from stockcast.sources.xlsx import first_sheet_rows
from tests.support.builders import HEADER, make_df, make_raw_workbook, workbook
from tests.support.compare import (
    assert_same_rows,
    index_by_key,
    result_of,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.odd_tables import SHEETS
from tests.support.workbook_lines import as_cell_tables, workbook_lines


def cells(row_xml: str, **workbook_kwargs) -> list:
    [(_, values)] = first_sheet_rows(
        make_raw_workbook(f"<row>{row_xml}</row>", **workbook_kwargs)
    )
    return values


def test_decodes_each_cell_type_to_text():
    shared_strings = (
        '<si><t xml:space="preserve"> padded\n</t></si>'
        "<si><r><t>two </t></r><r><t>runs</t></r><rPh><t>reading aid</t></rPh></si>"
    )
    row_xml = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c>'
        '<c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c>'
        '<c t="str"><f>A1</f><v>a_x000D_b_x005F_x000D_</v></c>'
        "<c><f>1+1</f><v>739.8000000000001</v></c><c><v>1E-3</v></c>"
        '<c t="e"><v>#REF!</v></c><c t="b"><v>1</v></c><c t="b"><v>0</v></c>'
        '<c t="d"><v>2020-01-05T10:00:00.6Z</v></c>'
    )
    assert cells(row_xml, strings=shared_strings) == [
        " padded\n",
        "two runs",
        "inline",
        "a\rb_x000D_",
        "739.8000000000001",
        "1E-3",
        None,
        "TRUE",
        "FALSE",
        "2020-01-05 10:00:01",
    ]


@pytest.mark.parametrize(
    ("number_format", "stored", "from_1904", "expected"),
    [
        (14, "43835", False, "2020-01-05 00:00:00"),
        (14, "42373", True, "2020-01-05 00:00:00"),
        (22, "43835.54305555555", False, "2020-01-05 13:02:00"),
        (22, "43835.999999", False, "2020-01-06 00:00:00"),
        (14, "1", False, "1900-01-01 00:00:00"),
        (14, "61", False, "1900-03-01 00:00:00"),
        (14, "1e30", False, "1e30"),
        ("[$-409]dd\\-mmm\\-yyyy", "43835", False, "2020-01-05 00:00:00"),
        ("[h]", "43835", False, "2020-01-05 00:00:00"),
        (4, "43835", False, "43835"),
        ("General", "43835", False, "43835"),
        ('#,##0.00" due";[Red]\\-0\\d', "43835", False, "43835"),
    ],
)
def test_only_date_formats_convert_numbers_to_dates(
    number_format, stored, from_1904, expected
):
    row_xml = f'<c s="1"><v>{stored}</v></c>'
    assert cells(row_xml, formats=[number_format], from_1904=from_1904) == [expected]


def test_sparse_sheet_preserves_row_and_column_positions():
    sheet_xml = (
        '<row r="2"><c r="C2"><v>1</v></c><c r="AA2"><v>2</v></c><c r="AB2" s="0"/></row>'
        '<row r="5"><c t="inlineStr"><is><t/></is></c></row><row><c><v>3</v></c></row>'
    )
    assert list(first_sheet_rows(make_raw_workbook(sheet_xml))) == [
        (2, [None, None, "1", *[None] * 23, "2"]),
        (6, ["3"]),
    ]


def test_sheets_round_trip_regardless_of_file_name(spark, odd_tables):
    def normalize_cells(values: list) -> list:
        last_nonempty_idx = max(idx for idx, value in enumerate(values) if value)
        return [value or None for value in values[: last_nonempty_idx + 1]]

    expected = [
        {"source_file": name, "row_idx": row_idx, "cells": normalize_cells(values)}
        for name, rows in (SHEETS | {"twin.xlsx": SHEETS["doubled.xlsx"]}).items()
        for row_idx, values in rows.items()
    ]
    assert_same_rows(result_of(ingestion.scan_workbooks, spark, odd_tables), expected)


def test_partially_corrupt_file_is_reported_and_yields_no_rows(spark, tmp_path):
    valid_rows_xml = "<row><c><v>1</v></c></row>" * (workbooks.ROWS_PER_BLOCK + 1)
    (tmp_path / "broken.xlsx").write_bytes(
        make_raw_workbook(valid_rows_xml + "<row><c>")
    )
    (tmp_path / "notes.txt").write_text("not a workbook")
    (tmp_path / "año [1] 50%+.xlsx").write_bytes(workbook([["fine"]]))
    blocks = workbooks.decode_workbooks(workbooks.read_workbooks(spark, str(tmp_path)))
    assert workbooks.cell_grid(blocks).collect() == [("año [1] 50%+.xlsx", 1, ["fine"])]
    errors = dict(workbooks.unreadable_files(blocks).collect())
    assert (
        errors.keys() == {"broken.xlsx", "notes.txt"}
        and "BadZipFile" in errors["notes.txt"]
    )


def test_reads_non_ascii_file_names_under_ascii_locale(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "lists_ascii_only", lambda session, folder: True)
    archive = make_df(spark, [("año.xlsx", None, workbook([]))], "ledger_workbooks")
    workbooks.restore_workbooks(archive, str(tmp_path))
    assert (
        workbooks.read_workbooks(spark, str(tmp_path)).first().source_file == "año.xlsx"
    )

    (tmp_path / "niño.xlsx").write_bytes(workbook([]))
    (tmp_path / "plain.xlsx").write_bytes(workbook([]))
    assert collect_file_names(workbooks.read_workbooks(spark, str(tmp_path))) == [
        "año.xlsx",
        "niño.xlsx",
        "plain.xlsx",
    ]


def test_special_file_names_round_trip_through_restore(spark, tmp_path):
    names = ["", ".", "..", "_a", "_a=b", ".a", "a", ".a.crc"]
    names += ["a.part", "a._COPYING_", "a/b", "a:b", "%%a%%", "_metadata"]
    workbooks.restore_workbooks(
        make_df(spark, [(name, None, b"x") for name in names], "ledger_workbooks"),
        str(tmp_path),
    )
    assert collect_file_names(workbooks.read_workbooks(spark, str(tmp_path))) == sorted(
        names
    )


def collect_file_names(files_df) -> list[str]:
    return sorted(row.source_file for row in files_df.collect())


def test_header_applies_to_every_block_of_long_sheet(spark):
    num_rows = 2 * workbooks.ROWS_PER_BLOCK + 5
    header = ["DAY", *HEADER[1:]]
    content = workbook(
        [header, *[["2020-01-05", "SOAP", "6", "2", None, "1.50"]] * num_rows]
    )
    archive = make_df(spark, [("long.xlsx", None, content)], "ledger_workbooks")
    totals = cleaning.control_totals(
        cleaning.decode_and_validate_workbooks(archive, HeaderConfig(date="DAY"))
    ).first()
    assert (totals.status, totals.kept, totals.amount) == (
        "ok",
        num_rows,
        num_rows * Decimal("1.50"),
    )


def test_extraction_matches_sheet_query_cleaning_and_item_ids(spark, tables):
    expected = workbook_lines(spark, tables)
    assert_same_rows(result_of(runs.extract_and_transform, spark, tables), expected)


def test_control_totals_account_for_every_file_and_row(spark, tables):
    cell_tables = as_cell_tables(spark, tables)
    layouts = index_by_key(
        fetch_sql_rows(ingestion_sql.LOCATE_HEADER, cell_tables), "source_file"
    )
    rejected_rows = fetch_sql_rows(ingestion_sql.REJECTED_LEDGER_ROWS, cell_tables)
    rejected_counts = Counter(
        (row["source_file"], row["fatal"]) for row in rejected_rows if row["row_idx"]
    )
    valid_lines = defaultdict(list)
    for line in workbook_lines(spark, tables):
        valid_lines[line["source_file"]].append(line)

    def compute_expected_totals(name: str, content: bytes) -> dict:
        is_complete_zip = content[-22:].startswith(b"PK\x05\x06")
        status = (
            layouts.get(name, {"status": "no_header"})["status"]
            if is_complete_zip
            else "unreadable"
        )
        return {
            "source_file": name,
            "status": status,
            "kept": len(valid_lines[name]),
            "incomplete": rejected_counts[name, False],
            "malformed": rejected_counts[name, True],
            "amount": sum(
                (line["amount"] for line in valid_lines[name]), Decimal("0.00")
            ),
            "first_sale": min(
                (line["sold_at"] for line in valid_lines[name]), default=None
            ),
            "last_sale": max(
                (line["sold_at"] for line in valid_lines[name]), default=None
            ),
            "passes": status == "ok" and not rejected_counts[name, True],
        }

    files = pq.read_table(f"{tables}/ledger_workbooks.parquet").to_pylist()
    expected = [
        compute_expected_totals(file["source_file"], file["content"]) for file in files
    ]
    assert_same_rows(
        collect_rows(ingestion.validate_workbooks(spark, tables)), expected
    )


def test_union_ledger_sources_aggregates_by_description_and_month(spark, tables):
    sheet_lines_sql = f"""
        SELECT c.description, sold_at, pieces, amount FROM ({ingestion_sql.CLEAN_LEDGER_LINES})
        JOIN ({catalog_sql.CANONICALIZE_ITEMS}) c USING (source_file, row_idx)"""
    sources = {
        "workbook_lines": workbook_lines(spark, tables),
        "sheet_lines": fetch_sql_rows(sheet_lines_sql, tables),
        "stored_lines": fetch_sql_rows("FROM ledger_lines", tables),
    }
    monthly_totals = defaultdict(
        lambda: dict.fromkeys([*sources, "pieces", "amount"], 0)
    )
    for source, lines in sources.items():
        for line in lines:
            totals = monthly_totals[
                line["description"], line["sold_at"].date().replace(day=1)
            ]
            totals[source] += 1
            totals["pieces"] += line["pieces"] or 0
            totals["amount"] += line["amount"]
    expected = [
        {"description": d, "year_month": m} | sums
        for (d, m), sums in monthly_totals.items()
    ]
    assert_same_rows(
        collect_rows(ingestion.union_ledger_sources(spark, tables)), expected
    )


def test_strict_mode_error_names_first_invalid_file(spark, odd_tables):
    with pytest.raises(
        cleaning.LedgerError, match=r"early anchor\.xlsx: no_description"
    ):
        ingestion.rejected_ledger_rows(spark, odd_tables, strict=True)
