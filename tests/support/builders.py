"""Test data builders for sales records, time series, Parquet tables and Excel workbooks."""

import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockcast.sources.tables import SCHEMAS

HEADER = ["DATE", "ITEM DESCRIPTION", "PACK", "CS", "PC", "AMT", "DEPARTMENT"]
SEASONAL_PATTERN = [-30, -20, -10, 0, 10, 20, 30, 20, 10, 0, -10, -20]

# Five years of monthly demand with known expected results.
SERIES_BY_PATTERN = {
    "zero": [0] * 60,
    "constant": [205] * 60,
    "line": [100 + 2 * t for t in range(60)],
    "seasonal": [100 + 2 * t + SEASONAL_PATTERN[t % 12] for t in range(60)],
    "curve": [t * t for t in range(60)],
    "falling": [300 - 6 * t for t in range(60)],
    "stops": [10] * 48 + [0] * 12,
    "half zero": [10] * 48 + [0, 20] * 6,
    "jump": [100] * 48 + [200] * 12,
    "23 months": [0] * 37 + [7 + t % 5 for t in range(23)],
    "24 months": [0] * 36 + [7 + t % 5 for t in range(24)],
    "31 months": [0] * 29 + [-3.5] + [40 + t % 7 for t in range(30)],
}

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_row_numbers = count(1)


def month_from_offset(offset: int) -> date:
    """Return the first day of the month ``offset`` months after January 2016."""
    return date(2016 + offset // 12, offset % 12 + 1, 1)


def make_sale(item, sold_at, pieces, amount, **overrides) -> dict:
    """Build a ``ledger_lines`` row. Timestamps may be passed as ISO 8601 strings."""
    sold_at = datetime.fromisoformat(str(sold_at))
    row = {
        "item": item,
        "sold_at": sold_at,
        "description": f"NAME OF {item}",
        "pack_size": 12,
        "cases": None,
        "pieces": pieces,
        "amount": Decimal(str(amount)),
        "source_file": f"depot {sold_at.year}.xlsx",
        "row_idx": next(_row_numbers),
        "received_at": sold_at + timedelta(days=2),
    } | overrides
    return row | {"received_at": datetime.fromisoformat(str(row["received_at"]))}


def make_monthly_sales(item: str, monthly_pieces: list, price: int = 10) -> list[dict]:
    """Build one sales row per month, starting in January 2016."""
    return [
        make_sale(item, month_from_offset(offset), pieces, pieces * price)
        for offset, pieces in enumerate(monthly_pieces)
    ]


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows: list, schema: str):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def make_series_df(spark, pieces_by_item: dict):
    rows = [
        (item, month_from_offset(0), pieces) for item, pieces in pieces_by_item.items()
    ]
    return make_df(spark, rows, "item string, first_month date, pieces array<double>")


def write_tables(folder: Path, **rows_by_table: list) -> str:
    """Write all input tables as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), name),
            folder / f"{name}.parquet",
        )
    return str(folder)


def workbook(rows: list | dict) -> bytes:
    """Build an XLSX workbook of text cells from a list of rows or a dict keyed by row number."""
    rows_by_number = rows if isinstance(rows, dict) else dict(enumerate(rows, 1))
    return make_raw_workbook(
        "".join(
            f'<row r="{row_number}">{"".join(map(_text_cell_xml, cells))}</row>'
            for row_number, cells in sorted(rows_by_number.items())
        )
    )


def make_raw_workbook(
    sheet_data: str, strings: str = "", formats=(), from_1904: bool = False
) -> bytes:
    """Build an XLSX workbook from raw sheet XML.

    Style ``n`` uses the n-th entry of ``formats`` (1-based), either a number format ID or a format code.
    The ledger is the first tab but is stored as ``sheet2.xml``, after a draft sheet.
    """
    format_ids = [
        164 + i if isinstance(code, str) else code for i, code in enumerate(formats)
    ]
    custom_formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in zip(format_ids, formats)
        if isinstance(code, str)
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in [0, *format_ids]
    )
    parts = {
        "_rels/.rels": _relationships_xml(book=("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            draft=("worksheet", "worksheets/sheet1.xml"),
            ledger=("worksheet", "/xl/worksheets/sheet2.xml"),
            styles=("styles", "styles.xml"),
            strings=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{from_1904:d}"/>'
            '<sheets><sheet name="Ledger" sheetId="2" r:id="ledger"/>'
            '<sheet name="Draft" sheetId="1" r:id="draft"/></sheets></workbook>'
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{custom_formats_xml}</numFmts>'
            f"<cellXfs>{styles_xml}</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings}</sst>',
        "xl/worksheets/sheet1.xml": _worksheet_xml(
            f"<row>{_text_cell_xml('draft')}</row>"
        ),
        "xl/worksheets/sheet2.xml": _worksheet_xml(sheet_data),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _text_cell_xml(text: str | None) -> str:
    if text is None:
        return "<c/>"
    escaped_text = escape(text, {"\r": "&#13;"})
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escaped_text}</t></is></c>'


def _worksheet_xml(sheet_data: str) -> str:
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'


def _relationships_xml(**targets: tuple[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships}</Relationships>'
