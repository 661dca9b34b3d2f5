"""Parse cell text from the first sheet of an ``.xlsx`` file (ECMA-376). Runs inside Spark tasks."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from string import digits
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

# Number format IDs that the standard reserves for dates and times, including East Asian formats.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
# Quoted text, escaped or padding characters, and brackets other than elapsed time such as [h].
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_DATE_FIELD = re.compile("[ymdhs]", re.IGNORECASE)
# Escape sequences for characters that XML cannot represent, such as _x000D_. Surrogates are left escaped.
_ESCAPED_CHARACTER = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_CHUNK_BYTES = 1 << 16


def first_sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the row number and cells of each non-empty row. Raise an exception if the file is corrupt."""
    with ZipFile(io.BytesIO(content)) as package:
        book_part = (
            _find_part_by_type(_relations(package, ""), "officeDocument")
            or "xl/workbook.xml"
        )
        book = fromstring(package.read(book_part))
        relationships = _relations(package, book_part)
        sheet = book.find("{*}sheets/{*}sheet")
        [sheet_rel_id] = [
            value for name, value in sheet.items() if name.endswith("}id")
        ]
        decoder = _CellDecoder(package, book, relationships)

        row_number = 0
        for row in _iter_children(
            package, relationships[sheet_rel_id][1], "*/{*}sheetData"
        ):
            row_number = int(row.get("r", row_number + 1))
            if not 1 <= row_number <= _MAX_ROWS:
                raise ValueError(f"Row {row_number} lies outside the sheet")
            if cells := decoder.cells(row):
                yield row_number, cells


class _CellDecoder:
    """Decodes cells to text using a workbook's shared strings, styles and date system."""

    def __init__(self, package: ZipFile, book: Element, relationships: dict) -> None:
        namespace = book.tag.removesuffix("workbook")
        self._cell, self._value, self._inline, self._run, self._text = (
            namespace + tag for tag in ("c", "v", "is", "r", "t")
        )
        properties = book.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        styles_part = _find_part_by_type(relationships, "styles")
        self._date_styles = (
            _date_styles(fromstring(package.read(styles_part)))
            if styles_part
            else set()
        )
        strings_part = _find_part_by_type(relationships, "sharedStrings")
        self._strings = list(
            map(
                self._joined_runs,
                _iter_children(package, strings_part, "*") if strings_part else (),
            )
        )
        self._column_number = cache(_column_number)

    def cells(self, row: Element) -> list[str | None]:
        """Return the cell text from column A to the last non-empty cell, with None for empty cells."""
        text_by_column, column = {}, 0
        for cell in row.findall(self._cell):
            address = cell.get("r")
            column = (
                self._column_number(address.rstrip(digits)) if address else column + 1
            )
            if text := self._cell_text(cell):
                text_by_column[column] = text
        return list(
            map(text_by_column.get, range(1, max(text_by_column, default=0) + 1))
        )

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t")
        if cell_type == "inlineStr":
            inline = cell.find(self._inline)
            return None if inline is None else self._joined_runs(inline)
        value = cell.findtext(self._value)
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "str":
            return _unescape(value)
        if cell_type == "b":
            return "TRUE" if value in ("1", "true") else "FALSE"
        try:
            if cell_type == "d":
                return _format_timestamp(
                    datetime.fromisoformat(value).replace(tzinfo=None)
                )
            if cell.get("s", "0") in self._date_styles:
                return _format_timestamp(self._serial_date(float(value)))
        except (ValueError, OverflowError):
            pass  # Invalid date: return the raw value so cleaning rejects it instead of the whole file.
        return value

    def _serial_date(self, days: float) -> datetime:
        if self._from_1904:
            return datetime(1904, 1, 1) + timedelta(days)
        # The 1900 date system wrongly treats 1900 as a leap year: serial 60 is the nonexistent 29 February.
        return datetime(1899, 12, 31 if 0 < days < 60 else 30) + timedelta(days)

    def _joined_runs(self, string_element: Element) -> str:
        text = string_element.findtext(self._text, "")
        for run in string_element.findall(self._run):
            text += run.findtext(self._text, "")
        return _unescape(text)


def _relations(package: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    if rels_path not in package.namelist():
        return {}
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in fromstring(package.read(rels_path))
    }


def _find_part_by_type(
    relationships: dict[str, tuple[str, str]], part_type: str
) -> str | None:
    return next(
        (part for rel_type, part in relationships.values() if rel_type == part_type),
        None,
    )


def _iter_children(package: ZipFile, part: str, parent_path: str) -> Iterator[Element]:
    """Stream an element's children to avoid holding a large part's full XML tree in memory."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with package.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            if (parent := document.find(parent_path)) is not None:
                # The last child may still be incomplete.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _date_styles(styles: Element) -> set[str]:
    is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_tokens = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.get("numFmtId"))] = bool(
            _DATE_FIELD.search(format_tokens)
        )
    return {
        str(index)
        for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"Column {letters} lies outside the sheet")
    return number


def _format_timestamp(timestamp: datetime) -> str:
    return (timestamp + timedelta(milliseconds=500)).isoformat(" ", "seconds")


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
