"""Read and write portable CSV that round-trips without loss (RFC 4180, UTF-8)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockcast.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    is_complete,
    is_file,
    require_replaceable,
)
from stockcast.sources.tables import column_names

# Multiline CSV files are not splittable, so cap the file size to limit the input of each read task.
ROWS_PER_FILE = 2_000_000

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Without these two options, Spark drops a NUL next to a quote and normalizes line breaks within fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def export_csv(rows: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write a directory of CSV files, each with a header, overwriting any previous export.

    Nulls and empty strings are both written as empty fields. With ``order_by``, rows are globally
    sorted when the files are read in name order.
    """
    require_replaceable(rows.sparkSession, path)
    output_df = rows.orderBy(*order_by) if order_by else rows
    # The default timestamp format truncates to milliseconds. Casting to string preserves full precision.
    timestamp_casts = {
        name: rows[name].cast("string")
        for name, dtype in rows.dtypes
        if dtype == "timestamp_ntz"
    }
    output_df.withColumns(timestamp_casts).write.options(
        **_DIALECT,
        **SUCCESS_MARKER_OPTIONS,
        maxRecordsPerFile=ROWS_PER_FILE,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path, mode="overwrite")


def scan_csv(
    spark: SparkSession, path: str, schema: str | None = None, **options: str
) -> DataFrame:
    """Read a CSV file or a completed export, inferring types only if no ``schema`` is given.

    A header that does not match the schema, or a malformed row, fails the job that reads it.
    """
    if not (is_complete(spark, path) or is_file(spark, path)):
        raise FileNotFoundError(f"The CSV export {path} is missing or unfinished")
    return spark.read.options(**_DIALECT | {"enforceSchema": "false"} | options).csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        multiLine=True,
        mode="FAILFAST",
    )


def scan_edited_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like ``scan_csv``, but also handle the byte order mark and CRLF line endings written by spreadsheets."""
    header = spark.read.text(path, lineSep="\n").first()
    if header is None:
        return scan_csv(spark, path, schema)
    if header.value.strip("\ufeff\r").replace('"', "").split(",") != column_names(
        schema
    ):
        raise ValueError(f"{path} does not start with the header of {schema}")
    line_sep = "\r\n" if header.value.endswith("\r") else "\n"
    return scan_csv(spark, path, schema, enforceSchema="true", lineSep=line_sep)


def table_name(path: str) -> str:
    """Return the target table name for a CSV export: its base name without the ``.csv`` suffix."""
    return path.rstrip("/").rpartition("/")[2].removesuffix(".csv")
