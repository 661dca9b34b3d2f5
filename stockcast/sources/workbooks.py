"""Read ledger workbooks from a directory, restore them to a directory, and decode them.

Workbooks are represented as rows of ``(source_file, received_at, content)``, whether they come from
a directory or from an archive table, so every job accepts either source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.cluster import force_evaluation, task_count
from stockcast.settings import IN_PROGRESS_SUFFIXES
from stockcast.sources.folders import (
    lists_ascii_only,
    resolve_task_filesystem,
    qualify_path,
)
from stockcast.sources.overlooked import FILE_SCHEMA, SparkIgnoredFiles
from stockcast.sources.xlsx import first_sheet_rows

# Sheet rows are 1-based. Row 0 is a placeholder for the file, so files without rows still appear in the output.
FILE_ROW = 0
ROWS_PER_BLOCK = 2_000
_SPLITS_PER_TASK = 8

_SHEET_ROWS = "array<struct<row_idx int, cells array<string>>>"
BLOCK_SCHEMA = (
    "source_file string, received_at timestamp_ntz, error string, "
    f"top_rows {_SHEET_ROWS}, rows {_SHEET_ROWS}"
)
# File names that are invalid or would not be read back. They are restored percent-encoded between markers.
_UNUSABLE_NAME = re.compile(r"\A(?:%%|\.{0,2}\Z)|[/:\x00]|\.crc\Z")
_ENCODED_MARK = "%%"


def list_workbooks(
    spark: SparkSession, folder: str, unfinished: Sequence[str] = IN_PROGRESS_SUFFIXES
) -> DataFrame:
    """List the path, modification time and length of each file ``read_workbooks`` reads, without opening it."""
    ignored_files = _ignored_files(spark, folder, unfinished)
    visible_df = (
        spark.read.format("binaryFile")
        .load(folder)
        .filter(ignored_files.left_to_spark())
    )
    return visible_df.drop("content").union(ignored_files.listing(spark))


def read_workbooks(
    spark: SparkSession, folder: str, unfinished: Sequence[str] = IN_PROGRESS_SUFFIXES
) -> DataFrame:
    """Read all files in a directory, including empty and hidden ones, except those with an ``unfinished`` suffix."""
    ignored_files = _ignored_files(spark, folder, unfinished)
    visible_df = (
        spark.read.format("binaryFile")
        .load(folder)
        .filter(ignored_files.left_to_spark())
    )
    # By default, Spark launches a task, and later writes a file, for every few dozen small workbooks.
    # It lists them largest first, so a second wave of tasks balances the skew in the first.
    num_partitions = max(
        2 * task_count(spark), visible_df.rdd.getNumPartitions() // _SPLITS_PER_TASK
    )
    return _as_workbooks(
        visible_df.coalesce(num_partitions).union(ignored_files.read(spark))
    )


def read_workbook_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    unfinished: Sequence[str] = IN_PROGRESS_SUFFIXES,
) -> DataFrame:
    """Stream files as they land in a directory, selecting the same files as ``read_workbooks``."""
    ignored_files = _ignored_files(spark, folder, unfinished)
    # An in-progress upload may be renamed after it is listed but before it is filtered out.
    options = file_stream_options(files_per_batch) | {"ignoreMissingFiles": "true"}
    visible_df = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .options(**options)
        .load(folder)
    )
    return _as_workbooks(
        visible_df.filter(ignored_files.left_to_spark()).union(
            ignored_files.watch(spark)
        )
    )


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file source options that never skip old files; Spark's default ``maxFileAge`` is one week."""
    batch_options = (
        {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    )
    return {"maxFileAge": "36500d", **batch_options}


def restore_workbooks(archive_df: DataFrame, folder: str) -> None:
    """Write archived workbooks back to files from the executors. Task retries are idempotent."""
    folder = qualify_path(archive_df.sparkSession, folder)
    file_system, path = resolve_task_filesystem(folder)
    file_system.create_dir(path)
    write_partition = partial(_write_files, folder=folder)
    force_evaluation(
        archive_df.select("source_file", "content").mapInArrow(
            write_partition, "source_file string"
        )
    )


def decode_workbooks(workbooks: DataFrame, top_rows: int = 0) -> DataFrame:
    """Decode the first sheet of each workbook into blocks of rows, without a shuffle.

    Every block also includes the sheet's first ``top_rows`` rows, so it can be parsed against its
    header without a join. A file's first block starts with ``FILE_ROW``. An unreadable file has
    only that row, and an ``error``.
    """
    files_df = workbooks.select("source_file", "received_at", "content")
    return files_df.mapInArrow(partial(_decode_files, top_rows=top_rows), BLOCK_SCHEMA)


def cell_grid(blocks_df: DataFrame) -> DataFrame:
    """Explode decoded blocks into one row per sheet row: ``(source_file, row_idx, cells)``."""
    return blocks_df.select("source_file", F.inline("rows")).filter(
        f"row_idx != {FILE_ROW}"
    )


def unreadable_files(blocks_df: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with their error messages."""
    return blocks_df.filter("error IS NOT NULL").select("source_file", "error")


def _ignored_files(
    spark: SparkSession, folder: str, unfinished: Sequence[str]
) -> SparkIgnoredFiles:
    return SparkIgnoredFiles(
        qualify_path(spark, folder), lists_ascii_only(spark, folder), unfinished
    )


def _as_workbooks(files: DataFrame) -> DataFrame:
    file_name = F.substring_index("path", "/", -1)
    encoded_pattern = rf"\A{_ENCODED_MARK}(.*){_ENCODED_MARK}\z"
    decoded_name = F.try_url_decode(F.regexp_extract(file_name, encoded_pattern, 1))
    return files.select(
        F.coalesce(
            F.when(file_name.rlike(encoded_pattern), decoded_name), file_name
        ).alias("source_file"),
        F.expr("CAST(modificationTime AS timestamp_ntz) AS received_at"),
        "content",
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_task_filesystem(folder)
    for batch in batches:
        for file_name, content in zip(
            batch["source_file"].to_pylist(), batch["content"]
        ):
            if _UNUSABLE_NAME.search(file_name) or file_name.endswith(
                IN_PROGRESS_SUFFIXES
            ):
                file_name = _ENCODED_MARK + quote(file_name, safe="") + _ENCODED_MARK
            with file_system.open_output_stream(
                f"{path}/{file_name}", compression=None
            ) as file:
                file.write(content.as_buffer())
        yield batch.select(["source_file"])


def _decode_files(
    batches: Iterator[pa.RecordBatch], top_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, content in enumerate(batch["content"]):
            file_info = batch.slice(index, 1).drop_columns("content")
            try:
                # Decode the whole file before yielding, so a partially corrupt file emits no data rows.
                blocks = list(_sheet_blocks(file_info, content.as_py(), top_rows))
            except MemoryError:
                raise
            except Exception as error:
                blocks = [
                    _build_block(
                        file_info,
                        [],
                        [(FILE_ROW, None)],
                        f"{type(error).__name__}: {error}",
                    )
                ]
            yield from blocks


def _sheet_blocks(
    file_info: pa.RecordBatch, content: bytes, top_rows: int
) -> Iterator[pa.RecordBatch]:
    sheet_rows = first_sheet_rows(content)
    header_rows = list(islice(sheet_rows, top_rows))
    remaining_rows = chain([(FILE_ROW, None)], header_rows, sheet_rows)
    while rows := list(islice(remaining_rows, ROWS_PER_BLOCK)):
        yield _build_block(file_info, header_rows, rows)


def _build_block(
    file_info: pa.RecordBatch, header_rows: list, rows: list, error: str | None = None
) -> pa.RecordBatch:
    rows_type = pa.list_(
        pa.struct([("row_idx", pa.int32()), ("cells", pa.list_(pa.string()))])
    )
    return pa.record_batch(
        {
            "source_file": file_info["source_file"],
            "received_at": file_info["received_at"],
            "error": pa.array([error], pa.string()),
            "top_rows": pa.array([header_rows], rows_type),
            "rows": pa.array([rows], rows_type),
        }
    )
