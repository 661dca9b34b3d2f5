"""Read the files that Spark's built-in file source silently skips.

Spark skips empty files, names that start with ``_`` or ``.``, and non-ASCII names on a local disk
without a UTF-8 locale. These files are listed with PyArrow and read on the executors.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from stockcast.cluster import task_count
from stockcast.sources.folders import resolve_task_filesystem
from stockcast.sources.tables import empty_table

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LISTING = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)
_FILES_PER_TASK = 32


@dataclass(frozen=True)
class SparkIgnoredFiles:
    """Files that Spark skips in ``folder`` (a qualified path), except uploads with an ``unfinished`` suffix."""

    folder: str
    ascii_only: bool
    unfinished: Sequence[str]

    def left_to_spark(self) -> Column:
        """Return a filter for Spark's own scan that excludes in-progress uploads and files read by this class."""
        name = F.substring_index("path", "/", -1)
        uploading = F.exists(
            F.lit(list(self.unfinished)).cast("array<string>"),
            lambda suffix: name.endswith(suffix),
        )
        return (F.col("length") > 0) & ~name.rlike(self._hidden_name) & ~uploading

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return metadata for the ignored files: ``FILE_SCHEMA`` without the ``content`` column."""
        if not (files := self.list_files()):
            return empty_table(spark, FILE_SCHEMA).drop("content")
        return spark.createDataFrame(
            pa.Table.from_pylist(list(map(_file_metadata, files)), _LISTING)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the ignored files into a DataFrame with ``FILE_SCHEMA``."""
        if not (paths := [file.path for file in self.list_files()]):
            return empty_table(spark, FILE_SCHEMA)

        def load_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self.load(
                chain.from_iterable(batch["path"].to_pylist() for batch in batches)
            )

        num_tasks = min(len(paths), task_count(spark))
        return (
            spark.createDataFrame(pa.table({"path": paths}))
            .repartition(num_tasks)
            .mapInArrow(load_partition, FILE_SCHEMA)
        )

    def watch(self, spark: SparkSession) -> DataFrame:
        """Stream the ignored files as they arrive, with ``FILE_SCHEMA``."""
        spark.dataSource.register(_IgnoredFilesDataSource)
        return spark.readStream.format(_IgnoredFilesDataSource.name()).load(
            files=json.dumps(asdict(self))
        )

    def list_files(self) -> list[FileInfo]:
        fs, path = resolve_task_filesystem(self.folder)
        files = [
            entry for entry in fs.get_file_info(FileSelector(path)) if entry.is_file
        ]
        checksum_names = {f".{file.base_name}.crc" for file in files}
        return [
            file
            for file in files
            if (not file.size or re.search(self._hidden_name, file.base_name))
            and file.base_name not in checksum_names
            and not file.base_name.endswith(tuple(self.unfinished))
        ]

    def load(self, paths: Iterable[str]) -> Iterator[pa.RecordBatch]:
        fs, _ = resolve_task_filesystem(self.folder)
        for path in paths:
            metadata = pa.RecordBatch.from_pylist(
                [_file_metadata(fs.get_file_info(path))], _LISTING
            )
            # Non-hidden files were listed because they were empty. If one has content by now, Spark reads it.
            is_hidden = re.search(self._hidden_name, path.rpartition("/")[2])
            with fs.open_input_file(path) as file:
                yield metadata.append_column(
                    "content",
                    pa.array([file.read() if is_hidden else b""], pa.binary()),
                )

    @property
    def _hidden_name(self) -> str:
        return r"\A[_.]|\._COPYING_\Z" + (r"|[^\x00-\x7f]" if self.ascii_only else "")


class _IgnoredFilesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "stockcast_overlooked_files"

    def schema(self) -> str:
        return FILE_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _IgnoredFilesStreamReader(
            SparkIgnoredFiles(**json.loads(self.options["files"]))
        )


class _IgnoredFilesStreamReader(DataSourceStreamReader):
    """Stream reader whose offsets are file listings. Each micro-batch reads the paths added since its start offset."""

    def __init__(self, files: SparkIgnoredFiles) -> None:
        self._files = files

    def initialOffset(self) -> dict:
        return {"paths": []}

    def latestOffset(self) -> dict:
        return {"paths": sorted(file.path for file in self._files.list_files())}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        added = sorted(set(end["paths"]) - set(start["paths"]))
        return [
            InputPartition(added[i : i + _FILES_PER_TASK])
            for i in range(0, len(added) or 1, _FILES_PER_TASK)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self._files.load(partition.value)


def _file_metadata(file: FileInfo) -> dict:
    return {"path": file.path, "modificationTime": file.mtime, "length": file.size}
