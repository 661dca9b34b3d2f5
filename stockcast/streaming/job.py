"""Shared file source and checkpointing logic for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockcast.cluster import configured, task_count
from stockcast.sources.tables import SCHEMAS
from stockcast.sources.workbooks import file_stream_options

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Enables the availableNow trigger even if one of the stream's sources does not support it natively.
_AVAILABLE_NOW_WRAPPER_CONF = "spark.sql.streaming.triggerAvailableNowWrapper.enabled"
_ORIGIN_COLUMN = "origin"


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they land in a directory, using the schema of an input table.

    Adds an ``origin`` column (file path and row index) that jobs use as a deduplication key.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **file_stream_options(files_per_batch)
    )
    return reader.parquet(folder).selectExpr(
        "*", f"struct(_metadata.file_path, _metadata.row_index) AS {_ORIGIN_COLUMN}"
    )


class StreamingJob(ABC):
    """Base class for jobs that store their tables and checkpoint in a single directory.

    No watermark is used, because late-arriving ledgers must never be dropped. The stored tables are
    the only state. Each update is labelled with its batch ID, so replaying a batch is idempotent.
    """

    # Columns the job reads; empty means all. Spark cannot prune the scan from inside foreachBatch.
    needed_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def start(self, stream_df: DataFrame, every: str) -> StreamingQuery:
        """Start a query that polls for new files at a trigger interval such as ``"5 minutes"``."""
        return self._resumable(stream_df).trigger(processingTime=every).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        # By default Spark runs one listing task per new file, which costs far more than reading small files.
        with (
            configured(self.spark, _LISTING_PARALLELISM_CONF, task_count(self.spark)),
            configured(self.spark, _AVAILABLE_NOW_WRAPPER_CONF, "true"),
        ):
            self._resumable(stream_df).trigger(
                availableNow=True
            ).start().awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def add_batch(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch. Reprocessing the same label is a no-op."""

    def _resumable(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.add_batch(_deduplicate_by_origin(batch_df), f"batch-{batch_id}")

        unused_columns = set(stream_df.columns) - {
            *(self.needed_columns or stream_df.columns),
            _ORIGIN_COLUMN,
        }
        writer = stream_df.drop(*unused_columns).writeStream.foreachBatch(process_batch)
        return writer.option("checkpointLocation", f"{self.folder}/progress")


def _deduplicate_by_origin(df: DataFrame) -> DataFrame:
    """If one name holds a glob character, as in "May [2].parquet", Spark delivers the other files twice."""
    if _ORIGIN_COLUMN not in df.columns:
        return df
    paths_df = df.filter(f"{_ORIGIN_COLUMN}.row_index = 0").select(
        F.url_decode(f"{_ORIGIN_COLUMN}.file_path").alias("name")
    )
    glob_path_count = paths_df.filter(F.col("name").rlike(r"[\[\]{}*?\\]")).count()
    return (df.dropDuplicates([_ORIGIN_COLUMN]) if glob_path_count else df).drop(
        _ORIGIN_COLUMN
    )
