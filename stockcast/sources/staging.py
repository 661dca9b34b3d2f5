"""Typed Parquet staging tables that pass data between pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.cluster import configured
from stockcast.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    is_complete,
    require_replaceable,
)

# Each task keeps one writer open per year partition, up to this limit. Each writer buffers one row group.
_MAX_CONCURRENT_WRITERS = 64
_ROW_GROUP_BYTES = 16 * 2**20


def stage_table(rows: DataFrame, path: str) -> None:
    """Write a staging table, overwriting any existing one."""
    require_replaceable(rows.sparkSession, path)
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")


def stage_by_year(lines: DataFrame, path: str) -> None:
    """Write sales lines partitioned by ``year`` of sale, overwriting any existing table."""
    require_replaceable(lines.sparkSession, path)
    _write_by_year(lines, path, overwrite="static")


def replace_years(lines: DataFrame, path: str) -> None:
    """Overwrite only the year partitions present in ``lines`` (dynamic partition overwrite)."""
    _write_by_year(lines, path, overwrite="dynamic")


def read_staged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a staging table with its declared schema. Raise if it is missing or incomplete."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"The table {path} is missing or unfinished")
    return spark.read.schema(schema).parquet(path)


def _write_by_year(lines: DataFrame, path: str, overwrite: str) -> None:
    # Avoid repartitioning by year: there are few years, and each would be written by a single task.
    writer = (
        lines.withColumn("year", F.year("sold_at"))
        .write.mode("overwrite")
        .options(**SUCCESS_MARKER_OPTIONS, partitionOverwriteMode=overwrite)
        .option("parquet.block.size", _ROW_GROUP_BYTES)
        .partitionBy("year")
    )
    # Without concurrent writers, each task would have to buffer all its rows to sort them by year.
    with configured(
        lines.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        _MAX_CONCURRENT_WRITERS,
    ):
        writer.parquet(path)
