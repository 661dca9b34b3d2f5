"""Cluster utilities for session setup, shared scratch storage and parallelism."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with ``overrides`` applied on top of the default config."""
    defaults = {
        "spark.app.name": "stockcast",
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Recording the Python call site of every column expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.config(map=defaults | (overrides or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="stockcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so Spark has size statistics for broadcast decisions."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate all rows and columns with a no-op write; ``count()`` would skip most of the work."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block, preserving partitioning. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        force_evaluation(rows)
        yield rows
    finally:
        rows.unpersist()


def task_count(spark: SparkSession) -> int:
    """Return the partition count for small but CPU-heavy workloads that Spark would otherwise coalesce."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan only if it has too few splits to utilize the cluster."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys) if df.rdd.getNumPartitions() * 2 <= cores else df
    )


@contextmanager
def configured(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily set a session config value, restoring the previous value on exit."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
