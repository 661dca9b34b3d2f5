"""Intermediate table staging in the shared directory, plus size-based broadcast and partitioning helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.cluster import configured, new_scratch_path
from stockcast.sources.folders import resolve_task_filesystem, qualify_path

BROADCAST_ROWS = 1_000_000

_SESSION_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each batch is held twice: off-heap in the JVM and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}
# Use small row groups so readers can handle multi-megabyte rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
_STEP_FOLDER: ContextVar[str | None] = ContextVar("step_folder", default=None)


def save(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table that survives executor loss, and clean up its shuffle files.

    Skew join optimization is forced even if it adds a shuffle. Spark cannot apply it when one side
    is aggregated by the join key in the same plan, so save that side first.
    """
    if step_dir := _STEP_FOLDER.get():
        return _write(rows, f"{step_dir}/{uuid.uuid4().hex}")
    return _write(rows, new_scratch_path(rows.sparkSession, "corpus"))


def run_staged(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run ``steps`` sequentially, materializing each result as the input to the next step.

    Each step has its own directory for that input and any tables it saves. The directory is deleted when
    the step completes or fails, so only the final result remains. The source files of ``rows`` are untouched.
    """
    spark = rows.sparkSession
    current_dir = new_scratch_path(spark, "step")
    for step in steps:
        next_dir = new_scratch_path(spark, "step")
        token = _STEP_FOLDER.set(current_dir)
        try:
            rows = _write(step(rows), f"{next_dir}/rows")
        finally:
            _STEP_FOLDER.reset(token)
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(current_dir)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
        current_dir = next_dir
    return rows


@contextmanager
def saved_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``save``, but for a large temporary table that is deleted when the ``with`` block completes."""
    path = new_scratch_path(rows.sparkSession, "corpus")
    yield _write(rows, path)
    file_system, temp_dir = resolve_task_filesystem(
        qualify_path(rows.sparkSession, path)
    )
    file_system.delete_dir(temp_dir)


def broadcast_if_small(saved_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, saved table of at most ``BROADCAST_ROWS`` rows to avoid a shuffle."""
    return F.broadcast(saved_df) if saved_df.count() <= BROADCAST_ROWS else saved_df


def total(rows: DataFrame, amount: str) -> int:
    """Return the sum of an integer SQL expression, or 0 for empty input."""
    return rows.agg(F.expr(f"sum({amount})")).first()[0] or 0


def num_partitions(amount: int, partition_size: int) -> int:
    """Return the number of partitions of at most ``partition_size`` needed for ``amount`` (minimum 1)."""
    return max(1, -(-amount // partition_size))


def _write(rows: DataFrame, path: str) -> DataFrame:
    with ExitStack() as stack:
        for name, value in _SESSION_OPTIONS.items():
            stack.enter_context(configured(rows.sparkSession, name, value))
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
