"""Backfill missing monthly runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockcast.cluster import checkpoint, task_count
from stockcast.operators.run_history import (
    arrival_totals,
    due_runs,
    history_by_run,
    with_first_run,
)
from stockcast.settings import Calendar
from stockcast.sources.folders import list_entry_names
from stockcast.sources.tables import column_names, empty_table

_SCHEMA = (
    "run_at timestamp_ntz, files bigint, lines bigint, item_count bigint, new_lines bigint, "
    "pieces double, amount decimal(28,2), top_item string"
)


def backfill_runs(
    lines: DataFrame,
    path: str,
    through: date | None = None,
    calendar: Calendar = Calendar(),
) -> None:
    """Write each missing run to its own ``run_at=`` partition, leaving existing partitions unchanged.

    ``through`` is the month of the last run to backfill. It defaults to the first run that
    includes every line. If no run is missing, only the arrival timestamps are read from ``lines``.
    """
    spark, through = lines.sparkSession, through and through.replace(day=1)
    existing_runs = {
        row.run_at.date() for row in read_runs(spark, path).select("run_at").collect()
    }
    if existing_runs and existing_runs.issuperset(
        due_runs(with_first_run(lines), through)
    ):
        return
    totals = checkpoint(arrival_totals(lines, calendar))
    if not (
        missing_runs := [
            run for run in due_runs(totals, through) if run not in existing_runs
        ]
    ):
        return
    run_results = history_by_run(totals, missing_runs)
    writer = run_results.repartition(task_count(spark), "run_at").write.partitionBy(
        "run_at"
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read the results of all runs written so far."""
    if not any(name.startswith("run_at=") for name in list_entry_names(spark, path)):
        return empty_table(spark, _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(path).select(*column_names(_SCHEMA))
