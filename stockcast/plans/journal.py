"""Track the completed stages of a monthly run so that a restart can skip them."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockcast.sources.folders import SUCCESS_MARKER_OPTIONS, is_complete
from stockcast.sources.tables import empty_table

_SCHEMA = "run int, attempt int, inputs string, stage string, recorded_at timestamp"


@dataclass(frozen=True)
class RunAttempt:
    """A run attempt: run and attempt numbers, input fingerprint, and stages already completed."""

    run: int
    number: int
    inputs: str
    finished: frozenset[str] = frozenset()


class RunJournal:
    """An append-only table with a row per started attempt and a row per completed stage."""

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        self.spark = spark
        self.path = f"{output_folder}/journal"

    def begin(self, fingerprint: str, stages: Collection[str]) -> RunAttempt:
        """Resume the last run if it is incomplete and its inputs match; otherwise start a new run."""
        entries = self._last_run().collect()
        last_run, last_fingerprint = (
            (entries[0].run, entries[0].inputs) if entries else (0, None)
        )
        completed = frozenset(entry.stage for entry in entries if entry.stage)
        if fingerprint == last_fingerprint and not completed.issuperset(stages):
            attempt = RunAttempt(
                last_run,
                max(entry.attempt for entry in entries) + 1,
                fingerprint,
                completed,
            )
        else:
            attempt = RunAttempt(last_run + 1, 1, fingerprint)
        self.record(attempt, stage=None)
        return attempt

    def record(self, attempt: RunAttempt, stage: str | None) -> None:
        """Record that ``attempt`` completed ``stage``, or that it started if ``stage`` is None."""
        entry = self.spark.sql(
            "SELECT ? AS run, ? AS attempt, ? AS inputs, string(?) AS stage, now() AS recorded_at",
            [attempt.run, attempt.number, attempt.inputs, stage],
        )
        entry.write.options(**SUCCESS_MARKER_OPTIONS).parquet(self.path, mode="append")

    def finished_stages(self) -> DataFrame:
        """Return the last run's completed stages, with the attempt number as ``finished_in``."""
        completed = self._last_run().filter("stage IS NOT NULL")
        return completed.selectExpr("stage", "attempt AS finished_in")

    def _last_run(self) -> DataFrame:
        if not is_complete(self.spark, self.path):
            return empty_table(self.spark, _SCHEMA)
        entries = self.spark.read.schema(_SCHEMA).parquet(self.path)
        return entries.filter(entries["run"] == entries.selectExpr("max(run)").scalar())
