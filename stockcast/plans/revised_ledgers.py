"""Persisted sales lines and the revisions applied to them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockcast.functions.numbers import MONEY_TOTAL_TYPE
from stockcast.operators.revisions import (
    apply_revisions,
    file_totals,
    latest_revisions,
    merge_summary,
)
from stockcast.sources.tables import SCHEMAS
from stockcast.sources.versioned import MergeOnReadTable, VersionedTable

_TOTALS_SCHEMA = (
    f"source_file string, lines bigint, pieces double, amount {MONEY_TOTAL_TYPE}"
)


class RevisedLedgerTable:
    """A merge-on-read table: an immutable base snapshot of ``lines`` plus one delta per revision batch.

    Each batch writes data only for the source files it revises. The latest revision of a file is the
    same regardless of batch order or replays.
    """

    def __init__(self, folder: str, lines: DataFrame) -> None:
        spark, self._lines = lines.sparkSession, lines
        schema = SCHEMAS["ledger_revisions"]
        self._winners = MergeOnReadTable(
            spark, f"{folder}/revisions", schema, "source_file", latest_revisions
        )
        self._copy = VersionedTable(spark, f"{folder}/lines", SCHEMAS["ledger_lines"])
        self._original_totals = VersionedTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA
        )

    def apply(self, revisions: DataFrame) -> None:
        """Commit a batch of revisions atomically."""
        self._winners.add(
            latest_revisions(revisions), f"delivery-{self._winners.version() + 1}"
        )

    def in_force(self) -> DataFrame:
        """Return the latest revision of each revised file."""
        return self._winners.read()

    def lines(self) -> DataFrame:
        """Return the lines with the latest revisions applied."""
        return apply_revisions(
            self._copy.read() if self._copy.version() else self._lines, self.in_force()
        )

    def write_merged(self) -> DataFrame:
        """Return the current lines, read only from this folder. The first call writes the snapshot."""
        if not self._copy.version():
            self._copy.commit(self.lines(), "merged")
        return self.lines()

    def summary(self) -> DataFrame:
        """Return ``merge_summary`` against the original lines, which only the first call scans."""
        if not self._original_totals.version():
            self._original_totals.commit(file_totals(self._lines), "original")
        return merge_summary(self._original_totals.read(), self.in_force())
