"""Streaming jobs that extract cleaned sales lines from incoming workbooks and assign stable item IDs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.cluster import cached, checkpoint, run_concurrently, task_count
from stockcast.operators import cleaning, items
from stockcast.operators.aliases import canonicalize_items
from stockcast.operators.relational import join_lookup
from stockcast.plans.outputs import QUARANTINE
from stockcast.plans.registry import ItemRegistry
from stockcast.settings import HeaderConfig
from stockcast.sources.tables import SALE_COLUMNS
from stockcast.sources.versioned import AppendOnlyTable, VersionedTable
from stockcast.streaming.job import StreamingJob

_LINES_SCHEMA = f"source_file string, row_idx int, {SALE_COLUMNS}"
_DESCRIPTION_STATS_SCHEMA = (
    "description string, lines bigint, received_at timestamp_ntz"
)


class WorkbookIngestJob(StreamingJob):
    """Appends each workbook's sales lines exactly once and quarantines invalid files and rows."""

    def __init__(
        self,
        folder: str,
        aliases_df: DataFrame,
        headings: HeaderConfig = HeaderConfig(),
    ) -> None:
        super().__init__(aliases_df.sparkSession, folder)
        self._aliases = aliases_df
        self._headings = headings
        self._lines = AppendOnlyTable(self.spark, f"{folder}/lines", _LINES_SCHEMA)
        self._quarantine = AppendOnlyTable(
            self.spark, f"{folder}/quarantine", QUARANTINE.schema
        )

    def read(self) -> DataFrame:
        """Return the cleaned sales lines ingested so far, with canonical descriptions."""
        return self._lines.read()

    def rejected(self) -> DataFrame:
        """Return the quarantined files and rows with their rejection reasons."""
        return self._quarantine.read()

    def add_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(
            _deduplicate_and_validate(batch_df, self._headings)
        ) as validated_df:
            lines_df = canonicalize_items(
                cleaning.clean_lines(validated_df), self._aliases
            )
            append_tasks = [
                partial(self._lines.append, lines_df.drop("raw_description"), label),
                partial(
                    self._quarantine.append, cleaning.rejected_rows(validated_df), label
                ),
            ]
            run_concurrently(self.spark, append_tasks)


class ItemIdAssignmentJob(StreamingJob):
    """Assigns the next available ID to each new description when it first appears in a workbook."""

    def __init__(
        self,
        folder: str,
        aliases_df: DataFrame,
        registry_df: DataFrame,
        headings: HeaderConfig = HeaderConfig(),
    ) -> None:
        super().__init__(aliases_df.sparkSession, folder)
        self._aliases = aliases_df
        self._headings = headings
        self.registry = ItemRegistry(f"{folder}/registry", registry_df)
        self._sightings = VersionedTable(
            self.spark, f"{folder}/sightings", _DESCRIPTION_STATS_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return the item ID, line count and first arrival time of each description seen so far."""
        min_id = F.expr("min(struct(item, is_new)) AS id")
        ids_df = self.registry.read().groupBy("description").agg(min_id)
        return join_lookup(self._sightings.read(), ids_df, "description").selectExpr(
            "description", "id.*", "lines", "received_at AS first_received_at"
        )

    def add_batch(self, batch_df: DataFrame, label: str) -> None:
        if label in self._sightings.labels():
            return
        lines_df = cleaning.clean_lines(
            _deduplicate_and_validate(batch_df, self._headings), "received_at"
        )
        stats_df = items.description_stats(lines_df, "received_at")
        stats_df = checkpoint(
            items.canonicalize_description_stats(stats_df, self._aliases)
        )
        # Commit the IDs first: if the job fails between the commits, the replayed batch finds them registered.
        self.registry.add(stats_df, label)
        combined_stats_df = self._sightings.read().unionByName(
            stats_df.drop("first_seen")
        )
        self._sightings.commit(items.merge_description_stats(combined_stats_df), label)


def _deduplicate_and_validate(
    workbooks_df: DataFrame, headings: HeaderConfig
) -> DataFrame:
    # If a file name in a batch contains a glob character, as in "May [2].xlsx", Spark's file source
    # reads the batch's other files twice. The deduplication shuffle also spreads decoding across tasks.
    repartitioned_df = workbooks_df.repartition(
        task_count(workbooks_df.sparkSession), "source_file"
    )
    return cleaning.decode_and_validate_workbooks(
        repartitioned_df.dropDuplicates(["source_file"]), headings
    )
