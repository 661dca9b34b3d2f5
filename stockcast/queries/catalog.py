"""Item catalog queries: description frequencies, alias resolution and item ID assignment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockcast.cluster import checkpoint, new_scratch_path
from stockcast.operators import aliases, cleaning, items, list_review
from stockcast.operators.relational import join_lookup
from stockcast.plans.registry import ItemRegistry
from stockcast.queries.inputs import (
    archived_workbooks,
    sheet_description_stats,
    sheet_lines,
)
from stockcast.sources.planner_lists import PlannerLists
from stockcast.sources.tables import read_table


def item_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Rank raw descriptions by line count to help identify misspellings."""
    return items.item_frequency(sheet_lines(spark, tables))


def canonicalize_items(spark: SparkSession, tables: str) -> DataFrame:
    """Return each cleaned line's description before and after alias mapping."""
    canonicalized = aliases.canonicalize_items(
        sheet_lines(spark, tables), read_table(spark, tables, "item_aliases")
    )
    return canonicalized.selectExpr(
        "source_file",
        "row_idx",
        "raw_description",
        "description",
        "NOT raw_description <=> description AS changed",
    )


def item_id_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Assign an ID to each canonical description, ordered by first occurrence (file name, then row)."""
    return items.assign_item_ids(sheet_description_stats(spark, tables))


def item_registry_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Add new sheet descriptions to the registry and return it with per-item line counts."""
    stats = checkpoint(sheet_description_stats(spark, tables))
    published = read_table(spark, tables, "item_registry")
    registry = ItemRegistry(new_scratch_path(spark, "registry"), published)
    registry.add(stats, "sheets")
    with_counts = join_lookup(
        registry.read(), stats.select("description", "lines"), "description"
    )
    return with_counts.fillna(0, "lines")


def alias_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest the registered item that each unknown description is likely a misspelling of."""
    registry = read_table(spark, tables, "item_registry")
    return items.alias_candidates(sheet_description_stats(spark, tables), registry)


def resolve_alias_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten alias chains into direct mappings and flag cycles."""
    return aliases.resolve_alias_chains(read_table(spark, tables, "item_aliases"))


def item_id_drift(
    spark: SparkSession, tables: str, *, earlier_run: datetime = datetime(2020, 7, 1, 6)
) -> DataFrame:
    """Return IDs that differ between full runs now and at ``earlier_run``, and the lists that reference them."""
    files, removals = (
        read_table(spark, tables, name)
        for name in ("ledger_workbooks", "workbook_removals")
    )
    cutoff_condition = f"<= TIMESTAMP_NTZ '{earlier_run}'"
    earlier_removals = removals.filter(f"removed_at {cutoff_condition}")
    earlier_files = files.filter(f"received_at {cutoff_condition}").join(
        earlier_removals, "source_file", "left_anti"
    )
    current_files = files.join(removals, "source_file", "left_anti")
    lines = cleaning.clean_lines(
        cleaning.decode_and_validate_workbooks(archived_workbooks(spark, tables))
    )
    return list_review.id_drift(
        lines, earlier_files, current_files, PlannerLists.read(spark, tables)
    )
