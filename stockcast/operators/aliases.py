"""Apply and resolve the manually maintained alias table of misspelled item descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.cluster import checkpoint
from stockcast.operators.relational import drop_incomplete, join_lookup


def build_alias_mapping(aliases: DataFrame) -> DataFrame:
    """Deduplicate to the minimum ``canonical`` per ``spelling``, ignoring rows where either is null."""
    valid_aliases = drop_incomplete(aliases, "spelling", "canonical")
    return valid_aliases.groupBy("spelling").agg(F.min("canonical").alias("canonical"))


def canonicalize_items(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Apply aliases to ``description`` (one hop only), keeping the original as ``raw_description``."""
    mapping = build_alias_mapping(aliases).withColumnRenamed("spelling", "description")
    updated_columns = {
        "raw_description": F.col("description"),
        "description": F.coalesce("canonical", "description"),
    }
    return (
        join_lookup(rows, mapping, "description")
        .withColumns(updated_columns)
        .drop("canonical")
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each spelling to its final target, or flag it as ``looped`` if it leads to a cycle.

    Uses pointer jumping: each iteration replaces a spelling's target with that target's own target,
    doubling the distance covered, so a chain of a million edges takes twenty joins. If an iteration
    resolves no new spellings, all remaining ones lead to a cycle.
    """
    edges = build_alias_mapping(aliases).filter("spelling != canonical")
    non_terminal_nodes = edges.selectExpr("spelling AS resolved", "true AS open")
    paths = edges.selectExpr("spelling", "canonical AS resolved", "1 AS hops")
    paths = checkpoint(
        join_lookup(paths, non_terminal_nodes, "resolved").fillna(False, "open")
    )

    prev_unresolved_count = None
    unresolved_count = paths.filter("open").count()
    while unresolved_count not in (0, prev_unresolved_count):
        paths = checkpoint(paths.filter("NOT open").unionByName(_jump_pointers(paths)))
        prev_unresolved_count = unresolved_count
        unresolved_count = paths.filter("open").count()

    return paths.selectExpr(
        "spelling",
        "if(open, NULL, resolved) AS resolved",
        "if(open, NULL, hops) AS hops",
        "open AS looped",
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    successors = paths.selectExpr(
        "spelling AS resolved", "struct(resolved, hops, open) AS onward"
    )
    return join_lookup(paths.filter("open"), successors, "resolved").selectExpr(
        "spelling", "onward.resolved", "hops + onward.hops AS hops", "onward.open"
    )
