"""Item identity: count descriptions, assign item ids and extend the item registry.

Sales lines are first aggregated to one row of stats per description, so that aliases and registries
are joined to the catalog rather than to every sales line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.cluster import checkpoint, materialize
from stockcast.functions.parsing import format_item_id, parse_item_number
from stockcast.operators.aliases import canonicalize_items
from stockcast.operators.ranking import with_rank
from stockcast.operators.relational import distinct_keys, join_lookup
from stockcast.operators.similarity import ascii_upper, fuzzy_match


def description_stats(lines: DataFrame, *min_cols: str) -> DataFrame:
    """Return the ``lines`` count and ``first_seen`` file and row for each description, including null.

    Also includes the minimum of each column in ``min_cols``.
    """
    return lines.groupBy("description").agg(
        F.expr("count(*) AS lines"),
        F.expr("min(struct(source_file, row_idx)) AS first_seen"),
        *(F.min(name).alias(name) for name in min_cols),
    )


def merge_description_stats(stats: DataFrame) -> DataFrame:
    """Merge stats rows that have the same description."""
    min_cols = [name for name in stats.columns if name not in ("description", "lines")]
    return stats.groupBy("description").agg(
        F.expr("sum(lines) AS lines"), *(F.min(name).alias(name) for name in min_cols)
    )


def canonicalize_description_stats(stats: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve aliases and re-aggregate the stats by canonical description."""
    return merge_description_stats(
        canonicalize_items(stats, aliases).drop("raw_description")
    )


def item_frequency(lines: DataFrame) -> DataFrame:
    """Rank descriptions by line count. Rare descriptions are often misspellings."""
    counts = (
        description_stats(lines).filter("description IS NOT NULL").drop("first_seen")
    )
    return with_rank(counts, [F.desc("lines"), "description"])


def assign_item_ids(stats: DataFrame, offset: int = 0) -> DataFrame:
    """Assign sequential ids to descriptions by first appearance, starting at ``offset + 1``."""
    return with_rank(stats, ["first_seen"]).select(
        format_item_id(F.col("rank") + offset).alias("item"),
        "description",
        F.expr("first_seen.source_file AS first_file"),
        F.expr("first_seen.row_idx AS first_row"),
        "lines",
    )


def attach_item_ids(
    lines: DataFrame, aliases: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Canonicalize each line's description and add its ``item`` id.

    Aliases and ids are first combined into one lookup table, so that the lines are joined only once,
    and not shuffled at all if the catalog is small.
    """
    ids = mapping.select("description", "item")
    spellings = ids.select("description").union(aliases.select("spelling")).distinct()
    lookup = join_lookup(
        canonicalize_items(spellings, aliases), ids, "description", "inner"
    )
    raw_lines = lines.withColumnRenamed("description", "raw_description")
    return join_lookup(raw_lines, materialize(lookup), "raw_description").select(
        *lines.columns, "item"
    )


def filter_unregistered(stats: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the stats rows whose description is not in the registry."""
    return join_lookup(
        stats, distinct_keys(registry, "description"), "description", "left_anti"
    )


def assign_new_item_ids(stats: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign ids to unregistered descriptions, continuing after the highest registered number."""
    max_item_number = registry.agg(F.max(parse_item_number("item"))).first()[0] or 0
    return assign_item_ids(
        filter_unregistered(stats, registry), max_item_number
    ).select("item", "description")


def alias_candidates(stats: DataFrame, registry: DataFrame) -> DataFrame:
    """Match each unregistered description to the nearest registered one within edit distance 2, if any.

    ASCII case is ignored. Ties are broken by the smallest id.
    """
    has_description = "description IS NOT NULL"
    unregistered = (
        filter_unregistered(stats, registry)
        .filter(has_description)
        .select("description", "lines")
    )
    unregistered = checkpoint(
        unregistered.withColumn("probe", ascii_upper("description"))
    )
    registered = (
        registry.filter(has_description)
        .groupBy(ascii_upper("description").alias("target"))
        .agg(F.expr("min(struct(item, description AS suggestion)) AS entry"))
    )
    matches = fuzzy_match(
        distinct_keys(unregistered, "probe"), registered.select("target")
    )
    best_matches = (
        join_lookup(matches, registered, "target", "inner")
        .groupBy("probe")
        .agg(F.expr("min(struct(distance, entry)) AS best"))
    )
    return join_lookup(unregistered, best_matches, "probe").select(
        "description", "lines", "best.entry.*", "best.distance"
    )
