"""Combine ledgers from multiple sources with no shared item ids into one sales history."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.months import month_period
from stockcast.functions.numbers import sales_totals
from stockcast.operators.aliases import canonicalize_items


def union_ledgers(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ledgers and tag each line with its ``source``. Duplicates are preserved."""
    tagged = (
        lines.select(
            "description", "sold_at", "pieces", "amount", F.lit(name).alias("source")
        )
        for name, lines in ledgers.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def combined_history(
    raw_ledgers: Mapping[str, DataFrame],
    canonical_ledgers: Mapping[str, DataFrame],
    aliases: DataFrame,
) -> DataFrame:
    """Aggregate monthly totals per description across sources, with a ``<source>_lines`` count for each.

    Aliases are applied only to ``raw_ledgers``, after they have been aggregated by source.
    """
    monthly = canonicalize_items(_aggregate_by_source(raw_ledgers), aliases).drop(
        "raw_description"
    )
    line_counts = (
        F.sum(F.when(F.col("source") == name, F.col("lines")).otherwise(0)).alias(
            f"{name}_lines"
        )
        for name in [*raw_ledgers, *canonical_ledgers]
    )
    combined = monthly.unionByName(_aggregate_by_source(canonical_ledgers))
    return combined.groupBy("description", "year_month").agg(
        *line_counts, *sales_totals()
    )


def _aggregate_by_source(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    month = month_period("sold_at").alias("year_month")
    grouped = union_ledgers(ledgers).groupBy("source", "description", month)
    return grouped.agg(F.expr("count(*) AS lines"), *sales_totals())
