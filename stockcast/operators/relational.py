"""Join and filter helpers shared by the other operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per ``key``, using null-safe equality.

    Lookup tables grow with the data, so there is no broadcast hint: Spark broadcasts small ones
    automatically and otherwise splits skewed partitions. Skew join optimization requires both sides
    to come directly from a shuffle, which a table already grouped by ``key`` would skip. The null-safe
    comparison hashes differently from the grouping and so preserves that shuffle.
    """
    key_aliases = {
        name: f"_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    join_condition = " AND ".join(
        f"{left_key} <=> {right_key}" for left_key, right_key in key_aliases.items()
    )
    return df.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``other``. Duplicates in ``other`` have no effect."""
    return df.join(distinct_keys(other, key), key, "left_semi")


def exclude_items(df: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the rows whose item is in ``items``. Null and unknown entries in ``items`` are ignored."""
    return df.join(distinct_keys(items, "item"), "item", "left_anti")


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of ``keys``."""
    return df.select(*keys).distinct()


def filter_series(df: DataFrame, **filters: object) -> DataFrame:
    """Filter rows by null-safe equality, e.g. ``filter_series(feed, item="S-7", model="arima")``."""
    for column, value in filters.items():
        df = df.filter(F.col(column).eqNullSafe(value))
    return df


def drop_incomplete(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a missing value in any of ``required_cols``. Other columns may be null."""
    return df.dropna(subset=required_cols)
