"""A persisted, append-only item registry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockcast.operators.items import assign_new_item_ids
from stockcast.sources.versioned import VersionedTable


class ItemRegistry:
    """Immutable item ids: the ``published`` ids plus later additions, which are flagged ``is_new``."""

    def __init__(self, path: str, published: DataFrame) -> None:
        self._published = published.selectExpr("item", "description", "false AS is_new")
        self._table = VersionedTable(
            published.sparkSession,
            path,
            "item string, description string, is_new boolean",
        )

    def read(self) -> DataFrame:
        """Return all registered items."""
        return self._table.read() if self._table.version() else self._published

    def add(self, description_stats: DataFrame, label: str) -> None:
        """Assign ids to unregistered descriptions. Repeating the call adds no items."""
        existing_items = self.read()
        new_items = assign_new_item_ids(description_stats, existing_items).selectExpr(
            "*", "true AS is_new"
        )
        self._table.commit(existing_items.unionByName(new_items), label)
