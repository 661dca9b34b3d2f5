"""A persisted monthly panel that is updated incrementally with new sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.cluster import checkpoint
from stockcast.functions.numbers import MONEY_TOTAL_TYPE, sales_totals
from stockcast.operators.panel import calendar_spine, monthly_rollup
from stockcast.operators.relational import distinct_keys, exclude_items, filter_series
from stockcast.settings import Calendar
from stockcast.sources.versioned import MergeOnReadTable

# inserted_by and updated_by are the versions that created the row and last added sales to it.
_SCHEMA = f"item string, year_month date, pieces double, amount {MONEY_TOTAL_TYPE}, inserted_by int, updated_by int"


class StoredPanel:
    """A monthly panel with idempotent merges. Each batch writes only affected months and new items."""

    def __init__(
        self, spark: SparkSession, path: str, calendar: Calendar = Calendar()
    ) -> None:
        self._table = MergeOnReadTable(spark, path, _SCHEMA, "item", _aggregate_changes)
        self._calendar = calendar

    def merge(self, lines: DataFrame, batch_id: str) -> None:
        """Add sales lines to their monthly totals, and insert a full series for each new item."""
        if batch_id in self._table.labels():
            return
        next_version = F.lit(self._table.version() + 1)
        first_month = self._calendar.first_month
        last_month = self._calendar.last_month
        monthly = checkpoint(monthly_rollup(lines).drop("lines"))
        # The panel is dense, so a single month is enough to find the existing items.
        existing_items = filter_series(
            self._table.read_keys(monthly), year_month=first_month
        )
        new_items = exclude_items(distinct_keys(monthly, "item"), existing_items)

        new_item_spine = calendar_spine(new_items, self._calendar).withColumn(
            "inserted_by", next_version
        )
        sales = monthly.filter(
            F.col("year_month").between(first_month, last_month)
        ).withColumn("updated_by", next_version)
        self._table.add(
            _aggregate_changes(
                sales.unionByName(new_item_spine, allowMissingColumns=True)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the panel. ``action`` shows whether the last batch inserted, updated or kept each row."""
        action_expr = f"""CASE {self._table.version()}
            WHEN inserted_by THEN 'inserted' WHEN updated_by THEN 'updated' ELSE 'kept' END"""
        return self._table.read().selectExpr(
            "item", "year_month", "pieces", "amount", f"{action_expr} AS action"
        )


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    grouped = changes.groupBy("item", "year_month")
    return grouped.agg(
        *sales_totals(),
        *(F.max(name).alias(name) for name in ("inserted_by", "updated_by")),
    )
