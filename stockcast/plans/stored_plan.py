"""A persisted inventory plan that recomputes only the items affected by ledger revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockcast.cluster import checkpoint, materialize
from stockcast.functions.numbers import QUANTITY_TOLERANCE
from stockcast.operators.inventory import PLAN_SCHEMA, plan_with_weights
from stockcast.operators.panel import demand_series
from stockcast.operators.relational import exclude_items, join_lookup
from stockcast.operators.revisions import affected_items, apply_revisions
from stockcast.settings import Settings, SmoothingWeights
from stockcast.sources.versioned import VersionedTable


class StoredPlan:
    """An inventory plan using the planner's smoothing weights. Always matches a full recomputation."""

    def __init__(
        self,
        path: str,
        price_exceptions: DataFrame,
        weights: SmoothingWeights = SmoothingWeights(),
        settings: Settings = Settings(),
    ) -> None:
        self._table = VersionedTable(price_exceptions.sparkSession, path, PLAN_SCHEMA)
        self._price_exceptions = price_exceptions
        self._weights = weights
        self._settings = settings

    def read(self) -> DataFrame:
        """Return the current plan."""
        return self._table.read()

    def rebuild(self, series: DataFrame) -> None:
        """Recompute the plan for all items."""
        self._table.commit(self._plan(series), "rebuilt")

    def revise(
        self, lines: DataFrame, revisions: DataFrame, excluded_items: DataFrame
    ) -> DataFrame:
        """Run ``replan`` for the output of ``latest_revisions``, reaggregating only affected items."""
        items = materialize(
            exclude_items(affected_items(lines, revisions), excluded_items)
        )
        sales = lines.select("item", "sold_at", "pieces", "amount", "source_file")
        old_lines = materialize(join_lookup(sales, items, "item", "left_semi"))
        new_series = exclude_items(
            demand_series(
                apply_revisions(old_lines, revisions), self._settings.calendar
            ),
            excluded_items,
        )
        return self.replan(
            demand_series(old_lines, self._settings.calendar), new_series
        )

    def replan(self, old_series: DataFrame, new_series: DataFrame) -> DataFrame:
        """Update the plan for items that differ between ``old_series`` and ``new_series``.

        Return each changed item's pieces, order quantity and reorder point before and after the update.
        """
        changed = checkpoint(changed_series(old_series, new_series))
        old_plan = self.read()
        replanned = self._plan(changed.filter("pieces IS NOT NULL"))
        self._table.commit(
            exclude_items(old_plan, changed).unionByName(replanned), "replanned"
        )

        comparison = changed.select("item")
        for alias, plan in {"before": old_plan, "after": self.read()}.items():
            comparison = comparison.join(plan.alias(alias), "item", "left")
        metric_exprs = (
            f"{alias}.{metric} AS {metric}_{alias}"
            for metric in ("pieces", "eoq", "rop")
            for alias in ("before", "after")
        )
        return comparison.selectExpr("item", *metric_exprs)

    def _plan(self, series: DataFrame) -> DataFrame:
        return plan_with_weights(
            series, self._price_exceptions, self._weights, self._settings
        )


def changed_series(old_series: DataFrame, new_series: DataFrame) -> DataFrame:
    """Return the series that are new or changed in any month, plus null series for deleted items."""
    old_values = old_series.selectExpr(
        "item", "pieces AS old_pieces", "amounts AS old_amounts"
    )
    pieces_changed = f"zip_with(pieces, old_pieces, (new, old) -> abs(new - old) > (abs(new) + abs(old)) * {QUANTITY_TOLERANCE})"
    change_filter = (
        f"NOT amounts <=> old_amounts OR array_contains({pieces_changed}, true)"
    )
    return (
        new_series.join(old_values, "item", "full")
        .filter(change_filter)
        .select(*new_series.columns)
    )
