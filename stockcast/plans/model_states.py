"""Persisted Holt-Winters states, updated incrementally each month without rereading history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.functions.numbers import sum_quantity
from stockcast.models import holt_winters
from stockcast.settings import Calendar, SmoothingWeights
from stockcast.sources.versioned import VersionedTable

_SCHEMA = (
    "item string, year_month date, actual double, "
    f"weights struct<alpha double, beta double, gamma double>, state {holt_winters.STATE_TYPE}"
)


class ModelStateStore:
    """Stores each item's smoothing weights and month-end state, with one version per closed month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _SCHEMA)

    def start(
        self,
        series: DataFrame,
        weights: SmoothingWeights | None,
        calendar: Calendar = Calendar(),
    ) -> None:
        """Initialize the states as of the end of the calendar's last month. No-op if states exist."""
        if self._table.version():
            return
        states = holt_winters.holt_winters_fit(series, weights).selectExpr(
            "item",
            f"DATE '{calendar.last_month}' AS year_month",
            "element_at(pieces, -1) AS actual",
            "weights",
            "state",
        )
        self._table.commit(states, str(calendar.last_month))

    def advance(self, lines: DataFrame, month: date) -> None:
        """Update the states with the sales in ``month``. Idempotent; months must be consecutive."""
        closed_months = self._table.labels()
        if str(month) in closed_months:
            return
        if not closed_months or month != _next_month(
            date.fromisoformat(closed_months[-1])
        ):
            raise ValueError(f"There is no saved state for the month before {month}")

        month_filter = f"sold_at >= TIMESTAMP_NTZ '{month}' AND sold_at < TIMESTAMP_NTZ '{_next_month(month)}'"
        actuals = (
            lines.filter(month_filter)
            .groupBy("item")
            .agg(sum_quantity().alias("actual"))
        )
        states = (
            self._table.read()
            .drop("actual")
            .join(actuals, "item", "left")
            .fillna(0, "actual")
        )
        updated_columns = {
            "year_month": F.lit(month),
            "state": F.expr(holt_winters.advance("state", "actual", "weights")),
        }
        self._table.commit(states.withColumns(updated_columns), str(month))

    def after(self, month: date) -> DataFrame:
        """Return each item's demand, level, trend and ``next_forecast`` as of a closed month."""
        return self._table.read(as_of=str(month)).selectExpr(
            "item",
            "year_month",
            "actual",
            "state.level",
            "state.trend",
            f"{holt_winters.forecast_from_state('state')} AS next_forecast",
        )


def _next_month(month: date) -> date:
    return (month + timedelta(days=31)).replace(day=1)
