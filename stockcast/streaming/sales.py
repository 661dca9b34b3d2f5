"""Streaming jobs that maintain monthly totals and unit prices from cleaned sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.cluster import checkpoint
from stockcast.functions.numbers import MONEY_TOTAL_TYPE
from stockcast.operators.panel import add_rollups, monthly_rollup
from stockcast.operators.pricing import current_prices
from stockcast.sources.versioned import MergeOnReadTable
from stockcast.streaming.job import StreamingJob

_ROLLUP_SCHEMA = f"item string, year_month date, lines bigint, pieces double, amount {MONEY_TOTAL_TYPE}"
_PRICE_SCHEMA = "item string, price_month date, unit_price double, version int"


class MonthlyTotalsJob(StreamingJob):
    """Incrementally maintains ``monthly_rollup`` over all lines. A late-arriving line updates its sale month."""

    needed_columns = ("item", "sold_at", "pieces", "amount")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._months = MergeOnReadTable(
            spark, f"{folder}/months", _ROLLUP_SCHEMA, "item", add_rollups
        )

    def read(self) -> DataFrame:
        return self._months.read()

    def add_batch(self, batch_df: DataFrame, label: str) -> None:
        self._months.add(monthly_rollup(batch_df), label)


class LatestPricesJob(MonthlyTotalsJob):
    """Maintains each item's latest unit price.

    Monthly totals are also stored, because a product return can cancel out the latest month's
    quantity and revert the price to that of any earlier month.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._prices = MergeOnReadTable(
            spark, f"{folder}/prices", _PRICE_SCHEMA, "item", _merge_latest_prices
        )

    def read(self) -> DataFrame:
        return self._prices.read().drop("version")

    def add_batch(self, batch_df: DataFrame, label: str) -> None:
        if label in self._prices.labels():
            return
        rollup_df = checkpoint(monthly_rollup(batch_df))
        self._months.add(rollup_df, label)
        updated_prices_df = current_prices(self._months.read_keys(rollup_df))
        self._prices.add(
            updated_prices_df.withColumn("version", F.lit(self._prices.version() + 1)),
            label,
        )


def _merge_latest_prices(layers: DataFrame) -> DataFrame:
    latest_values = (
        F.max_by(name, "version").alias(name)
        for name in ("price_month", "unit_price", "version")
    )
    return layers.groupBy("item").agg(*latest_values)
