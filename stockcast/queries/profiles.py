"""Per-item demand profiles and approximate catalog-wide aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import profile, seasonality, sketches
from stockcast.queries.inputs import all_series, full_panel
from stockcast.settings import Calendar
from stockcast.sources.tables import read_table


def demand_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the demand chart data, with a train/test label and a flag for excluded slow-moving items."""
    excluded = read_table(spark, tables, "excluded_items")
    return profile.demand_history(
        full_panel(spark, tables), excluded, Calendar().test_start
    )


def volatility_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Rank items by the increase in demand volatility from the training period to the test year."""
    return profile.volatility_shift(full_panel(spark, tables), Calendar().test_start)


def zero_demand_share(spark: SparkSession, tables: str) -> DataFrame:
    """Rank items by their share of zero-demand months."""
    return profile.rank_by_sparsity(
        profile.zero_demand_share(full_panel(spark, tables))
    )


def sparse_list_review(spark: SparkSession, tables: str) -> DataFrame:
    """Check the manually maintained list of slow-moving items against measured sparsity."""
    shares = profile.zero_demand_share(full_panel(spark, tables))
    return profile.sparse_list_review(
        shares, read_table(spark, tables, "excluded_items")
    )


def revenue_pareto(spark: SparkSession, tables: str) -> DataFrame:
    """All items ranked by revenue, with their share and running share of the total."""
    return profile.pareto(
        profile.item_revenue(read_table(spark, tables, "ledger_lines"))
    )


def abc_xyz_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Classify items by revenue (ABC) and demand variability (XYZ) to prioritize planning effort."""
    return profile.abc_xyz_classes(full_panel(spark, tables))


def centered_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each item's trend with a centered moving average."""
    return seasonality.centered_trend(full_panel(spark, tables))


def seasonal_component(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each item's additive seasonal index for the twelve calendar months."""
    return seasonality.seasonal_component(full_panel(spark, tables))


def month_of_year_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each item's mean demand per calendar month."""
    return seasonality.month_of_year_mean(full_panel(spark, tables))


def month_of_year_interval(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each item's mean demand per calendar month, with 95% bootstrap confidence intervals."""
    return seasonality.month_of_year_interval(all_series(spark, tables))


def approx_active_items(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct items sold per month, per year and overall."""
    return sketches.approx_active_items(read_table(spark, tables, "ledger_lines"))


def approx_frequent_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Find the descriptions that appear on at least 0.1% of lines."""
    return sketches.approx_frequent_descriptions(
        read_table(spark, tables, "ledger_lines")
    )


def approx_revenue_pareto(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how many top items account for given revenue shares, and the revenue cutoff for each share."""
    revenue = profile.item_revenue(read_table(spark, tables, "ledger_lines"))
    return sketches.approx_revenue_pareto(revenue)


def approx_demand_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate monthly demand percentiles for catalogs too large to chart item by item."""
    return sketches.approx_demand_quantiles(demand_history(spark, tables))
