"""Demand profiling per item: volatility, sparsity and revenue share."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.numbers import round_half_even, sum_amount
from stockcast.operators.ranking import with_rank, with_running_total
from stockcast.operators.relational import distinct_keys
from stockcast.settings import Calendar

# Items above this percentage of zero-demand months are too sparse to forecast.
SPARSE_ABOVE_PCT = 75.0


def label_period(panel: DataFrame, test_start: date) -> DataFrame:
    """Add ``period``: ``test`` on or after ``test_start`` and ``train`` before it."""
    return panel.selectExpr(
        "*", f"if(year_month >= DATE '{test_start}', 'test', 'train') AS period"
    )


def with_sparse_flag(df: DataFrame, slow_items: DataFrame) -> DataFrame:
    """Add ``sparse``: whether the row's item is listed in ``slow_items``."""
    return df.join(_flag_distinct_items(slow_items, "sparse"), "item", "left").fillna(
        False, "sparse"
    )


def demand_history(
    panel: DataFrame, slow_items: DataFrame, split_date: date
) -> DataFrame:
    """Return the demand chart data, labelled train or test at ``split_date``, with slow-moving items flagged."""
    demand = label_period(panel.select("item", "year_month", "pieces"), split_date)
    return with_sparse_flag(demand, slow_items)


def period_stddev(labelled: DataFrame) -> DataFrame:
    """Compute each item's sample standard deviation of monthly pieces per period.

    The results, ``std_train`` and ``std_test``, are rounded to 2 decimal places.
    """

    def stddev_expr(period: str) -> Column:
        stddev = F.expr(f"stddev_samp(pieces) FILTER (WHERE period = '{period}')")
        return round_half_even(stddev, 2).alias(f"std_{period}")

    return labelled.groupBy("item").agg(stddev_expr("train"), stddev_expr("test"))


def rank_by_volatility_shift(stddevs: DataFrame) -> DataFrame:
    """Rank items by the increase in rounded standard deviation from train to test, in exact hundredths."""
    stddev_increase = F.expr("rint(std_test * 100) - rint(std_train * 100)")
    return with_rank(stddevs, [stddev_increase.desc(), "item"])


def volatility_shift(panel: DataFrame, test_start: date) -> DataFrame:
    """Rank items by the increase in demand volatility from train to test, split at ``test_start``."""
    return rank_by_volatility_shift(period_stddev(label_period(panel, test_start)))


def zero_demand_share(panel: DataFrame) -> DataFrame:
    """Compute each item's count and percentage of months with exactly 0 pieces, and its total ``amount``."""
    zero_months = F.expr("count_if(pieces = 0)")
    return panel.groupBy("item").agg(
        zero_months.alias("zero_months"),
        round_half_even(zero_months * 100 / F.count("*"), 2).alias("zero_pct"),
        sum_amount().alias("amount"),
    )


def rank_by_sparsity(zero_shares: DataFrame) -> DataFrame:
    """Rank the output of ``zero_demand_share``, sparsest series first."""
    return with_rank(zero_shares.drop("amount"), [F.desc("zero_months"), "item"])


def sparse_items(
    zero_shares: DataFrame, threshold_pct: float = SPARSE_ABOVE_PCT
) -> DataFrame:
    """Return the items that qualify as slow-moving: those with ``zero_pct`` above ``threshold_pct``."""
    return zero_shares.filter(F.col("zero_pct") > threshold_pct).select("item")


def sparse_list_review(
    zero_shares: DataFrame,
    listed_items: DataFrame,
    threshold_pct: float = SPARSE_ABOVE_PCT,
) -> DataFrame:
    """Reconcile the slow-moving item list with measured sparsity, marking items to keep, add or remove."""
    joined = zero_shares.withColumn("sparse", F.col("zero_pct") > threshold_pct).join(
        _flag_distinct_items(listed_items, "listed"), "item", "full"
    )
    verdict_sql = """CASE
        WHEN sparse IS NULL THEN 'unknown'
        WHEN NOT sparse THEN 'remove'
        WHEN listed THEN 'keep'
        ELSE 'add' END"""
    return joined.filter("sparse OR listed").selectExpr(
        "item", f"{verdict_sql} AS verdict", "zero_pct", "amount"
    )


def item_revenue(lines: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Sum each item's ``amount`` within the calendar directly from sales lines; 0 if it has none."""
    in_calendar = (
        f"year(sold_at) BETWEEN {calendar.first_year} AND {calendar.last_year}"
    )
    return lines.groupBy("item").agg(sum_amount(where=in_calendar).alias("amount"))


def rank_by_revenue(revenue: DataFrame) -> DataFrame:
    """Rank items by ``amount`` and add the running and grand totals."""
    return with_running_total(revenue, [F.desc("amount"), "item"], "amount")


def pareto(revenue: DataFrame) -> DataFrame:
    """Rank items by revenue, with their ``share`` of the total and the cumulative percentage."""
    # Both operands are whole numbers of cents, so rounding ties stay exact in floating point.
    per_mille = "try_divide(double(running_total * 100000), double(grand_total * 100))"
    return rank_by_revenue(revenue.select("item", "amount")).selectExpr(
        "item",
        "amount",
        "try_divide(double(amount), double(grand_total)) + 0D AS share",
        f"rint({per_mille}) / 10 + 0D AS cum_pct",
        "rank",
    )


def abc_xyz_classes(panel: DataFrame) -> DataFrame:
    """Classify items by revenue (``abc``) and demand variability (``xyz``).

    In descending revenue order, A items cover the first 80% of positive revenue and B items the next 15%.
    ``variation`` is the coefficient of variation of monthly pieces: X up to 0.5 and Y up to 1.
    """
    item_stats = panel.groupBy("item").agg(
        sum_amount().alias("amount"),
        F.expr(
            "if(avg(pieces) > 0, try_divide(stddev_samp(pieces), avg(pieces)), NULL) AS variation"
        ),
    )
    clamped = item_stats.withColumn("earned", F.expr("greatest(amount, 0)"))
    prior_total_x100 = "(running_total - earned) * 100"
    return with_running_total(clamped, [F.desc("amount"), "item"], "earned").selectExpr(
        "item",
        "amount",
        "variation",
        f"if({prior_total_x100} < 80 * grand_total, 'A', if({prior_total_x100} < 95 * grand_total, 'B', 'C')) AS abc",
        "if(variation <= 0.5, 'X', if(variation <= 1, 'Y', 'Z')) AS xyz",
    )


def _flag_distinct_items(items: DataFrame, flag_col: str) -> DataFrame:
    return distinct_keys(items, "item").dropna().withColumn(flag_col, F.lit(True))
