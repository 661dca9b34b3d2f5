"""Approximate aggregations using mergeable sketches, for catalogs too large to rank or chart."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.months import month_label, month_period

# 2^14 HLL registers give a standard error of 0.8% with a sketch size of at most 16 KB.
_DISTINCT_PRECISION = 14
# Pre-merge sketches across this many tasks so that no single task merges one per input split.
_MERGE_TASKS = 100
# The relative rank error of the quantile sketches is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Maximum ratio between revenues in one band, and the number of quantiles stored per band.
_BAND_RATIO = 1.005
_BAND_QUANTILES = 200


def approx_active_items(lines: DataFrame) -> DataFrame:
    """Return the exact ``lines`` and approximate ``item_count`` per month, per year and for ``all``.

    Each line is added to one monthly HLL sketch. Yearly and overall counts union those sketches.
    """
    monthly_sketches = lines.groupBy(month_period("sold_at").alias("year_month")).agg(
        F.expr("count(*) AS lines"),
        F.hll_sketch_agg(F.xxhash64("item"), _DISTINCT_PRECISION).alias("items"),
    )
    periods = F.array(
        month_label("year_month"), F.date_format("year_month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("hll_sketch_estimate(hll_union_agg(items)) AS item_count"),
        )
    )


def approx_frequent_descriptions(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Find all descriptions with a frequency of at least ``support`` among non-null descriptions.

    Descriptions below half that frequency are never returned. The error in ``lines`` is at most
    ``support * total_lines / 4``. Only fixed-size sketches are shuffled, regardless of cardinality.
    """
    # A sketch that tracks k items has an error below 2.7 / k of its input row count.
    max_tracked = math.ceil(12 / support)
    top_k = math.ceil(2 / support)
    partial_sketches = (
        lines.filter("description IS NOT NULL")
        .selectExpr("description", f"spark_partition_id() % {_MERGE_TASKS} AS merger")
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(description, {max_tracked}) AS sketch"),
            F.expr("count(*) AS lines"),
        )
    )
    # Group by a constant: a global aggregation fails when there are no sketches to combine.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.expr("sum(lines) AS total_lines"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_lines"
        )
        .toDF("description", "lines", "total_lines")
        .filter(F.col("lines") >= F.col("total_lines") * 0.75 * support)
    )


def approx_revenue_pareto(
    revenue: DataFrame, target_pcts: Sequence[int] = (50, 80, 90, 95, 99)
) -> DataFrame:
    """Estimate the minimum ``top_items`` needed for each revenue share, and the ``cutoff`` amount.

    Only items with positive revenue are included. To avoid a global sort, they are bucketed into
    log-scale revenue bands (at most about 13,000 for the money type). Both estimates are interpolated
    within the band that crosses the target, with a rank error of at most 1% of the item count.
    """
    quantile_levels = ", ".join(
        f"{(i + 0.5) / _BAND_QUANTILES}D" for i in range(_BAND_QUANTILES)
    )
    bands = (
        revenue.filter("amount > 0")
        .groupBy(F.expr(f"floor(log({_BAND_RATIO}D, amount)) AS band"))
        .agg(
            F.expr("count(*) AS items"),
            F.expr("sum(amount) AS amount"),
            F.expr(
                f"percentile_approx(double(amount), array({quantile_levels}), {_QUANTILE_ACCURACY}) AS spread"
            ),
        )
        .withColumn("target_pct", F.explode(F.lit(list(target_pcts))))
    )
    total_window = "OVER (PARTITION BY target_pct)"
    running_window = "OVER (PARTITION BY target_pct ORDER BY band DESC)"
    # Revenue still needed after the higher bands, scaled by 100 to keep the percentage exact.
    shortfall_expr = f"sum(amount) {total_window} * target_pct - (sum(amount) {running_window} - amount) * 100"
    cutoff_bands = bands.selectExpr(
        "*",
        f"sum(items) {total_window} AS positive_items",
        f"sum(items) {running_window} - items AS items_above",
        f"{shortfall_expr} AS missing",
    ).filter("missing > 0 AND missing <= amount * 100")
    items_needed_expr = (
        "least(items, ceil(double(missing * items) / double(amount * 100)))"
    )
    return cutoff_bands.selectExpr("*", f"{items_needed_expr} AS needed").selectExpr(
        "target_pct",
        "positive_items",
        "items_above + needed AS top_items",
        f"spread[int((items - needed + 0.5D) / items * {_BAND_QUANTILES})] AS cutoff",
    )


def approx_demand_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of ``demand_history`` across items, per month and ``sparse`` flag."""
    fractions = [percentile / 100 for percentile in percentiles]
    monthly_quantiles = history.groupBy("year_month", "sparse").agg(
        F.expr("count(*) AS item_count"),
        F.percentile_approx("pieces", fractions, _QUANTILE_ACCURACY).alias("bands"),
    )
    percentile_exprs = (
        f"bands[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)
    )
    return monthly_quantiles.selectExpr(
        "year_month", "sparse", "item_count", *percentile_exprs
    )
