"""Annual seasonality of each item's demand: classical decomposition and month-of-year averages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions import vectors
from stockcast.functions.matrices import matrix_udf
from stockcast.settings import MONTHS_PER_YEAR


def centered_trend(panel: DataFrame) -> DataFrame:
    """Decompose ``pieces`` into ``trend``, a 13-month centered moving average, and the ``detrended`` remainder.

    The two endpoint months get half weight, so every calendar month counts once. Both columns are
    null for the first and last six months of a series.
    """
    half_window = MONTHS_PER_YEAR // 2
    window_spec = "PARTITION BY item ORDER BY year_month"
    inner_sum = f"sum(pieces) OVER ({window_spec} ROWS BETWEEN {half_window - 1} PRECEDING AND {half_window - 1} FOLLOWING)"
    endpoint_sum = f"lag(pieces, {half_window}) OVER ({window_spec}) + lead(pieces, {half_window}) OVER ({window_spec})"
    return panel.selectExpr(
        "item",
        "year_month",
        "pieces",
        f"(2 * {inner_sum} + {endpoint_sum}) / {2 * MONTHS_PER_YEAR} AS trend",
    ).selectExpr("*", "pieces - trend AS detrended")


def seasonal_component(panel: DataFrame) -> DataFrame:
    """Compute the additive ``seasonal`` index per item and calendar month. An item's indices sum to 0."""
    means = (
        centered_trend(panel)
        .groupBy("item", F.month("year_month").alias("month"))
        .agg(F.avg("detrended").alias("mean"))
    )
    return means.selectExpr(
        "item", "month", "mean - avg(mean) OVER (PARTITION BY item) AS seasonal"
    )


def month_of_year_mean(panel: DataFrame) -> DataFrame:
    """Compute mean demand per item and calendar month, including zero-demand months."""
    grouped = panel.groupBy("item", F.month("year_month").alias("month"))
    return grouped.agg(F.avg("pieces").alias("mean_pieces"))


def month_of_year_interval(
    series: DataFrame,
    confidence_pct: float = 95.0,
    num_resamples: int = 4_000,
    seed: int = 0,
) -> DataFrame:
    """The ``month_of_year_mean`` of series, with a percentile bootstrap interval from ``low`` to ``high``.

    The resamples are drawn from ``seed`` and applied to the sorted values, so reruns agree.
    """
    tail_prob = (100 - confidence_pct) / 200

    def compute_interval(values: np.ndarray) -> dict[str, np.ndarray]:
        low, high = _bootstrap_quantiles(
            values, (tail_prob, 1 - tail_prob), num_resamples, seed
        )
        return {"low": low, "high": high}

    exploded = series.selectExpr(
        "*", f"explode(sequence(0, least(size(pieces), {MONTHS_PER_YEAR}) - 1)) AS at"
    )
    month_values = (
        f"transform(sequence(at, size(pieces) - 1, {MONTHS_PER_YEAR}), t -> pieces[t])"
    )
    samples = exploded.selectExpr(
        "item",
        "month(add_months(first_month, at)) AS month",
        f"sort_array({month_values}) AS yearly",
    )
    interval_udf = matrix_udf(
        compute_interval, pa.struct({"low": pa.float64(), "high": pa.float64()})
    )
    return samples.withColumn("bounds", interval_udf("yearly")).selectExpr(
        "item", "month", f"{vectors.mean('yearly')} AS mean_pieces", "bounds.*"
    )


def _bootstrap_quantiles(
    values: np.ndarray, quantiles: tuple[float, ...], num_resamples: int, seed: int
) -> list[np.ndarray]:
    sample_size = values.shape[1]
    resamples = np.random.default_rng(seed).integers(
        sample_size, size=(num_resamples, sample_size)
    )
    # Order within a resample does not matter, so duplicates are evaluated once and weighted by count.
    unique_resamples, weights = np.unique(
        np.sort(resamples), axis=0, return_counts=True
    )

    means = (
        sum(values.take(indices, axis=1) for indices in unique_resamples.T)
        / sample_size
    )
    sort_order = means.argsort()
    cum_weights = weights[sort_order].cumsum(axis=1)
    row_indices = np.arange(len(values))
    quantile_positions = (
        (cum_weights >= quantile * weights.sum()).argmax(axis=1)
        for quantile in quantiles
    )
    return [
        means[row_indices, sort_order[row_indices, position]]
        for position in quantile_positions
    ]
