"""Distributed prefix sums over arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.cluster import task_count
from stockcast.llm.common.staging import save


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **values: Column | str,
) -> DataFrame:
    """Add an exclusive per-group prefix sum for each of ``values``, using the keyword as the column name.

    Rows are range-partitioned by group and ``order``, so a large group spans multiple partitions. Each
    partition sums its own rows, starting from a carry row with the group's total from preceding partitions.
    """
    partition_count = task_count(df.sparkSession)
    value_cols = {
        name: F.col(value) if isinstance(value, str) else value
        for name, value in values.items()
    }
    partitioned_df = save(
        df.repartitionByRange(partition_count, *group_cols, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumns({**value_cols, "_carry": F.lit(False)})

    def sum_preceding(window) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: F.coalesce(F.sum(name).over(frame), F.lit(0)) for name in values}

    totals_df = partitioned_df.groupBy("_range", *group_cols).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    carry_window = Window.partitionBy(*group_cols or [F.lit(0)]).orderBy("_range")
    carry_df = totals_df.withColumns(
        {**sum_preceding(carry_window), "_carry": F.lit(True)}
    )
    partition_window = Window.partitionBy("_range", *group_cols).orderBy(
        F.desc("_carry"), *order
    )
    combined_df = partitioned_df.unionByName(
        carry_df, allowMissingColumns=True
    ).repartitionById(partition_count, "_range")
    return (
        combined_df.withColumns(sum_preceding(partition_window))
        .filter("NOT _carry")
        .drop("_range", "_carry")
    )
