"""Global ranks and running totals without a single-partition window.

An unpartitioned window would process the whole table in one task. Instead, the table is range
partitioned, sorted and checkpointed, which fixes the partition boundaries. Each partition is then
offset by the row count, or the total, of the preceding partitions. Only one summary row per
partition is collected to the driver. Results are returned in rank order.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stockcast.cluster import checkpoint, task_count


def with_rank(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, 1-based ``rank``. ``order`` must not produce ties."""
    sorted_df = _range_partition_and_sort(rows, order)
    return sorted_df.withColumn(
        "rank", _global_rank(_collect_partition_stats(sorted_df))
    ).drop("_range", "_position")


def with_running_total(
    rows: DataFrame, order: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add ``rank``, and the exact ``running_total`` and ``grand_total`` of a monetary column."""
    sorted_df = _range_partition_and_sort(rows, order)
    partition_stats = _collect_partition_stats(
        sorted_df, F.sum(amount_col).alias("total")
    )
    offsets, grand_total = {}, Decimal(0)
    for stats in partition_stats:
        offsets[stats["_range"]] = grand_total
        grand_total += stats["total"] or 0
    local_running_total = F.expr(
        f"sum({amount_col}) OVER (PARTITION BY _range ORDER BY _position)"
    )
    repartitioned = sorted_df.repartitionById(task_count(rows.sparkSession), "_range")
    return repartitioned.withColumns(
        {
            "rank": _global_rank(partition_stats),
            "running_total": local_running_total
            + _lookup_by_partition(offsets, "decimal(38,2)"),
            "grand_total": F.lit(grand_total),
        }
    ).drop("_range", "_position")


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    position_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _position",
    )
    partitioned = rows.repartitionByRange(task_count(rows.sparkSession), *order)
    return checkpoint(
        partitioned.sortWithinPartitions(*order).selectExpr("*", *position_exprs)
    )


def _collect_partition_stats(sorted_df: DataFrame, *totals: Column) -> list[Row]:
    base_aggs = (F.expr("count(*) AS size"), F.expr("min(_position) AS first_position"))
    return sorted(sorted_df.groupBy("_range").agg(*base_aggs, *totals).collect())


def _global_rank(partition_stats: list[Row]) -> Column:
    offsets, next_rank = {}, 1
    for stats in partition_stats:
        offsets[stats["_range"]] = next_rank - stats["first_position"]
        next_rank += stats["size"]
    return F.col("_position") + _lookup_by_partition(offsets, "bigint")


def _lookup_by_partition(values: dict[int, object], value_type: str) -> Column:
    """Look up the value for each row's partition ID in an array literal."""
    partition_ids = range(max(values, default=0) + 1)
    literals = ", ".join(
        f"'{values.get(partition_id, 0)}'" for partition_id in partition_ids
    )
    return F.expr(f"CAST(array({literals}) AS array<{value_type}>)[_range]")
