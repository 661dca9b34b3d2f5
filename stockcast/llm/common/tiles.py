"""Partition the pairwise comparisons in arbitrarily large buckets into tiles of bounded size.

Members are ``(node, component, load)`` rows, and members of the same component need no comparison. A
bucket's largest component is therefore assigned to the trailing ``settled_slices``, which are never paired
with each other. Regardless of its size, it is compared only with the ``open_slices`` of remaining members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("left_slice", "right_slice")


def plan_slices(
    members: DataFrame, bucket_cols: Sequence[str], load_per_slice: int
) -> DataFrame:
    """Compute each bucket's ``largest`` component, slice counts and node membership hash (``roster``)."""
    component_stats_df = members.groupBy(*bucket_cols, "component").agg(
        F.expr("sum(load) AS load"), F.expr("bit_xor(xxhash64(node)) AS roster")
    )
    return component_stats_df.groupBy(*bucket_cols).agg(
        F.expr("max(struct(load, component)).component AS largest"),
        F.expr(f"ceil(max(load) / {load_per_slice}) AS settled_slices"),
        F.expr(f"ceil((sum(load) - max(load)) / {load_per_slice}) AS open_slices"),
        F.expr("bit_xor(roster) AS roster"),
    )


def deal_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member, already joined to its bucket's plan, to every tile that includes its slice.

    Adds the ``TILE_KEYS`` columns, ``on_left`` and ``on_right``. Both flags are true for diagonal tiles.
    """
    settled_slice_expr = "open_slices + pmod(xxhash64(node), settled_slices)"
    replicated_df = members.filter("open_slices > 0").selectExpr(
        "*",
        f"if(component = largest, {settled_slice_expr}, pmod(xxhash64(node), open_slices)) AS own",
        "explode(sequence(0L, open_slices + if(component = largest, 0, settled_slices) - 1)) AS partner",
    )
    return replicated_df.selectExpr(
        "* EXCEPT (own, partner, largest, settled_slices, open_slices, roster)",
        "least(own, partner) AS left_slice",
        "greatest(own, partner) AS right_slice",
        "own <= partner AS on_left",
        "own >= partner AS on_right",
    )
