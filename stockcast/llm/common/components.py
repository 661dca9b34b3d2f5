"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation with map-side combine plus an equi-join, so a node's neighbors never need
to be collected in one task. The number of iterations is logarithmic in the size of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.common.staging import broadcast_if_small, save


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` from ``(node, other)`` edges, omitting each component's smallest node."""
    directed_df = pairs_df.selectExpr(
        "greatest(node, other) AS child", "least(node, other) AS parent"
    )
    edges = save(directed_df.filter("child != parent").distinct())
    while not _is_star_forest(edges):
        edges = save(_small_star(_large_star(edges)))
    return edges.selectExpr("child AS node", "parent AS component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node reachable from each row's ``node``, including itself."""
    joined_df = df.join(broadcast_if_small(components), "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints_df = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    node_flags_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS is_inner")
    )
    return node_flags_df.filter("is_inner").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = broadcast_if_small(save(_min_parents(edges))).withColumnRenamed(
        "child", "parent"
    )
    return edges.join(grandparents, "parent", "left").selectExpr(
        "child", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = edges.join(_min_parents(edges), "child")
    return joined_df.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    ).distinct()
