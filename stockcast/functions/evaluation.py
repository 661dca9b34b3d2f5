"""Prevent Spark from re-evaluating expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add columns from ``Column`` objects or SQL expressions, evaluating each exactly once per row.

    Spark would otherwise inline the expression into downstream filters and array lambdas and evaluate
    it again there. Exploding a single-element array acts as an optimization barrier.
    """
    fields = [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
