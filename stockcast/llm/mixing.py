"""Mixing sources to target weights, with built-in functions only.

Every source gets a budget of words. Its documents stand in a hash-random order, and the mix walks
through that order, epoch after epoch, until it has taken exactly the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.common.documents import (
    WHITESPACE_CHARS,
    WHITESPACE_PATTERN,
    row_digest,
    temp_column_name,
    words,
)
from stockcast.llm.common.prefix_sums import with_prefix_sums
from stockcast.llm.common.staging import save, total


def round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``(source, weight)``: the sources by code point, null last, take the weights of ``cycle`` in turn."""
    sources = save(docs.select("source").distinct())
    ranked = with_prefix_sums(
        sources, [], [F.asc_nulls_last("source")], position=F.lit(1)
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(F.col("position") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """How many words of each row the mix takes: ``taken``, repeats counted.

    Returns ``doc_id, source, digest, size, source_size, target, taken`` for every row. The targets
    divide ``share`` of all words by ``weights``, rows of ``(source, weight)``. None exceeds ``max_epochs``
    times its source, and the excess goes to the others by weight. A source's taken words add up to its
    rounded target, so at most one of its documents is cut.

    A null text has size 0, and null is a source like any other. A source without a positive weight gives
    nothing, and repeated weights add up. Repeated rows are separate documents. The order depends on
    ``seed`` and the id, and for equal or null ids on the row's values, so reruns agree. Texts of any length
    are counted whole, an empty table gives an empty plan, and no other column can clash.
    """
    sizes = docs.select(
        "doc_id",
        "source",
        F.size(words("text")).cast("bigint").alias("size"),
        row_digest(docs).alias("digest"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    )
    sizes = save(sizes)
    targets = save(source_targets(sizes, weights, share, max_epochs))
    ordered = with_prefix_sums(
        sizes, ["source"], ["draw", "digest", "row"], before="size"
    )
    budget = "CAST(round(target) AS bigint)"
    whole_epochs = f"{budget} DIV greatest(source_size, 1)"
    last_epoch = f"{budget} % greatest(source_size, 1)"
    taken = f"{whole_epochs} * size + least(size, greatest(0, {last_epoch} - before)) AS taken"
    columns = ("doc_id", "source", "digest", "size", "source_size", "target")
    return _join_on_source(ordered, targets).selectExpr(*columns, taken)


def source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """``(source, source_size, target)``, by filling all sources to one level of words per weight.

    Sources fill up in the order of capacity per weight. Supposing that any number of the first are full
    gives a level for the rest, and the highest of those levels is the right one.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    summed = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = save(
        _join_on_source(sources, summed).withColumn(
            "capacity", F.col("source_size") * max_epochs
        )
    )
    wanted = share * total(sources, "source_size")

    # Counted from the roomiest source, so that the sums cover the sources that are not full.
    order = [F.desc(F.expr("capacity / weight")), "source"]
    filling = with_prefix_sums(
        sources.filter("weight > 0"), [], order, room="capacity", pull="weight"
    )
    full = total(sources.filter("weight > 0"), "capacity") - F.expr("room + capacity")
    level = (
        filling.agg(F.max((wanted - full) / F.expr("pull + weight"))).first()[0] or 0.0
    )
    target = F.least(
        F.col("capacity").cast("double"), level * F.coalesce("weight", F.lit(0.0))
    )
    return sources.select("source", "source_size", target.alias("target"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, once for each ``epoch`` (from 0) that ``plan`` takes them in.

    ``n_words`` counts a row's words, and the text at the end of a budget is cut to that many. Both
    replace columns of the same names. Documents without words do not appear.
    """
    digest = temp_column_name()
    take = temp_column_name()
    epochs = "explode(sequence(0L, (taken - 1) DIV size)) AS epoch"
    takes = plan.filter("taken > 0").selectExpr(
        "doc_id", "digest", "size", "taken", epochs
    )
    takes = takes.select(
        F.struct("doc_id", "digest").alias(digest),
        F.expr(
            "struct(epoch, size, least(size, taken - epoch * size) AS n_words)"
        ).alias(take),
    )
    distinct = docs.withColumn(
        digest, F.struct("doc_id", row_digest(docs).alias("digest"))
    ).dropDuplicates([digest])
    n_words = F.col(take)["n_words"]
    text = F.when(
        n_words < F.col(take)["size"], _first_words(F.col("text"), n_words)
    ).otherwise(F.col("text"))
    mixed = distinct.join(takes, digest)
    return mixed.withColumns(
        {"text": text, "epoch": F.col(take)["epoch"], "n_words": n_words}
    ).drop(digest, take)


def _first_words(text: Column, count: Column) -> Column:
    spaces = F.lit(WHITESPACE_CHARS)
    rest = F.element_at(
        F.split(
            F.ltrim(text, spaces), F.lit(WHITESPACE_PATTERN), (count + 1).cast("int")
        ),
        -1,
    )
    return F.rtrim(F.left(text, F.length(text) - F.length(rest)), spaces)


def _join_on_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    renamed = per_source.withColumnRenamed("source", "_source")
    return rows.join(renamed, F.expr("source <=> _source"), "left").drop("_source")
