"""Merge redelivered ledger files: the latest revision of a file replaces all of its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.numbers import sales_totals
from stockcast.operators.relational import drop_incomplete, join_lookup

# Maximum size of the Bloom filter in 64-bit words, regardless of the number of revised files.
_MARK_WORDS = 2**20


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each file, breaking ties by the highest ``revision_id``."""
    # Spark keeps only the first row per file in each map task, so frequently revised files cause no skew.
    window_spec = "PARTITION BY source_file ORDER BY received_at DESC, revision_id DESC"
    ranked = revisions.selectExpr("*", f"row_number() OVER ({window_spec}) AS recency")
    return ranked.filter("recency = 1").drop("recency")


def revised_lines(latest: DataFrame) -> DataFrame:
    """Explode revisions into sales lines, dropping lines with a missing item, date or amount."""
    exploded = latest.select("source_file", "received_at", F.inline("lines"))
    return drop_incomplete(exploded, "item", "sold_at", "amount")


def merge_revisions(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace, delete or insert the files from ``latest_revisions``, leaving all other files unchanged."""
    unchanged = join_lookup(
        lines, latest.select("source_file"), "source_file", "left_anti"
    )
    return unchanged.unionByName(revised_lines(latest).select(*lines.columns))


def apply_revisions(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply ``merge_revisions`` to a stored table, scanning it twice so unchanged files skip the shuffle."""
    unchanged, candidates = _split_by_bloom_filter(lines, latest)
    return unchanged.unionByName(merge_revisions(candidates, latest))


def affected_items(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the items in the old or new lines of revised files. No other item's history can change."""
    _, candidates = _split_by_bloom_filter(lines, latest)
    replaced = join_lookup(
        candidates, latest.select("source_file"), "source_file", "left_semi"
    )
    return (
        replaced.select("item").union(revised_lines(latest).select("item")).distinct()
    )


def file_totals(lines: DataFrame) -> DataFrame:
    """Count ``lines`` and sum ``pieces`` and ``amount`` per file."""
    return lines.groupBy("source_file").agg(
        F.expr("count(*) AS lines"), *sales_totals()
    )


def merge_summary(totals_before: DataFrame, latest: DataFrame) -> DataFrame:
    """Summarize each file's current revision, line counts before and after the merge, and new totals."""
    revised = latest.select("source_file", "revision_id")
    revised = revised.join(file_totals(revised_lines(latest)), "source_file", "left")

    def post_merge_expr(measure: str) -> str:
        return f"coalesce(if(revision_id IS NULL, old.{measure}, new.{measure}), 0)"

    joined = totals_before.alias("old").join(
        revised.alias("new"), "source_file", "full"
    )
    return joined.selectExpr(
        "source_file",
        "revision_id",
        "coalesce(old.lines, 0) AS lines_before",
        f"{post_merge_expr('lines')} AS lines_after",
        f"{post_merge_expr('pieces')} AS pieces",
        f"{post_merge_expr('amount')} AS amount",
    )


def _split_by_bloom_filter(
    lines: DataFrame, latest: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into definitely unchanged and possibly revised files, without shuffling them.

    Each revised file sets the bit that its name hashes to. Hash collisions cause false positives,
    so the second DataFrame must still be matched by file name.
    """
    word_index = F.expr(f"pmod(shiftright(xxhash64(source_file), 6), {_MARK_WORDS})")
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(source_file) & 63))")
    bitmap = latest.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = lines.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(~is_candidate).drop(*bitmap.columns), joined.filter(
        is_candidate
    ).drop(*bitmap.columns)
