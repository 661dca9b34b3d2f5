"""Exact string similarity join within an edit distance of 2, without a cross join.

Each target string is split into segments. Two edits affect at most two segments, so a probe within
two edits matches the target on all the others. Targets are indexed in one bucket per pair of omitted
segments, and each probe looks up every bucket it could belong to (after Li et al., "Pass-Join", 2011).

A product family can produce an oversized bucket, since its names differ only in the omitted segments.
Such a bucket is split again on that remainder, after stripping the common prefix and suffix of its
targets: trimming the same number of characters from two strings never increases their edit distance.
Once the remainder is short, strings are matched on their deletion neighborhoods (up to two deleted
characters), which always overlap for strings within two edits (Bocek et al., "Fast Similarity Search",
2007). There are no false negatives.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.cluster import checkpoint, task_count
from stockcast.operators.relational import distinct_keys, join_lookup

MAX_EDITS = 2
SEGMENTS = 5

# A bucket is oversized if it would produce more than 16 candidate pairs per string.
_CROWDED = "double(probes) * targets > 16 * (probes + targets)"
_SHORT_REST = 12
# Hashes of the bucket and ``rest`` with characters i and j deleted. Either position may be past the end.
_DELETION_KEYS = """array_distinct(flatten(
    transform(sequence(1, length(rest) + 1), i -> transform(sequence(i + 1, length(rest) + 2), j ->
        xxhash64(bucket, left(rest, i - 1) || substr(rest, i + 1, j - i - 1) || substr(rest, j + 1))
    ))))"""


def ascii_upper(text: Column | str) -> Column:
    """Uppercase the ASCII letters ``a`` to ``z``, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def fuzzy_match(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return every ``(probe, target, distance)`` with a Levenshtein distance of at most 2."""
    distance_sql = f"levenshtein(probe, target, {MAX_EDITS}) AS distance"
    return (
        candidate_pairs(probes, targets)
        .selectExpr("*", distance_sql)
        .filter("distance >= 0")
    )


def candidate_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the ``(probe, target)`` pairs that share a bucket: a small superset of the fuzzy matches."""
    probes = probes.selectExpr("probe AS text")
    targets = targets.selectExpr("target AS text")
    texts = probes.withColumn("is_probe", F.lit(True)).union(
        targets.withColumn("is_probe", F.lit(False))
    )
    # Shuffle hashes instead of full strings. A collision only adds a pair, which the distance filter removes.
    texts = checkpoint(texts.withColumn("id", F.xxhash64("text")))
    pending = texts.selectExpr("id", "is_probe", "0L AS bucket", "text AS rest")
    key_dfs = []
    while not key_dfs or not pending.isEmpty():
        entries = checkpoint(_refine_buckets(pending))
        resolved = entries.filter(f"NOT crowded OR target_rest <= {_SHORT_REST}")
        key_dfs.append(
            resolved.selectExpr(
                "*", f"explode(if(crowded, {_DELETION_KEYS}, array(bucket))) AS key"
            )
        )
        pending = entries.filter(f"crowded AND target_rest > {_SHORT_REST}")

    join_keys = reduce(DataFrame.union, key_dfs)
    probe_keys = join_keys.filter("is_probe").selectExpr("id AS probe_id", "key")
    target_keys = join_keys.filter("NOT is_probe").selectExpr("id AS target_id", "key")
    # Spark's size estimates ignore the rows added by explode, so merge hints prevent broadcast joins.
    pairs = distinct_keys(
        probe_keys.join(target_keys.hint("merge"), "key"), "probe_id", "target_id"
    )
    for side, condition in {"probe": "is_probe", "target": "NOT is_probe"}.items():
        pairs = pairs.join(
            texts.filter(condition).selectExpr(f"id AS {side}_id", f"text AS {side}"),
            f"{side}_id",
        )
    return pairs.select("probe", "target")


def _refine_buckets(texts: DataFrame) -> DataFrame:
    """Assign strings to the next level of buckets, keeping only buckets with both probes and targets."""
    probe_entries = _assign_buckets(texts.filter("is_probe"), length_changes=[-1, 0, 1])
    target_entries = _assign_buckets(texts.filter("NOT is_probe"), length_changes=[0])

    def common_prefix_length_expr(text: str) -> str:
        char_matches = f"zip_with(split(min({text}), ''), split(max({text}), ''), (low, high) -> low = high)"
        return f"int(coalesce(nullif(array_position({char_matches}, false), 0) - 1, max(length(rest))))"

    probe_counts = probe_entries.groupBy("bucket").agg(F.expr("count(*) AS probes"))
    target_stats = target_entries.groupBy("bucket").agg(
        F.expr("count(*) AS targets"),
        F.expr("max(length(rest)) AS size"),
        F.expr(f"{common_prefix_length_expr('rest')} AS head"),
        F.expr(f"{common_prefix_length_expr('reverse(rest)')} AS tail"),
    )
    bucket_stats = probe_counts.join(target_stats.hint("merge"), "bucket").hint("merge")
    return join_lookup(
        probe_entries.union(target_entries), bucket_stats, "bucket", "inner"
    ).selectExpr(
        "id",
        "is_probe",
        "bucket",
        f"{_CROWDED} AS crowded",
        "size - head - tail AS target_rest",
        "if(crowded, substr(left(rest, length(rest) - tail), head + 1), NULL) AS rest",
    )


def _assign_buckets(texts: DataFrame, length_changes: list[int]) -> DataFrame:
    """Emit a row per choice of two omitted segments: they form the new ``rest``, and the others the ``bucket``.

    Segment boundaries are based on the target's length. That length is unknown for a probe, so it
    enumerates the ``length_changes`` that an edit may have made to either segment.
    """
    split_structs = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'grown_i', {delta_i}, 'grown_j', {delta_j})"
        for i, j in combinations(range(SEGMENTS), 2)
        for delta_i, delta_j in product(length_changes, repeat=2)
    )
    target_length = "(size - grown_i - grown_j)"

    def boundary_expr(segment: str) -> str:
        return f"int({target_length} * ({segment}) DIV {SEGMENTS})"

    spans = (
        texts.repartition(task_count(texts.sparkSession))
        .selectExpr("*", "length(rest) AS size")
        .selectExpr("*", f"inline(array({split_structs}))")
        .selectExpr(
            "*",
            f"{boundary_expr('i')} AS start_i",
            f"{boundary_expr('i + 1')} + grown_i AS end_i",
            f"{boundary_expr('j')} + grown_i AS start_j",
            f"{boundary_expr('j + 1')} + grown_i + grown_j AS end_j",
        )
        .filter(f"{target_length} >= 0 AND start_i <= end_i AND start_j <= end_j")
    )

    def substring_expr(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    key_parts = f"{substring_expr('0', 'start_i')}, {substring_expr('end_i', 'start_j')}, {substring_expr('end_j', 'size')}"
    return spans.selectExpr(
        "id",
        "is_probe",
        f"xxhash64(bucket, {target_length}, i, j, {key_parts}) AS bucket",
        f"{substring_expr('start_i', 'end_i')} || {substring_expr('start_j', 'end_j')} AS rest",
    )
