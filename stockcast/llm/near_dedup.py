"""Near-duplicate document detection using ProbMinHash, LSH banding and exact verification.

Duplicate groups are the connected components of all pairs that share a band and meet the similarity
threshold. These pairs are never materialized. Identical texts collapse into one node. Each bucket's
members are first compared with a single pivot, which resolves most of them. Only buckets that still
span multiple components get a tiled all-pairs comparison, which skips pairs within their largest
component. Each tile returns a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.common.components import connected_components, with_component
from stockcast.llm.common.documents import (
    KEY_SCHEMA,
    WORD_PATTERN,
    join_on_document_key,
    document_key,
    row_digest,
    temp_column_name,
)
from stockcast.llm.common.staging import broadcast_if_small, save
from stockcast.llm.common.tiles import TILE_KEYS, deal_to_tiles, plan_slices
from stockcast.llm.kernels import arrays, probminhash, texts

# Minimum bytes a text counts toward its slice's size, which bounds the number of texts per tile.
_MIN_LOAD = 4096
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s ** band_rows) ** bands``, which by
    default is 0.00006 at the threshold. ``slice_bytes`` controls memory per tile and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    slice_bytes: int = 2**21


def group_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Add ``group_id`` (the group's smallest ``doc_id``), ``group_size`` (its row count) and ``kept``.

    Similarity is probability Jaccard over lowercased word shingles, weighted by their counts. A text
    shorter than one shingle only matches texts with the same words. Null and blank texts match nothing
    and are kept as singleton groups.

    ``kept`` marks the document with the smallest id, with nulls last and ties broken by text hash. Rows
    with the same id and text get the same result. Texts are compared in full regardless of length, empty
    input gives empty output, and the new columns overwrite existing columns of the same names.
    """
    grouped = join_on_document_key(docs, save(_find_duplicate_groups(docs, settings)))
    singleton_defaults = {
        "group_id": F.col("doc_id"),
        "group_size": F.lit(1),
        "kept": F.lit(True),
    }
    return grouped.withColumns(
        {name: F.coalesce(name, value) for name, value in singleton_defaults.items()}
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the unmodified rows that ``group_near_duplicates`` marks as kept, deduplicated by id and text."""
    retained_docs = join_on_document_key(
        docs,
        save(_find_duplicate_groups(docs, settings).filter("NOT kept").select("key")),
        "left_anti",
    )
    row_num_col = temp_column_name()
    dedup_window = Window.partitionBy(document_key()).orderBy(row_digest(docs))
    return (
        retained_docs.withColumn(row_num_col, F.row_number().over(dedup_window))
        .filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
    )


def _find_duplicate_groups(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    corpus = docs.filter(F.col("text").rlike(WORD_PATTERN)).select(
        document_key(),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.unhex(F.sha2("text", 256)).alias("content"),
        F.greatest(F.octet_length("text"), F.lit(_MIN_LOAD)).alias("load"),
        "text",
    )
    schema = (
        f"{KEY_SCHEMA}, doc_id bigint, content binary, load int, buckets array<bigint>"
    )
    sketches = save(corpus.mapInArrow(partial(_sketch, settings=settings), schema))
    distinct_sketches = sketches.groupBy("content").agg(
        *(F.min(name).alias(name) for name in ("key", "doc_id", "load")),
        F.first("buckets").alias("buckets"),
        F.count("*").alias("copies"),
    )
    nodes = save(distinct_sketches.withColumn("node", F.monotonically_increasing_id()))

    labelled = with_component(nodes, _find_components(corpus, nodes, settings))
    agg_exprs = (
        "min(doc_id) AS group_id",
        "sum(copies) AS group_size",
        "min(key) AS keeper",
    )
    groups = labelled.groupBy("component").agg(*map(F.expr, agg_exprs))
    groups_by_content = labelled.select("content", "component").join(
        save(groups), "component"
    )
    members = (
        sketches.select("key", "content").distinct().join(groups_by_content, "content")
    )
    return members.selectExpr("key", "group_id", "group_size", "key = keeper AS kept")


def _find_components(
    corpus: DataFrame, nodes: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    members = save(_bucket_members(nodes))
    candidate_nodes = nodes.select("key", "node").join(
        members.select("node").distinct(), "node"
    )
    node_texts = save(
        corpus.join(candidate_nodes, "key")
        .groupBy("node")
        .agg(F.first("text").alias("text"))
    )
    non_pivots = members.filter("node != pivot")

    def verify_tiles(tiles: DataFrame, *tile_keys: str) -> DataFrame:
        def find_edges(tile: pa.Table) -> pa.Table:
            return _link_tile(tile, settings)

        tiles_with_text = tiles.select(
            *tile_keys, "node", "component", "on_left", "on_right"
        ).join(node_texts, "node")
        return tiles_with_text.groupBy(*tile_keys).applyInArrow(
            find_edges, "node bigint, other bigint"
        )

    pivot_components = connected_components(
        verify_tiles(_pivot_tiles(non_pivots, settings.slice_bytes), "pivot", "slice")
    )
    remaining_edges = verify_tiles(
        _unresolved_tiles(
            with_component(non_pivots, pivot_components), settings.slice_bytes
        ),
        "bucket",
        *TILE_KEYS,
    )
    return connected_components(remaining_edges.union(pivot_components))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket with its ``pivot``, the node with the most LSH collisions.

    Collisions are scored by summing the sizes of a node's shared buckets across all bands. Among edited
    copies of a document this picks the least edited one, which most of the others will match.
    """
    entries = nodes.select("node", "load", F.explode("buckets").alias("bucket"))
    bucket_sizes = save(entries.groupBy("bucket").count().filter("count > 1"))
    collision_score = F.sum("count").over(Window.partitionBy("node"))
    members = save(
        entries.join(broadcast_if_small(bucket_sizes), "bucket").withColumn(
            "company", collision_score
        )
    )
    pivots = save(
        members.groupBy("bucket").agg(
            F.expr("max(struct(company, node)).node AS pivot")
        )
    )
    return members.join(broadcast_if_small(pivots), "bucket").drop("count", "company")


def _pivot_tiles(non_pivots: DataFrame, slice_bytes: int) -> DataFrame:
    """Build tiles that pair each pivot with slices of the nodes assigned to it in any bucket."""
    pairs = non_pivots.select("pivot", "node", "load").distinct()
    slice_counts = save(
        pairs.groupBy("pivot").agg(F.ceil(F.sum("load") / slice_bytes).alias("slices"))
    )
    right = pairs.join(slice_counts, "pivot").selectExpr(
        "pivot", "node", "pmod(xxhash64(node), slices) AS slice"
    )
    left = slice_counts.selectExpr(
        "pivot", "pivot AS node", "explode(sequence(0L, slices - 1)) AS slice"
    )
    tile_exprs = (
        "node AS component",
        "node = pivot AS on_left",
        "node != pivot AS on_right",
    )
    return left.union(right).selectExpr("*", *tile_exprs)


def _unresolved_tiles(non_pivots: DataFrame, slice_bytes: int) -> DataFrame:
    """Build tiles for buckets whose non-pivot nodes span multiple components, deduplicating identical buckets."""
    non_pivots = save(non_pivots.select("bucket", "node", "component", "load"))
    unresolved_buckets = (
        plan_slices(non_pivots, ["bucket"], slice_bytes)
        .filter("open_slices > 0")
        .dropDuplicates(["roster"])
    )
    return deal_to_tiles(non_pivots.join(save(unresolved_buckets), "bucket"))


def _sketch(
    batches: Iterator[pa.RecordBatch], settings: NearDedupSettings
) -> Iterator[pa.RecordBatch]:
    for batch in texts.split_batches(batches):
        shingles = probminhash.weighted_shingles(batch["text"], settings.shingle_words)
        signatures = probminhash.signatures(
            shingles, settings.bands * settings.band_rows
        )
        buckets = np.arange(settings.bands, dtype=np.uint64)
        for registers in np.hsplit(signatures, settings.band_rows):
            buckets = arrays.chain_hash(buckets, registers)
        bucket_lists = arrays.to_list_array(
            pa.array(buckets.ravel().view(np.int64)),
            np.full(len(batch), settings.bands),
        )
        yield batch.drop_columns("text").append_column("buckets", bucket_lists)


def _link_tile(tile: pa.Table, settings: NearDedupSettings) -> pa.Table:
    """Return the edges of a spanning forest over the matches between the tile's left and right sides."""
    shingles = probminhash.weighted_shingles(
        tile["text"].combine_chunks(), settings.shingle_words
    )
    on_left = tile["on_left"].to_numpy()
    on_right = tile["on_right"].to_numpy()
    min_similarity = settings.threshold - _ROUNDING_TOLERANCE
    is_candidate = (
        probminhash.similarity_bounds(shingles) >= min_similarity
    ) & on_right
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    for left in np.flatnonzero(on_left):
        for right in np.flatnonzero(
            is_candidate[left] & (components != components[left])
        ):
            low, high = sorted(components[[left, right]])
            if (
                low != high
                and probminhash.probability_jaccard(shingles, left, right)
                >= min_similarity
            ):
                components[components == high] = low
    changed = components != initial_components
    return pa.table({"node": initial_components[changed], "other": components[changed]})
