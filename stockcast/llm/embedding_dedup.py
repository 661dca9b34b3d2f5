"""Find near-duplicate vectors with random-hyperplane LSH (Charikar, 2002) and exact cosine similarity.

Identical vectors collapse into one weighted node. Each LSH table hashes a vector to the signs of random
projections. Buckets are compared in tiles of bounded size, and a pair is counted in the first table where
it collides. A tile returns link counts and a spanning forest rather than the pairs. A billion vectors need
over 200 tables, so tables are processed in passes, each freeing its shuffle data before the next starts.

Near-identical vectors cause bucket skew in every table. Vectors within half the threshold angle of a common
centre are all linked to each other, so such a clique is counted without pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.common.components import connected_components, with_component
from stockcast.llm.common.staging import broadcast_if_small, num_partitions, save
from stockcast.llm.common.tiles import TILE_KEYS, deal_to_tiles, plan_slices
from stockcast.llm.kernels import arrays

_BUCKET_KEYS = ["length", "table", "code"]
_ROUNDING_TOLERANCE = 1e-9


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_probability: float = 1e-4,
    bucket_vectors: int = 512,
    slice_vectors: int = 1024,
    seed: int = 0,
    pass_vectors: int = 2**22,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``(vec_id, embedding)``.

    Two rows are linked only if their double-precision cosine similarity is at least ``threshold``. The hash
    length grows with the input to keep about ``bucket_vectors`` per bucket, and enough tables are used that
    a pair at the threshold is missed with at most ``miss_probability``. Each pass shuffles as many tables as
    fit in ``pass_vectors`` vectors, and at least one; this affects disk usage but not the result.

    ``n_links`` counts the other directly linked rows, including duplicates. ``component_id`` is the smallest
    id in the connected component, and ``kept`` is true if that is the row's own id; a null id is never kept.
    Vectors that are null, empty or zero, or have null or non-finite elements, are never linked, and
    neither are vectors of different lengths. Empty input yields empty output. Existing columns with the
    same names are overwritten.
    """
    if not 0 < threshold <= 1 or not 0 < miss_probability < 1:
        raise ValueError("threshold must be in (0, 1] and miss_probability in (0, 1)")
    valid_vectors = vectors.filter(_is_valid_vector(F.col("embedding")))
    distinct_vectors = valid_vectors.groupBy("embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = save(distinct_vectors.withColumn("node", F.monotonically_increasing_id()))
    n_nodes = nodes.count()
    n_bits, n_tables = plan_lsh_tables(
        n_nodes, threshold, miss_probability, bucket_vectors
    )

    @F.arrow_udf("array<bigint>")
    def hash_embedding(embedding: pa.Array) -> pa.Array:
        return _sign_codes(embedding, n_bits, n_tables, seed)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold, n_bits, seed)

    hashed = save(
        nodes.select(
            "node", "copies", "embedding", hash_embedding("embedding").alias("codes")
        )
    )
    oversized_members = _oversized_bucket_members(
        _bucket_entries(hashed, range(n_tables)), slice_vectors
    )
    cliques = _find_cliques(oversized_members, nodes, threshold)
    edges = cliques
    for tiles in _iter_tiles(
        hashed,
        oversized_members,
        cliques,
        slice_vectors,
        plan_table_passes(n_nodes, n_tables, pass_vectors),
    ):
        edges = edges.union(
            save(
                tiles.groupBy(*_BUCKET_KEYS, *TILE_KEYS).applyInArrow(
                    compare_tile, cliques.schema
                )
            )
        )

    labelled = with_component(nodes, connected_components(edges))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    per_embedding = labelled.join(link_counts, "node", "left").join(
        save(component_ids), "component"
    )
    per_embedding = per_embedding.selectExpr(
        "embedding", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
    )
    joined = vectors.drop("n_links", "component_id").join(
        save(per_embedding), "embedding", "left"
    )
    joined = joined.fillna({"n_links": 0}).withColumn(
        "component_id", F.coalesce("component_id", "vec_id")
    )
    return joined.withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))


def plan_lsh_tables(
    n_vectors: int, threshold: float, miss_probability: float, bucket_vectors: int
) -> tuple[int, int]:
    """Return the bits per code and table count. A hyperplane separates two vectors with probability angle / pi."""
    n_bits = max(2, math.ceil(math.log2(num_partitions(n_vectors, bucket_vectors))))
    collision_probability = (1 - math.acos(threshold) / math.pi) ** n_bits
    return n_bits, math.ceil(
        math.log(miss_probability) / math.log1p(-min(collision_probability, 0.9))
    )


def plan_table_passes(n_vectors: int, n_tables: int, pass_vectors: int) -> list[range]:
    """Return the range of table indices to process in each pass."""
    tables_per_pass = max(1, pass_vectors // max(1, n_vectors))
    return [
        range(start, min(start + tables_per_pass, n_tables))
        for start in range(0, n_tables, tables_per_pass)
    ]


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _bucket_entries(hashed: DataFrame, tables: range) -> DataFrame:
    """Explode each node into one row per table, with its bucket key columns."""
    explode_codes = (
        f"posexplode(slice(codes, {tables.start + 1}, {len(tables)})) AS (table, code)"
    )
    entries = hashed.selectExpr(
        "* EXCEPT (codes)", "size(embedding) AS length", explode_codes
    )
    return entries.withColumn("table", F.col("table") + tables.start)


def _oversized_bucket_members(entries: DataFrame, slice_vectors: int) -> DataFrame:
    """Return the members of buckets larger than one slice, with one member per bucket chosen as ``centre``."""
    sizes = entries.groupBy(_BUCKET_KEYS).agg(
        F.expr("count(*) AS size"), F.expr("min_by(node, xxhash64(node)) AS centre")
    )
    oversized_buckets = broadcast_if_small(
        save(sizes.filter(F.col("size") > slice_vectors))
    )
    return save(
        entries.join(oversized_buckets, _BUCKET_KEYS).select(
            *_BUCKET_KEYS, "node", "centre"
        )
    )


def _find_cliques(
    oversized_members: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return each node near a centre, with its clique's smallest node as ``other`` and its in-clique ``links``."""

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(_paired_cosines(left, right))

    centres = nodes.selectExpr("node AS centre", "embedding AS central")
    candidates = (
        oversized_members.select("node", "centre")
        .distinct()
        .join(nodes, "node")
        .join(centres, "centre")
    )
    near_centre = candidates.filter(
        cosine_similarity("embedding", "central")
        > math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )
    assignments = save(
        near_centre.groupBy("node", "copies").agg(
            F.expr("min_by(centre, xxhash64(centre)) AS centre")
        )
    )
    cliques = save(
        assignments.groupBy("centre").agg(
            F.expr("min(node) AS other"), F.expr("sum(copies) AS members")
        )
    )
    return save(
        assignments.join(cliques, "centre").selectExpr(
            "node", "other", "members - copies AS links"
        )
    )


def _iter_tiles(
    hashed: DataFrame,
    oversized_members: DataFrame,
    cliques: DataFrame,
    slice_vectors: int,
    passes: list[range],
) -> Iterator[DataFrame]:
    """Yield the bucket tiles for each pass. A bucket that is not oversized forms a single tile."""
    clique_labels = cliques.selectExpr("node", "other AS component")
    weighted_members = with_component(oversized_members, clique_labels).withColumn(
        "load", F.lit(1)
    )
    slice_plans = broadcast_if_small(
        save(plan_slices(weighted_members, _BUCKET_KEYS, slice_vectors))
    )
    labelled = with_component(hashed, clique_labels)
    for tables in passes:
        members = _bucket_entries(labelled, tables).join(
            slice_plans, _BUCKET_KEYS, "left"
        )
        yield deal_to_tiles(members.fillna({"open_slices": 1, "settled_slices": 0}))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to avoid overflow or underflow when squared."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _rows_by_length(vectors: pa.ListArray) -> dict[int, np.ndarray]:
    lengths = arrays.list_lengths(vectors)
    return {length: np.flatnonzero(lengths == length) for length in np.unique(lengths)}


def _paired_cosines(
    left_vectors: pa.ListArray, right_vectors: pa.ListArray
) -> np.ndarray:
    cosines = np.empty(len(left_vectors))
    for rows in _rows_by_length(left_vectors).values():
        left = _to_scaled_matrix(left_vectors.take(rows))
        right = _to_scaled_matrix(right_vectors.take(rows))
        cosines[rows] = np.vecdot(left, right) / np.sqrt(
            np.vecdot(left, left) * np.vecdot(right, right)
        )
    return cosines


def _hyperplanes(
    length: int, n_bits: int, n_tables: int, seed: int
) -> Iterator[np.ndarray]:
    """Generate normals for the first ``n_tables`` tables, one column per bit. They are identical in every task."""
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((length, n_bits)) for _ in range(n_tables))


def _hash_vectors(matrix: np.ndarray, normals: np.ndarray) -> np.ndarray:
    return (matrix @ normals > 0) @ (1 << np.arange(normals.shape[1]))


def _sign_codes(
    vectors: pa.ListArray, n_bits: int, n_tables: int, seed: int
) -> pa.ListArray:
    codes = np.zeros((len(vectors), n_tables), np.int64)
    for length, rows in _rows_by_length(vectors).items():
        matrix = _to_scaled_matrix(vectors.take(rows))
        for table, normals in enumerate(_hyperplanes(length, n_bits, n_tables, seed)):
            codes[rows, table] = _hash_vectors(matrix, normals)
    return arrays.to_list_array(
        pa.array(codes.ravel()), np.full(len(vectors), n_tables)
    )


def _filter_non_colliding_pairs(
    matrix: np.ndarray, src: np.ndarray, dst: np.ndarray, tables: Iterator[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that do not share a bucket in any of ``tables``.

    Rehashing the few linked vectors avoids shuffling every vector's full list of codes for every table.
    """
    codes = np.zeros(len(matrix), np.int64)
    for normals in tables:
        if not len(src):
            break
        is_linked = np.zeros(len(matrix), bool)
        is_linked[src] = is_linked[dst] = True
        codes[is_linked] = _hash_vectors(matrix[is_linked], normals)
        non_colliding = codes[src] != codes[dst]
        src, dst = src[non_colliding], dst[non_colliding]
    return src, dst


def _compare_tile(tile: pa.Table, threshold: float, n_bits: int, seed: int) -> pa.Table:
    """Return each linked node's weighted link count and the smallest node in its component within the tile.

    Links already counted by a clique or an earlier table are excluded.
    """
    node, copies, clique = (
        tile[name].to_numpy() for name in ("node", "copies", "component")
    )
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    matrix = _to_scaled_matrix(tile["embedding"].combine_chunks())
    squared_norms = np.vecdot(matrix, matrix)
    cosines = (
        matrix[left]
        @ matrix[right].T
        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
    )
    src, dst = np.nonzero(
        (cosines >= threshold) & (clique[left, None] != clique[right])
    )
    src, dst = left[src], right[dst]
    if np.array_equal(left, right):
        src, dst = src[src < dst], dst[src < dst]
    earlier_tables = _hyperplanes(
        matrix.shape[1], n_bits, tile["table"][0].as_py(), seed
    )
    src, dst = _filter_non_colliding_pairs(matrix, src, dst, earlier_tables)

    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    root = np.arange(len(tile))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    min_node = node.copy()
    np.minimum.at(min_node, root, node)
    return pa.table(
        {"node": node, "other": min_node[root], "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)
