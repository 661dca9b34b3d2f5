"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from stockcast.llm.common.tiles import deal_to_tiles
from stockcast.llm.embedding_dedup import (
    group_similar_vectors,
    plan_lsh_tables,
    plan_table_passes,
)
from stockcast.llm.tables import read_corpus_table
from tests.llm.support import components, table
from tests.support.compare import collect_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def collect_dedup_results(vectors_df, **options) -> dict:
    rows = collect_rows(group_similar_vectors(vectors_df, **options))
    return {
        row["vec_id"]: (row["n_links"], row["component_id"], row["kept"])
        for row in rows
    }


def brute_force_dedup(matrix: np.ndarray, ids: list[int]) -> dict:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = components(ids, np.array(ids)[np.argwhere(adjacency)].tolist())
    return {
        vec_id: (links.sum(), component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, links in zip(ids, adjacency)
    }


@pytest.mark.parametrize(
    "passes", [{}, {"pass_vectors": 3_000}], ids=["one pass", "several passes"]
)
def test_links_and_components_match_brute_force(spark, passes):
    rng = np.random.default_rng(0)
    cluster = rng.standard_normal(24) + 0.35 * rng.standard_normal((150, 24))
    angles = 0.3 * np.arange(15)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 22)])
    duplicates = [
        *(cluster[1] + 0.12 * rng.standard_normal((120, 24))),
        *[cluster[0]] * 100,
        *[cluster[1]] * 9,
    ]
    matrix = rng.permutation(
        np.vstack([cluster, chain, duplicates, rng.standard_normal((100, 24))])
    )

    actual = collect_dedup_results(
        table(spark, enumerate(matrix.tolist()), SCHEMA),
        bucket_vectors=8,
        slice_vectors=30,
        **passes,
    )
    assert actual == brute_force_dedup(matrix, list(range(len(matrix))))


def test_default_settings_match_brute_force_on_sample_data(spark, sample_tables):
    vectors_df = read_corpus_table(spark, sample_tables, "embeddings")
    ids, embeddings = map(
        list, zip(*vectors_df.select("vec_id", "embedding").collect())
    )
    assert collect_dedup_results(vectors_df) == brute_force_dedup(
        np.array(embeddings), ids
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    replication_factors = []

    def spy_deal_to_tiles(members_df):
        replication_factors.append(
            deal_to_tiles(members_df).count() / members_df.count()
        )
        return deal_to_tiles(members_df)

    monkeypatch.setattr(
        "stockcast.llm.embedding_dedup.deal_to_tiles", spy_deal_to_tiles
    )
    matrix = np.random.default_rng(0).standard_normal((2100, 32))
    matrix[100:] = matrix[100] + 0.05 * matrix[100:]
    actual = collect_dedup_results(
        table(spark, enumerate(matrix.tolist()), SCHEMA), slice_vectors=50
    )
    assert actual == {
        vec_id: (0, vec_id, True) if vec_id < 100 else (1999, 100, vec_id == 100)
        for vec_id in range(2100)
    }
    assert replication_factors[0] < 3


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [3.0, 1.0, 0.0],
        [3.0, 0.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0, 0.0],
    ]
    actual = collect_dedup_results(
        table(
            spark,
            [*enumerate(valid_vectors + invalid_vectors), (None, [2.0, 2.0, 0.0, 0.0])],
            SCHEMA,
        )
    )
    expected = {
        0: (1, 0, True),
        1: (1, 0, False),
        2: (1, 2, True),
        3: (1, 2, False),
        4: (1, 4, True),
    }
    assert actual == expected | {None: (1, 4, False)} | {
        vec_id: (0, vec_id, True) for vec_id in range(5, 17)
    }


def test_lsh_false_negative_rate_is_bounded_across_input_sizes():
    for n_vectors in (0, 10**3, 10**6, 10**9):
        n_bits, n_tables = plan_lsh_tables(n_vectors, 0.9, 1e-4, 512)
        assert n_vectors / 2**n_bits <= 512
        assert (1 - (1 - math.acos(0.9) / math.pi) ** n_bits) ** n_tables <= 1e-4


def test_passes_cover_each_table_once_with_bounded_shuffle_size():
    for n_vectors in (0, 10**3, 10**6, 10**9):
        _, n_tables = plan_lsh_tables(n_vectors, 0.9, 1e-4, 512)
        passes = plan_table_passes(n_vectors, n_tables, 2**22)
        assert [table_id for table_ids in passes for table_id in table_ids] == list(
            range(n_tables)
        )
        assert max(map(len, passes)) * n_vectors <= max(n_vectors, 2**22)
