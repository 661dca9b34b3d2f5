"""Tests for ProbMinHash and near-duplicate grouping against exact pairwise similarity."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from stockcast.llm.common.tiles import deal_to_tiles
from stockcast.llm.kernels import probminhash
from stockcast.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import components, documents, edited, generate_text, split_words
from tests.support.compare import collect_rows

WEIGHTED_TEXTS = [
    "a a a a a b c",
    "a b b b c d",
    "a b c",
    "a a b b c c",
    "d e",
    generate_text(0, 300) + " a b c" * 90,
]


def count_shingles(text: str, size: int) -> Counter:
    words = split_words(text.lower())
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    )


def probability_jaccard(x: Counter, y: Counter) -> Fraction:
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(
            n * max(Fraction(xj, xi), Fraction(yj, yi))
            for (xj, yj), n in weight_pair_counts.items()
        )
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


def test_exact_similarity_upper_bound_and_minhash_estimate():
    shingles = probminhash.weighted_shingles(pa.array(WEIGHTED_TEXTS), 1)
    signatures = probminhash.signatures(shingles, 8192)
    bounds = probminhash.similarity_bounds(shingles)
    for i, j in combinations(range(len(WEIGHTED_TEXTS)), 2):
        expected = float(
            probability_jaccard(
                count_shingles(WEIGHTED_TEXTS[i], 1),
                count_shingles(WEIGHTED_TEXTS[j], 1),
            )
        )
        assert probminhash.probability_jaccard(shingles, i, j) == pytest.approx(
            expected
        )
        assert bounds[i, j] >= expected - 1e-12
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.02
        )


def test_signatures_are_independent_of_batching():
    def compute_signatures(texts):
        return probminhash.signatures(
            probminhash.weighted_shingles(pa.array(texts), 5), 192
        ).tolist()

    assert compute_signatures(WEIGHTED_TEXTS) == [
        compute_signatures([text])[0] for text in WEIGHTED_TEXTS
    ]


def test_groups_match_brute_force_connected_components(spark):
    variants = [edited(generate_text(0, 150), seed, 1 + seed % 4) for seed in range(90)]
    chain = [generate_text(1, 120)]
    for step in range(25):
        chain.append(edited(chain[-1], step, 2))
    boundary_texts = [
        generate_text(2, 14),
        generate_text(2, 12),
        generate_text(3, 14),
        generate_text(3, 11),
    ]
    texts = (
        variants
        + chain
        + boundary_texts
        + [generate_text(4, 80)] * 30
        + [generate_text(seed, 50) for seed in range(10, 30)]
    )
    shingle_counts = [count_shingles(text, 5) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if probability_jaccard(shingle_counts[i], shingle_counts[j]) >= Fraction(4, 5)
    ]
    expected = components(range(len(texts)), edges)
    group_sizes = Counter(expected.values())
    assert (
        1 < len({expected[doc_id] for doc_id in range(len(variants))}) < len(variants)
    )

    grouped_df = group_near_duplicates(
        documents(spark, texts), NearDedupSettings(slice_bytes=40_000)
    )
    actual = {
        row["doc_id"]: (row["group_id"], row["group_size"], row["kept"])
        for row in collect_rows(grouped_df)
    }
    assert actual == {
        doc_id: (group_id, group_sizes[group_id], doc_id == group_id)
        for doc_id, group_id in expected.items()
    }


def test_groups_variants_of_one_text_without_pairwise_comparison(spark, monkeypatch):
    def assert_empty_and_tile(members_df):
        assert members_df.isEmpty()
        return deal_to_tiles(members_df)

    monkeypatch.setattr("stockcast.llm.near_dedup.deal_to_tiles", assert_empty_and_tile)
    original = generate_text(0, 150)
    grouped_df = group_near_duplicates(
        documents(
            spark, [*(edited(original, seed, 3) for seed in range(1500)), original]
        )
    )
    assert grouped_df.select("group_id", "group_size").distinct().collect() == [
        (0, 1501)
    ]


def test_keeps_one_row_per_group_for_edge_case_rows(spark):
    expected_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "Two words"),
        (8, "two more"),
        (9, generate_text(0, 30)),
    ]
    expected_rows += [(9, generate_text(1, 30)), (None, generate_text(2, 30))]
    duplicate_rows = [
        (6, "two\nWORDS "),
        (9, generate_text(0, 30)),
        (None, generate_text(1, 30)),
        (None, generate_text(2, 30)),
    ]
    deduped_df = drop_near_duplicates(documents(spark, duplicate_rows + expected_rows))
    assert Counter(map(tuple, deduped_df.collect())) == Counter(expected_rows)
