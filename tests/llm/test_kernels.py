"""Tests for the array kernels against pure-Python reference implementations."""

import math
from bisect import bisect_left
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockcast.llm.kernels import arrays, elias_fano, lattice, ngram_trie, texts
from stockcast.llm.kernels.anchors import find_segments
from stockcast.llm.kernels.multikey import common_prefix_lengths, multikey_quicksort
from stockcast.llm.kernels.packing import pack, unpack
from tests.llm.support import split_words

examples = settings(deadline=None, derandomize=True, database=None)


@examples
@given(
    st.lists(st.none() | st.text("ab \n\t\x00é ", max_size=40), min_size=1, max_size=8)
)
def test_word_splitting_and_hashing(rows):
    words = texts.split_words(pa.array(["sliced off", *rows], pa.string())[1:])
    expected = [word for row in rows for word in split_words(row)]
    assert [word.decode() for word in words.values().to_pylist()] == expected
    assert words.counts.tolist() == [len(split_words(row)) for row in rows]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@examples
@given(st.lists(st.text("ab\x00é", min_size=1, max_size=12), max_size=8))
def test_join_and_split_words_round_trip(words):
    encoded_words = pa.array([word.encode() for word in words], pa.binary())
    assert (
        texts.split_words(pa.array([texts.join_words(encoded_words)]))
        .values()
        .equals(encoded_words)
    )


@examples
@given(st.lists(st.sampled_from([0, 1, 255, 256, 70_000]), max_size=30))
def test_positions_by_value(values):
    actual = arrays.positions_by_value(np.array(values, np.uint64))
    expected = {
        value: [i for i, element in enumerate(values) if element == value]
        for value in values
    }
    assert {
        value: positions.tolist() for value, positions in actual.items()
    } == expected


@pytest.mark.parametrize("largest", [3, 2**29, 2**30, 2**31 - 1, 2**58])
def test_distinct_rows_with_and_without_spare_bits_for_indices(largest):
    rows = [
        (largest, 0),
        (0, largest),
        (largest, largest),
        (0, largest),
        (1, 1),
        (largest, 0),
    ]
    columns, inverse_indices = arrays.distinct_rows(
        *np.array(rows, np.min_scalar_type(-largest)).T
    )
    unique_rows = list(zip(*(column.tolist() for column in columns)))
    assert (
        unique_rows == sorted(set(rows))
        and [unique_rows[i] for i in inverse_indices] == rows
    )


@examples
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=19, max_size=19),
        min_size=1,
        max_size=60,
    )
)
def test_multikey_quicksort_and_common_prefixes(rows):
    strings = np.array(rows + rows[:3], np.uint8)
    sorted_strings = strings[multikey_quicksort(strings)]
    expected = sorted(strings.tolist())
    assert sorted_strings.tolist() == expected
    assert common_prefix_lengths(sorted_strings).tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(expected, expected[1:])),
    ]


@examples
@given(st.lists(st.lists(st.integers(0, 3), max_size=30), min_size=1, max_size=5))
def test_segments_cover_each_window_once_anchored_at_leftmost_minimum(sequences):
    values = np.array(
        [value for sequence in sequences for value in sequence], np.uint64
    )
    offsets = arrays.lengths_to_offsets([len(sequence) for sequence in sequences])
    segments = find_segments(values << 32, offsets, window=7, core=3)
    anchors = [
        (start, anchor)
        for _, anchor, first, end in zip(*segments)
        for start in range(first, end)
    ]
    starts = [
        start
        for first, end in zip(offsets, offsets[1:])
        for start in range(first, end - 6)
    ]
    assert anchors == [
        (start, start + values[start : start + 5].argmin()) for start in starts
    ]


@examples
@given(
    st.lists(
        st.integers(0, 300) | st.integers(0, 2**45), min_size=1, max_size=200
    ).map(sorted)
)
def test_elias_fano_access_and_successor(values):
    sequence = elias_fano.EliasFano(
        np.frombuffer(elias_fano.encode(np.array(values)), np.uint8)
    )
    assert sequence[np.arange(len(sequence))].tolist() == values
    targets = [0, 2**50, *values, *(value + 1 for value in values)]
    indices, is_exact_match = sequence.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_exact_match.tolist() == [target in values for target in targets]


def test_elias_fano_overhead_is_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 256 * 100_000, 100_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 10.01


def test_probability_quantisation_error_is_bounded():
    probabilities = np.logspace(-9, 0, 5000)
    decoded = ngram_trie.CODE_TO_PROBABILITY[ngram_trie.quantise(probabilities)]
    assert np.abs(np.log10(decoded / probabilities)).max() < 0.045
    assert ngram_trie.CODE_TO_PROBABILITY[
        ngram_trie.quantise(np.array([0.0, 1.0]))
    ].tolist() == [0, 1]


@examples
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**30, 2**40])] * 3), max_size=30))
def test_packing_and_distinct_rows_support_large_integers(rows):
    columns = [
        unpack(pack(column)) for column in np.array(rows, np.int64).reshape(-1, 3).T
    ]
    deduped_columns, inverse_indices = arrays.distinct_rows(*columns)
    unique_rows = list(zip(*(column.tolist() for column in deduped_columns)))
    assert unique_rows == sorted(set(rows))
    assert [unique_rows[i] for i in inverse_indices] == rows


def test_forward_backward_matches_brute_force_segmentation():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"bab", b" aba", b"aaaab"]
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(pieces)), 2).T
    words = [b"a", b"abab", b"bbb", b"aaaabababa"]
    counts = np.array([3, 1, 2, 5])

    def enumerate_segmentations(suffix: bytes) -> list[list[int]]:
        matching_ids = [
            piece_id
            for piece_id, piece in enumerate(pieces)
            if suffix.startswith(piece)
        ]
        return (
            [
                [i, *tail]
                for i in matching_ids
                for tail in enumerate_segmentations(suffix[len(pieces[i]) :])
            ]
            if suffix
            else [[]]
        )

    likelihoods, expected_counts = [], Counter()
    for word, count in zip(words, counts):
        paths = [
            (path, probabilities[path].prod(axis=0))
            for path in enumerate_segmentations(b" " + word)
        ]
        likelihoods.append(sum(path_probs for _, path_probs in paths))
        for path, path_probs in paths:
            for piece_id in path:
                expected_counts[piece_id] += count * path_probs[0] / likelihoods[-1][0]

    trie = lattice.PieceTrie.build(pieces)
    assert lattice.log_likelihoods(
        pa.array(words), trie, probabilities
    ) == pytest.approx(np.log(likelihoods))
    actual = lattice.expected_counts(pa.array(words), counts, trie, probabilities[:, 0])
    assert actual == pytest.approx(
        [expected_counts[piece_id] for piece_id in range(len(pieces))]
    )
    assert math.isfinite(
        lattice.log_likelihoods(pa.array([b"b" * 50_000]), trie, probabilities).sum()
    )
