"""Weighted shingles, probability Jaccard similarity and ProbMinHash signatures.

The similarity follows Moulton and Jiang (2018) and equals standard Jaccard when no shingle repeats.
The signatures follow Ertl (2020).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockcast.llm.kernels import arrays, texts

_COLUMNS_PER_PRODUCT = 4096


class Shingles(NamedTuple):
    """Distinct shingles per text, sorted by text and shingle and weighted by occurrence count."""

    text: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    offsets: np.ndarray


def weighted_shingles(text: pa.Array, shingle_size: int) -> Shingles:
    """Count shingles of ``shingle_size`` lowercased words. Shorter texts yield one shingle, empty texts none."""
    words = texts.split_words(pc.utf8_lower(text))
    padded_counts = np.maximum(words.counts, shingle_size)
    starts = arrays.lengths_to_offsets(padded_counts)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = (padded_counts - shingle_size + 1) * (words.counts > 0)
    hashes = arrays.sliding_reduce(padded, shingle_size, arrays.chain_hash)[
        arrays.concat_ranges(starts[:-1], counts)
    ]
    text_idx, shingle, weight = texts.count_terms(arrays.segment_ids(counts), hashes)
    return Shingles(
        text_idx, shingle, weight, np.searchsorted(text_idx, np.arange(len(text) + 1))
    )


def signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute one signature row per text. Two texts match in a register with probability equal to their similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival is
    assigned to a random register, which stores the earliest shingle. Sampling stops for a shingle once its
    arrival time reaches the maximum over its text's registers, so most shingles of a long text need one draw.
    """
    n_texts = len(shingles.offsets) - 1
    min_arrival = np.full(n_texts * n_registers, np.inf)
    signature = np.zeros(n_texts * n_registers, np.uint64)
    text_idx, shingle, weight = shingles.text, shingles.shingle, shingles.weight
    elapsed, n_draws = np.zeros(len(text_idx)), 0
    while len(text_idx):
        batch_size = n_draws // 2 + 1
        steps = (
            np.arange(n_draws + 1, n_draws + batch_size + 1, dtype=np.uint64)
            * arrays.GOLDEN_RATIO_64
        )
        random_bits = arrays.mix64(shingle + steps[:, None])
        interarrival = -np.log(((random_bits >> 24).astype(np.int64) + 0.5) / 2**40)
        arrival = elapsed + np.cumsum(interarrival, axis=0) / weight
        register = text_idx * n_registers + (
            ((random_bits & (2**24 - 1)).astype(np.int64) * n_registers) >> 24
        )
        np.minimum.at(min_arrival, register.ravel(), arrival.ravel())
        is_min = arrival == min_arrival[register]
        signature[register[is_min]] = np.broadcast_to(shingle, is_min.shape)[is_min]
        active = (
            arrival[-1]
            < min_arrival.reshape(n_texts, n_registers).max(axis=1)[text_idx]
        )
        text_idx, shingle, weight, elapsed = (
            values[active] for values in (text_idx, shingle, weight, arrival[-1])
        )
        n_draws += batch_size
    return signature.reshape(n_texts, n_registers)


def probability_jaccard(shingles: Shingles, left_idx: int, right_idx: int) -> float:
    """Compute the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared shingles i in O(n log n)."""
    x_slice, y_slice = (
        slice(*shingles.offsets[text_idx : text_idx + 2])
        for text_idx in (left_idx, right_idx)
    )
    _, x_indices, y_indices = np.intersect1d(
        shingles.shingle[x_slice], shingles.shingle[y_slice], True, True
    )
    x = shingles.weight[x_slice][x_indices]
    y = shingles.weight[y_slice][y_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_dominant_sum = shingles.weight[x_slice].sum() - np.cumsum(x)
    y_dominant_sum = shingles.weight[y_slice].sum() - y.sum() + np.cumsum(y)
    return float((1 / (x_dominant_sum / x + y_dominant_sum / y)).sum())


def similarity_bounds(shingles: Shingles) -> np.ndarray:
    """Compute an upper bound on the similarity of each pair of texts. The bound is tight for equal weights.

    If shared shingles make up fractions a and b of the two texts' weights, the bound is 1 / (1/a + 1/b - 1).
    """
    n_texts = len(shingles.offsets) - 1
    _, column, doc_freq = np.unique(
        shingles.shingle, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[column] > 1
    column = (np.cumsum(doc_freq > 1) - 1)[column[is_shared]]
    text_idx = shingles.text[is_shared]
    normalized_weight = (
        shingles.weight[is_shared]
        / np.bincount(shingles.text, shingles.weight)[text_idx]
    )
    overlap = np.zeros((n_texts, n_texts))
    for start in range(0, column.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        in_chunk = (start <= column) & (column < start + _COLUMNS_PER_PRODUCT)
        weight_matrix = np.zeros((n_texts, column[in_chunk].max() - start + 1))
        weight_matrix[text_idx[in_chunk], column[in_chunk] - start] = normalized_weight[
            in_chunk
        ]
        overlap += weight_matrix @ np.sign(weight_matrix).T
    product = overlap * overlap.T
    return np.divide(
        product,
        overlap + overlap.T - product,
        out=np.zeros_like(product),
        where=product > 0,
    )
