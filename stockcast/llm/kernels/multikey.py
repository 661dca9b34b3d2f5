"""Multikey quicksort (Bentley and Sedgewick, 1997) on rows of bytes, using eight-byte keys."""

from __future__ import annotations

import numpy as np

from stockcast.llm.kernels.arrays import segment_ids, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix.

    Each group is partitioned three ways around a pivot key, and only the partition equal to the pivot
    advances to the next key. Each step is vectorised across all unsorted groups.
    """
    padded = np.pad(strings, [(0, 0), (0, -strings.shape[1] % 8)])
    keys = np.ascontiguousarray(padded).view(">u8").astype(np.uint64)
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    start = np.array([0])
    size = np.array([len(keys)])
    depth = np.array([0])
    while (unsorted := (size > 1) & (depth < keys.shape[1])).any():
        start = start[unsorted]
        size = size[unsorted]
        depth = depth[unsorted]
        group = segment_ids(size)
        rows = order[concat_ranges(start, size)]
        key = keys[rows, depth[group]]
        pivot = keys[order[start + rng.integers(size)], depth][group]
        partitions = []
        for mask, depth_increment in (
            (key < pivot, 0),
            (key == pivot, 1),
            (key > pivot, 0),
        ):
            count = np.bincount(group[mask], minlength=len(start))
            order[concat_ranges(start, count)] = rows[mask]
            partitions.append((start, count, depth + depth_increment))
            start = start + count
        start, size, depth = map(np.concatenate, zip(*partitions))
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or 0 for the first row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    differs[1:, :-1] = strings[1:] != strings[:-1]
    return differs.argmax(axis=1)
