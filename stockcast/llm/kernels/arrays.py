"""Index arithmetic and hashing on numpy arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def chain_hash(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(earlier + GOLDEN_RATIO_64) + later


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The operands of ``combine`` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_spans(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans into chunks of at most ``size``. Return each chunk's span index, start and length."""
    chunk_counts = (ends - starts + size - 1) // size
    span_ids = segment_ids(chunk_counts)
    chunk_starts = starts[span_ids] + size * concat_ranges(0, chunk_counts)
    return span_ids, chunk_starts, np.minimum(ends[span_ids] - chunk_starts, size)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def distinct_rows(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows of non-negative columns, and each input row's index into them."""
    keys = columns[0].astype(np.int64, copy=False)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    order, sorted_keys = _sort_with_indices(keys)
    is_new_key = np.ones(len(keys), bool)
    is_new_key[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_new_key) - 1
    unique_indices = order[is_new_key]
    return [column.take(unique_indices) for column in columns], inverse


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted values of a non-negative array.

    When both fit in 63 bits, each value is packed with its index so they are sorted together.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(values)
        return order, values.take(order)
    packed = values.astype(np.int64, copy=False) << index_bits | np.arange(len(values))
    packed.sort()
    return packed & (2**index_bits - 1), packed >> index_bits


def positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value of a non-negative array to its positions, in ascending order."""
    order = np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(
        np.diff(values[order].astype(np.int64, copy=False), prepend=-1)
    )
    return dict(zip(values[order[starts]].tolist(), np.split(order, starts[1:])))


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()
