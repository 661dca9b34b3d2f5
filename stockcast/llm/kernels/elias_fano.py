"""Elias-Fano coding of non-decreasing sequences, with random access and successor search.

A value's low bits are stored verbatim. Its high bits are stored in unary: a 0 starts the bucket for each
possible high part, followed by a 1 for every value in that bucket. All queries take and return arrays.
"""

from __future__ import annotations

import numpy as np

from stockcast.llm.kernels.arrays import lengths_to_offsets

_HEADER_WORDS = 4
# Lookup table of bit positions for each byte value, with the set bits listed first.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty sequence in about ``2 + log2(max_value / count)`` bits per value."""
    max_value = int(values[-1])
    low_width = max(0, (max_value // len(values)).bit_length() - 1)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    lows = _pack_bits(
        np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_width].ravel()
    )
    unary = np.zeros(len(values) + (max_value >> low_width) + 3, np.uint8)
    unary[(values >> low_width) + np.arange(1, len(values) + 1)] = 1
    return (
        np.array([len(values), max_value, low_width, len(lows)], "<i8").tobytes()
        + lows
        + _pack_bits(unary)
    )


class EliasFano:
    """A zero-copy view of an encoded sequence. Only the rank directories are allocated."""

    def __init__(self, encoded: np.ndarray) -> None:
        header = encoded[: 8 * _HEADER_WORDS]
        body = encoded[8 * _HEADER_WORDS :]
        self._count, self._largest, self._width, low_bytes = header.view("<i8").tolist()
        self._lows = np.ndarray(low_bytes - 7, "<i8", body, strides=1)
        self._highs = body[low_bytes:].view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return (self._select(index, ones=True) - index - 1) << self._width | self._low(
            index
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``len(self)`` if none) and an exact-match mask."""
        high, low = np.divmod(np.minimum(targets, self._largest + 1), 1 << self._width)
        index = self._select(high, ones=False) - high
        end = self._select(high + 1, ones=False) - high - 1
        upper_bound = end.copy()
        active = np.flatnonzero(index < upper_bound)
        while len(active):
            middle = (index[active] + upper_bound[active]) >> 1
            below_target = self._low(middle) < low[active]
            index[active[below_target]] = middle[below_target] + 1
            upper_bound[active[~below_target]] = middle[~below_target]
            active = active[index[active] < upper_bound[active]]
        return index, (index < end) & (self._low(index) == low)

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self._width
        return self._lows[bit_offset >> 3] >> (bit_offset & 7) & (
            (1 << self._width) - 1
        )

    def _select(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the 1 bit (or 0 bit, if ``ones`` is false) with the given zero-based ``rank``."""
        rank_directory = self._ones_before if ones else self._zeros_before
        word = np.searchsorted(rank_directory, rank, "right") - 1
        bits = self._highs[word] if ones else ~self._highs[word]
        rank = (rank - rank_directory[word]).astype(np.uint8)
        offset = np.zeros(len(word), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(
                bits >> offset & np.uint64(2**half_width - 1)
            )
            in_upper_half = rank >= lower_popcount
            rank -= lower_popcount * in_upper_half
            offset += np.uint8(half_width) * in_upper_half
        return (
            64 * word
            + offset
            + _SELECT_IN_BYTE[(bits >> offset & 255).astype(np.int64) * 8 + rank]
        )


def _pack_bits(bits: np.ndarray) -> bytes:
    """Pack bits into 64-bit words, adding a padding word so that reads near the end stay in bounds."""
    return np.packbits(
        np.pad(bits, (0, -len(bits) % 64 + 64)), bitorder="little"
    ).tobytes()
