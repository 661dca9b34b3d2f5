"""Word splitting, hashing and span operations on text batches stored in one byte buffer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockcast.llm.kernels import arrays

SPANS_TYPE = "array<struct<start bigint, end bigint>>"
_MAX_TEXTS = 4096
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_TERM_BITS = 48


def iter_batch_slices(texts: pa.Array, max_bytes: int = 2**19) -> Iterator[slice]:
    """Yield slices of up to ``max_bytes`` to bound memory use. An oversized text gets its own slice."""
    offsets = arrays.lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + _MAX_TEXTS)
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``iter_batch_slices`` to its ``text`` column."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], max_bytes):
            yield batch[batch_slice]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and each text's offset. Nulls are treated as empty."""
    _, offsets, data = (
        binary := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from consecutive slices of ``data`` with the given lengths."""
    buffers = [
        None,
        pa.py_buffer(arrays.lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


class Words(NamedTuple):
    """Tokenized texts: each word's byte span in ``data`` and the index of each text's first word."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.data[_is_word_byte(self.data)], self.ends - self.starts
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        word_idx, start, length = arrays.split_spans(self.starts, self.ends, 8)
        remaining = (self.ends[word_idx] - start).astype(np.uint64)
        terms = arrays.mix64(
            arrays.chain_hash(
                remaining, uint64_windows(self.data)[start] & _LOW_BYTE_MASKS[length]
            )
        )
        return np.diff(np.cumsum(terms)[remaining <= 8], prepend=np.uint64(0))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = text_bytes(texts)
    in_word = _is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def join_words(words: pa.Array) -> bytes:
    """Join words into a space-delimited byte string that round-trips through ``split_words``."""
    return pc.binary_join(arrays.to_list_array(words, [len(words)]), b" ")[0].as_py()


def count_terms(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed terms in up to 65,536 texts. Return text index, 48-bit term and count, sorted by text and term."""
    keys = (text_idx.astype(np.uint64) << _TERM_BITS) | (hashes >> (64 - _TERM_BITS))
    unique_keys, counts = np.unique(keys, return_counts=True)
    return (
        (unique_keys >> _TERM_BITS).astype(np.int64),
        unique_keys & (2**_TERM_BITS - 1),
        counts,
    )


class Spans(NamedTuple):
    """Sorted half-open spans, each with a text index and offsets relative to the start of that text."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def covered(self, n_texts: int) -> np.ndarray:
        """Return the total span length per text."""
        return np.bincount(self.text, self.ends - self.starts, n_texts).astype(np.int64)

    def lists(self, n_texts: int) -> pa.ListArray:
        """Return one list of spans per text, matching ``SPANS_TYPE``."""
        spans = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return arrays.to_list_array(spans, np.bincount(self.text, minlength=n_texts))


def merged_spans(span_lists: pa.ListArray) -> Spans:
    """Return the union of each text's spans from a ``SPANS_TYPE`` column."""
    spans = span_lists.flatten()
    text_prefix = arrays.segment_ids(arrays.list_lengths(span_lists)) << 32
    starts, ends = arrays.merge_spans(
        *(text_prefix + spans.field(name).to_numpy() for name in ("start", "end"))
    )
    return Spans(starts >> 32, starts % 2**32, ends % 2**32)


def remove_byte_spans(data: np.ndarray, offsets: np.ndarray, spans: Spans) -> pa.Array:
    """Return the texts with the bytes in ``spans`` removed. Spans must not overlap."""
    boundaries = (
        np.column_stack([spans.starts, spans.ends]) + offsets[spans.text, None]
    ).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return binary_array(
        data[keep_mask], np.diff(offsets) - spans.covered(len(offsets) - 1)
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 32) & ((data < 9) | (data > 13))
