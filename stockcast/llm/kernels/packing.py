"""Serialise non-negative integer arrays to compact bytes, for shuffling many small values in one row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Split values into byte planes and compress them. The higher planes are nearly constant and compress well."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    unsigned = values.astype("<u4" if width <= 4 else "<u8")
    planes = b"".join(
        (unsigned >> 8 * plane).astype(np.uint8) for plane in range(width)
    )
    return bytes([width]) + zstandard.compress(planes, 1)


def unpack(packed: bytes | None) -> np.ndarray:
    """Decode the output of ``pack``. Return an empty array for a null."""
    if packed is None:
        return np.zeros(0, np.int64)
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    """Unpack and concatenate a column of packed arrays."""
    return np.concatenate([unpack(packed) for packed in column.to_pylist()])
