"""Content-defined anchors based on winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window's anchor position is selected using only that window's content. The k-gram starting at the
anchor is the window's core. Identical windows therefore have identical cores at the same offset, and a
window with a unique core is guaranteed to be unique. Adjacent windows usually share an anchor, so one
segment represents many windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stockcast.llm.kernels.arrays import sliding_reduce

_POSITION_MASK = np.uint64(2**32 - 1)


class Segments(NamedTuple):
    """Runs of windows sharing an anchor. The windows start at batch offsets ``start`` through ``end - 1``."""

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_segments(
    priority: np.ndarray, offsets: np.ndarray, window: int, core: int
) -> Segments:
    """Group all windows of each text into segments.

    ``priority`` holds one hash per position, which must depend only on the core starting at that position.
    """
    has_full_window = np.diff(offsets) >= window
    sort_keys = (priority & ~_POSITION_MASK) | np.arange(len(priority), dtype=np.uint64)
    min_keys = sliding_reduce(sort_keys, window - core + 1, np.minimum)
    anchor_changes = np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1
    text_boundaries = [
        offsets[:-1][has_full_window],
        offsets[1:][has_full_window] - window + 1,
    ]
    boundaries = np.sort(np.concatenate([anchor_changes, *text_boundaries]))
    start, end = boundaries[:-1], boundaries[1:]
    text_ids = np.searchsorted(offsets, start, "right") - 1
    valid = (start < end) & (start + window <= offsets[text_ids + 1])
    return Segments(
        text_ids[valid],
        (min_keys[start[valid]] & _POSITION_MASK).astype(np.int64),
        start[valid],
        end[valid],
    )
