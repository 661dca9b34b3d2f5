"""Lattices of all segmentations of words into vocabulary pieces, with the forward-backward algorithm."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stockcast.llm.kernels import arrays, texts

# Words are split into units of at most this many bytes, and pieces never cross a unit boundary. This
# keeps products of probabilities from underflowing a double.
UNIT_BYTES = 32
_END_SENTINEL = 256
_CELLS_PER_LATTICE = 2**16


class PieceTrie(NamedTuple):
    """A byte-level trie of vocabulary pieces.

    ``edges[n] = (parent + 1) * 257 + byte`` is the edge into node n. ``piece[n]`` is the id of the piece
    ending at that node, or -1 if there is none.
    """

    edges: pd.Index
    piece: np.ndarray

    @classmethod
    def build(cls, pieces: Sequence[bytes]) -> PieceTrie:
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = -1
            for byte in piece:
                node = nodes.setdefault((node + 1) * 257 + byte, len(nodes))
            terminal_nodes.append(node)
        piece_ids = np.full(len(nodes), -1)
        piece_ids[terminal_nodes] = np.arange(len(pieces))
        return cls(pd.Index(list(nodes)), piece_ids)


class Lattice(NamedTuple):
    """A batch of text units and their matching pieces, as ``(start, end, units, pieces)`` arcs sorted by start."""

    word: np.ndarray
    length: np.ndarray
    arcs: list[tuple[int, int, np.ndarray, np.ndarray]]

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Return prefix probabilities summed over all segmentations, indexed by position, unit and model."""
        alpha = np.zeros(
            (self.length.max() + 1, len(self.word), probabilities.shape[1])
        )
        alpha[0] = 1
        for start, end, units, pieces in self.arcs:
            alpha[end][units] += alpha[start].take(units, axis=0) * probabilities.take(
                pieces, axis=0
            )
        return alpha

    def at_end(self, alpha: np.ndarray) -> np.ndarray:
        return alpha[self.length, np.arange(len(self.word))]


def log_likelihoods(
    words: pa.Array, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Return each word's log probability under each model (column of ``probabilities``)."""
    scores = np.zeros((len(words), probabilities.shape[1]))
    for lattice in _iter_lattices(words, trie, probabilities.shape[1]):
        np.add.at(
            scores, lattice.word, np.log(lattice.at_end(lattice.forward(probabilities)))
        )
    return scores


def expected_counts(
    words: pa.Array, counts: np.ndarray, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count over all segmentations, weighting the words by ``counts``."""
    piece_counts = np.zeros(len(probabilities))
    for lattice in _iter_lattices(words, trie, 1):
        alpha = lattice.forward(probabilities[:, None])[..., 0]
        beta = np.zeros_like(alpha)
        beta[lattice.length, np.arange(len(lattice.word))] = counts[
            lattice.word
        ] / lattice.at_end(alpha)
        for start, end, units, pieces in reversed(lattice.arcs):
            arc_beta = probabilities[pieces] * beta[end][units]
            beta[start][units] += arc_beta
            np.add.at(piece_counts, pieces, alpha[start][units] * arc_beta)
    return piece_counts


def _iter_lattices(
    words: pa.Array, trie: PieceTrie, n_models: int
) -> Iterator[Lattice]:
    """Yield lattices of bounded size over ``words``, prefixing each word with a space."""
    data, offsets = texts.text_bytes(
        pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b"")
    )
    word, first_byte, length = arrays.split_spans(offsets[:-1], offsets[1:], UNIT_BYTES)
    by_length = np.argsort(length, kind="stable")
    batch_size = max(256, _CELLS_PER_LATTICE // n_models)
    for batch_start in range(0, len(word), batch_size):
        batch = by_length[batch_start : batch_start + batch_size]
        positions = np.arange(length[batch].max() + 1)[:, None]
        byte_matrix = data.take(first_byte[batch] + positions, mode="clip").astype(
            np.int64
        )
        byte_matrix[positions >= length[batch]] = _END_SENTINEL
        yield Lattice(word[batch], length[batch], list(_iter_arcs(byte_matrix, trie)))


def _iter_arcs(
    byte_matrix: np.ndarray, trie: PieceTrie
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for start in range(len(byte_matrix) - 1):
        units = np.flatnonzero(byte_matrix[start] != _END_SENTINEL)
        node, end = np.full(len(units), -1), start
        while len(units):
            node = trie.edges.get_indexer((node + 1) * 257 + byte_matrix[end][units])
            matched = np.flatnonzero(node >= 0)
            units = units[matched]
            node = node[matched]
            end = end + 1
            pieces = trie.piece[node]
            if len(terminal := np.flatnonzero(pieces >= 0)):
                yield start, end, units[terminal], pieces[terminal]
