"""An Elias-Fano trigram trie (Pibiri and Venturini, 2017), with probabilities quantised to one byte.

Each level stores the last word ids of its n-grams, grouped by context. Each group is offset by the last
value of the previous group, which makes the sequence monotone. The group pointers are also monotone.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stockcast.llm.kernels import elias_fano
from stockcast.llm.kernels.arrays import distinct_rows, lengths_to_offsets

# A code is proportional to the square root of -log10(p), so higher probabilities get finer resolution.
CERTAIN, IMPOSSIBLE = 0, 255
_DECADES = 14
CODE_TO_PROBABILITY = np.append(
    10.0 ** (-_DECADES * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0.0
)
# Returned by ``lookup_trigrams`` when even the leading bigram is missing.
UNSEEN_CODES = np.array([IMPOSSIBLE, CERTAIN, IMPOSSIBLE], np.uint8)
_NUM_SECTIONS = 9


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map probabilities to the nearest one-byte codes. 0 and 1 are represented exactly."""
    neg_log10 = -np.log10(np.clip(probabilities, 10.0**-_DECADES, 1))
    codes = np.rint((IMPOSSIBLE - 1) * np.sqrt(neg_log10 / _DECADES))
    return np.where(probabilities > 0, codes, IMPOSSIBLE).astype(np.uint8)


def build_trie(
    pairs: Sequence[np.ndarray],
    pair_probability: np.ndarray,
    pair_backoff: np.ndarray,
    triples: Sequence[np.ndarray],
    triple_probability: np.ndarray,
) -> bytes:
    """Encode distinct n-grams of 1-based word ids, in any order. Every trigram's prefix must be in ``pairs``."""
    (first_words,), first_node = distinct_rows(pairs[0])
    _, node = distinct_rows(*(np.concatenate(column) for column in zip(pairs, triples)))
    pair_order = np.argsort(node[: len(first_node)])
    pair_node = node[len(first_node) :]
    triple_order = np.lexsort([triples[2], pair_node])
    sections = [
        *_encode_level(np.zeros_like(first_words), first_words, 1),
        *_encode_level(first_node[pair_order], pairs[1][pair_order], len(first_words)),
        *_encode_level(
            pair_node[triple_order], triples[2][triple_order], len(pair_order)
        ),
        quantise(pair_probability[pair_order]).tobytes(),
        quantise(pair_backoff[pair_order]).tobytes(),
        quantise(triple_probability[triple_order]).tobytes(),
    ]
    return np.array([len(section) for section in sections], "<i8").tobytes() + b"".join(
        sections
    )


def lookup_trigrams(trie: np.ndarray, triples: Sequence[np.ndarray]) -> np.ndarray:
    """Return three codes per trigram: its leading bigram's probability and back-off weight, and its own probability."""
    lengths = trie[: 8 * _NUM_SECTIONS].view("<i8")
    sections = np.split(trie[8 * _NUM_SECTIONS :], np.cumsum(lengths)[:-1])
    codes = np.tile(UNSEEN_CODES, (len(triples[0]), 1))
    query = np.arange(len(codes))
    node = np.zeros_like(query)
    for level, code_columns in enumerate([(), (0, 1), (2,)]):
        pointers, words = map(elias_fano.EliasFano, sections[2 * level : 2 * level + 2])
        node = _find_children(pointers, words, node, triples[level][query])
        query, node = query[node >= 0], node[node >= 0]
        for column in code_columns:
            codes[query, column] = sections[6 + column][node]
    return codes


def _encode_level(
    parent: np.ndarray, word: np.ndarray, n_parents: int
) -> tuple[bytes, bytes]:
    deltas = np.where(np.diff(parent, prepend=-1) == 0, np.diff(word, prepend=0), word)
    pointers = lengths_to_offsets(np.bincount(parent, minlength=n_parents))
    return elias_fano.encode(pointers), elias_fano.encode(lengths_to_offsets(deltas))


def _find_children(
    pointers: elias_fano.EliasFano,
    words: elias_fano.EliasFano,
    parent: np.ndarray,
    word: np.ndarray,
) -> np.ndarray:
    """Return the child node for each parent and word, or -1, using successor search from the context's base."""
    (parent, word), inverse = distinct_rows(parent, word)
    is_new_context = np.diff(parent, prepend=-1) > 0
    contexts = parent[is_new_context]
    context_index = np.cumsum(is_new_context) - 1
    base = words[pointers[contexts]]
    last = pointers[contexts + 1]
    index, is_match = words.successor(base[context_index] + word)
    return np.where(
        is_match & (word > 0) & (index <= last[context_index]), index - 1, -1
    )[inverse]
