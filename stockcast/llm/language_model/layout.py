"""Partitioning of n-grams into shards, and shard file storage."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from stockcast.llm.kernels import arrays
from stockcast.sources.folders import resolve_task_filesystem

# Each shard has two files: its n-gram trie and the total discounted bigram count for each of its words.
TRIE, WORDS = "trie", "words"


@dataclass(frozen=True)
class ModelLayout:
    """Shard layout and word counts. Word IDs start at 1 in descending frequency order; 0 is out of vocabulary.

    Words in the ID range starting at ``first_ids[k]`` occur ``counts[k]`` times. N tokens yield at most
    sqrt(2 N) distinct counts, which bounds the size of both arrays.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_words: int
    shards: int
    folder: str

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def home(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return each bigram's primary shard by hash partitioning."""
        digest = arrays.mix64(
            arrays.chain_hash(first.astype(np.uint64), second.astype(np.uint64))
        )
        return (digest % self.shards).astype(np.int64)

    def fan(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return each bigram's fanout: the number of shards its trigrams span to fill at most a quarter of each.

        The count of the rarer word is used as an upper bound on the bigram's count.
        """
        return self._fans.take(np.maximum(first, second), mode="clip")

    @cached_property
    def _fans(self) -> np.ndarray:
        """Fanout by word ID. Word k accounts for at most 1/k of all tokens, so fanout is 1 from the last entry on."""
        frequency = self.count_of(np.arange(4 * self.shards + 2)) / max(
            self.n_tokens, 1
        )
        return np.clip(np.ceil(4 * self.shards * frequency), 1, self.shards).astype(
            np.int64
        )

    def deal(self, trigrams: Sequence[np.ndarray]) -> dict[int, np.ndarray]:
        """Partition trigrams by shard, returning the input indices for each non-empty shard."""
        first, second, third = trigrams
        return arrays.positions_by_value(
            (self.home(first, second) + third % self.fan(first, second)) % self.shards
        )

    def deal_words(self, ids: np.ndarray) -> dict[int, np.ndarray]:
        """Partition words by shard, returning their input indices. Word k is stored at offset ``k // shards``."""
        return arrays.positions_by_value(ids % self.shards)

    def write(self, shard: int, extension: str, content: bytes) -> None:
        """Write a shard file atomically via a temporary file. Task retries write identical bytes."""
        file_system, path = resolve_task_filesystem(self.folder)
        file_system.create_dir(path)
        temp_path = f"{path}/{uuid.uuid4().hex}.part"
        with file_system.open_output_stream(temp_path) as file:
            file.write(content)
        file_system.move(temp_path, f"{path}/{shard}.{extension}")

    def open(self, shard: int, extension: str) -> np.ndarray:
        """Memory-map a shard file, or read it into memory if the filesystem is not local."""
        file_system, path = resolve_task_filesystem(self.folder)
        opener = (
            pa.memory_map
            if isinstance(file_system, LocalFileSystem)
            else file_system.open_input_file
        )
        with opener(f"{path}/{shard}.{extension}") as file:
            return np.frombuffer(file.read_buffer(), np.uint8)


def context_trigrams(
    tokens: np.ndarray, ids: np.ndarray, mask: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct ``(previous, current, next)`` IDs of tokens selected by ``mask``, with inverse indices.

    ``tokens`` indexes into ``ids``, whose last entry is the end token. The end token also serves as the left
    context of each text's first token and as its own right context.
    """
    unique_ids, rank = np.unique(ids, return_inverse=True)
    current = rank.astype(np.int32).take(tokens)
    end_rank = int(rank[-1])
    following = np.where(current == end_rank, end_rank, np.roll(current, -1))
    columns, inverse = arrays.distinct_rows(
        np.roll(current, 1)[mask], current[mask], following[mask]
    )
    return [unique_ids.take(column) for column in columns], inverse
