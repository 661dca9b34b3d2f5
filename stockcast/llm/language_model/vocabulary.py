"""Build a corpus vocabulary and assign word ids, using hash partitions that each fit in one task.

Only block dictionaries are shuffled, not tokens, so even the most frequent word is sent once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.cluster import task_count
from stockcast.llm.common.prefix_sums import with_prefix_sums
from stockcast.llm.common.staging import num_partitions, save, total
from stockcast.llm.kernels import arrays, texts
from stockcast.llm.kernels.packing import pack, unpack, unpack_all
from stockcast.llm.language_model.blocks import iter_rows

_ENTRIES_SCHEMA = "part bigint, block bigint, words binary, slots binary, counts binary"
_WORD_COUNTS_SCHEMA = (
    "part bigint, words binary, runs array<struct<count bigint, size bigint>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Training vocabulary, with ids assigned from 1 in descending order of frequency.

    ``words`` has one row per partition (``part``), holding its words in that order. ``runs`` has one row per
    partition and ``count``, with the number of words that have that count (``size``) and their ``first_id``.
    """

    words: DataFrame
    runs: DataFrame
    n_parts: int
    part_entries: int


def build_vocabulary(blocks: DataFrame, part_entries: int) -> Vocabulary:
    """Count the training words across all blocks, with about ``part_entries`` dictionary entries per task."""
    n_parts = max(
        task_count(blocks.sparkSession),
        num_partitions(total(blocks, "n_words"), part_entries),
    )
    entries = _dictionary_entries(blocks, n_parts).select("part", "words", "counts")
    word_counts = save(
        entries.groupBy("part").applyInArrow(
            _count_partition_words, _WORD_COUNTS_SCHEMA
        )
    )
    runs = with_prefix_sums(
        word_counts.selectExpr("part", "inline(runs)"),
        [],
        [F.desc("count"), "part"],
        before="size",
    )
    runs = save(runs.selectExpr("part", "count", "size", "before + 1 AS first_id"))
    return Vocabulary(word_counts.drop("runs"), runs, n_parts, part_entries)


def assign_word_ids(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each block's dictionary with its packed word ``ids``, using 0 for out-of-vocabulary words.

    If the blocks have more entries than the vocabulary was sized for, each partition is replicated across tasks.
    """
    n_replicas = num_partitions(
        total(blocks, "n_words"), vocabulary.n_parts * vocabulary.part_entries
    )
    runs = vocabulary.runs.groupBy("part").agg(
        F.expr("sort_array(collect_list(struct(first_id, size))) AS runs")
    )
    replicated_vocab = vocabulary.words.join(runs, "part").selectExpr(
        "*", f"explode(sequence(0L, {n_replicas - 1})) AS replica"
    )
    entries = _dictionary_entries(blocks, vocabulary.n_parts).drop("counts")
    entries = entries.withColumn(
        "replica", F.pmod(F.xxhash64("block"), F.lit(n_replicas))
    )
    cogrouped = entries.groupBy("part", "replica").cogroup(
        replicated_vocab.groupBy("part", "replica")
    )
    partial_ids = cogrouped.applyInArrow(
        _lookup_word_ids, "block bigint, slots binary, ids binary"
    )
    ids = partial_ids.groupBy("block").applyInArrow(
        _merge_block_ids, "block bigint, ids binary"
    )
    return save(blocks.drop("words", "counts").join(ids, "block"))


def _dictionary_entries(blocks: DataFrame, n_parts: int) -> DataFrame:
    """Hash-partition each block's dictionary. ``slots`` holds the words' indices in the original dictionary."""
    return blocks.select("block", "words", "counts").mapInArrow(
        partial(_partition_dictionaries, n_parts=n_parts), _ENTRIES_SCHEMA
    )


def _partition_dictionaries(
    batches: Iterator[pa.RecordBatch], n_parts: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        dictionary = texts.split_words(pa.array([block["words"]]))
        words, counts = dictionary.values(), unpack(block["counts"])
        rows = [
            {
                "part": part,
                "block": block["block"],
                "words": texts.join_words(words.take(slots)),
                "slots": pack(slots),
                "counts": pack(counts[slots]),
            }
            for part, slots in arrays.positions_by_value(
                dictionary.hashes() % n_parts
            ).items()
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _count_partition_words(entries: pa.Table) -> pa.Table:
    encoded = (
        texts.split_words(entries["words"].combine_chunks())
        .values()
        .dictionary_encode()
    )
    counts = np.bincount(
        encoded.indices.to_numpy(), unpack_all(entries["counts"])
    ).astype(np.int64)
    sorted_indices = np.argsort(-counts)[: np.count_nonzero(counts)]
    runs = pa.StructArray.from_arrays(
        np.unique(counts[sorted_indices], return_counts=True), ["count", "size"]
    )
    words = texts.join_words(encoded.dictionary.take(sorted_indices))
    return pa.table(
        {
            "part": entries["part"][:1],
            "words": [words],
            "runs": arrays.to_list_array(runs, [len(runs)]),
        }
    )


def _lookup_word_ids(entries: pa.Table, known: pa.Table) -> pa.Table:
    """Look up the word ids for each block's entries in one partition. Either side of the cogroup may be empty."""
    query_words, vocab_words = (
        texts.split_words(table["words"].combine_chunks()) for table in (entries, known)
    )
    runs = known["runs"].combine_chunks().flatten()
    vocab_ids = pa.array(
        arrays.concat_ranges(
            runs.field("first_id").to_numpy(), runs.field("size").to_numpy()
        )
    )
    query_ids = (
        vocab_ids.take(pc.index_in(query_words.values(), vocab_words.values()))
        .fill_null(0)
        .to_numpy()
    )
    packed_ids = [
        pack(block_word_ids)
        for block_word_ids in np.split(query_ids, query_words.offsets[1:])[:-1]
    ]
    return entries.select(["block", "slots"]).append_column(
        "ids", pa.array(packed_ids, pa.binary())
    )


def _merge_block_ids(found: pa.Table) -> pa.Table:
    slots = unpack_all(found["slots"])
    ids = np.empty_like(slots)
    ids[slots] = unpack_all(found["ids"])
    return pa.table({"block": found["block"][:1], "ids": [pack(ids)]})
