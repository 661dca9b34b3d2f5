"""Tokenization of documents into separately dictionary-encoded blocks of about a million tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.common.staging import save
from stockcast.llm.kernels import arrays, texts
from stockcast.llm.kernels.packing import pack, unpack

# End-of-text token, stored last in each block's dictionary. Words are lowercased, so none can collide with it.
END = b"END"

_BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, n_tokens bigint, lengths binary, training binary, tokens binary, "
    "n_words bigint, words binary, counts binary"
)


def tokenize(
    docs: DataFrame, training: Column | bool = True, block_bytes: int = 7 * 2**20
) -> DataFrame:
    """Split each ``text`` into ASCII-lowercased words and append an end token. Null text is treated as empty.

    ``training`` flags the rows used for training; null is treated as false. Rows are not deduplicated,
    and ``doc_id`` is only passed through.
    """
    flagged_docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.lit(training), F.lit(False)).alias("training"),
        "text",
    )
    blocks = flagged_docs.mapInArrow(
        partial(_encode_blocks, block_bytes=block_bytes), _BLOCKS_SCHEMA
    )
    return save(blocks.withColumn("block", F.monotonically_increasing_id()))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because rows are large."""
    for batch in batches:
        for row_idx in range(len(batch)):
            yield batch.slice(row_idx, 1).to_pylist()[0]


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in texts.split_batches(batches, block_bytes):
        words = texts.split_words(pc.ascii_lower(batch["text"]))
        encoded = words.values().dictionary_encode()
        dictionary = pa.concat_arrays([encoded.dictionary, pa.array([END])])
        tokens = np.insert(
            encoded.indices.to_numpy(), words.offsets[1:], len(dictionary) - 1
        )
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            tokens[np.repeat(is_training, words.counts + 1)], minlength=len(dictionary)
        )
        yield pa.record_batch(
            {
                "doc_ids": arrays.to_list_array(batch["doc_id"], [len(batch)]),
                "n_tokens": [len(tokens)],
                "lengths": [pack(words.counts + 1)],
                "training": [pack(is_training)],
                "tokens": [pack(tokens)],
                "n_words": [len(dictionary)],
                "words": [texts.join_words(dictionary)],
                "counts": [pack(counts)],
            }
        )
