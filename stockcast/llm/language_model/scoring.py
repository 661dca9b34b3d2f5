"""Scoring of text blocks against a sharded trigram model."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.common.staging import num_partitions, save, total
from stockcast.llm.kernels import arrays, ngram_trie
from stockcast.llm.kernels.packing import pack, unpack, unpack_all
from stockcast.llm.language_model.blocks import iter_rows
from stockcast.llm.language_model.layout import (
    TRIE,
    WORDS,
    ModelLayout,
    context_trigrams,
)
from stockcast.llm.language_model.training import TrigramModel
from stockcast.llm.language_model.vocabulary import assign_word_ids

_TRIGRAM_COLUMNS = ("first", "second", "third")
_REQUEST_SCHEMA = "block bigint, shard bigint, size bigint, first binary, second binary, third binary, words binary"
_RESPONSE_SCHEMA = "block bigint, shard bigint, codes binary, retained binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_NO_POSITIONS = np.zeros(0, np.int64)
TASK_TOKENS = 1_500_000


def score_blocks(
    blocks: DataFrame, model: TrigramModel, task_tokens: int = TASK_TOKENS
) -> DataFrame:
    """Return one row of scores per row passed to ``tokenize``, whether or not it was used for training.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training. ``score`` is
    the log10 probability of the full text; ``base_score`` uses only the add-one unigram model. Each shard
    is read by enough tasks to keep each task at about ``task_tokens`` lookups.
    """
    return _score_encoded_blocks(
        assign_word_ids(blocks, model.vocabulary), model.layout, task_tokens
    )


def score_corpus(model: TrigramModel, task_tokens: int = TASK_TOKENS) -> DataFrame:
    """Score the corpus ``model`` was built from, like ``score_blocks`` but reusing its assigned word IDs."""
    return _score_encoded_blocks(model.corpus, model.layout, task_tokens)


def _score_encoded_blocks(
    blocks: DataFrame, layout: ModelLayout, task_tokens: int
) -> DataFrame:
    requests = blocks.select("block", "tokens", "ids").mapInArrow(
        partial(_build_lookup_requests, layout=layout), _REQUEST_SCHEMA
    )
    n_replicas = num_partitions(total(blocks, "n_tokens"), layout.shards * task_tokens)
    salted_requests = requests.withColumn(
        "replica", F.pmod(F.xxhash64("block"), F.lit(n_replicas))
    )

    def lookup(rows: pa.Table) -> pa.Table:
        return _lookup_in_shard(rows, layout)

    responses = save(
        salted_requests.groupBy("shard", "replica").applyInArrow(
            lookup, _RESPONSE_SCHEMA
        )
    )
    block_responses = responses.groupBy("block").agg(
        F.expr("collect_list(struct(shard, codes, retained)) AS answers")
    )
    return blocks.join(block_responses, "block").mapInArrow(
        partial(_score_blocks, layout=layout), _SCORES_SCHEMA
    )


def _known_trigrams(
    tokens: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return a mask of the tokens that end a bigram of in-vocabulary words, and their ``context_trigrams``."""
    is_known = (ids > 0)[tokens]
    mask = is_known & np.roll(is_known, 1)
    return mask, *context_trigrams(tokens, ids, mask)


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], layout: ModelLayout
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        ids = unpack(block["ids"])
        _, trigrams, _ = _known_trigrams(unpack(block["tokens"]), ids)
        trigrams_by_shard = layout.deal(trigrams)
        words_by_shard = layout.deal_words(ids)
        rows = []
        for shard in trigrams_by_shard | words_by_shard:
            trigram_idx, word_idx = trigrams_by_shard.get(
                shard, _NO_POSITIONS
            ), words_by_shard.get(shard, _NO_POSITIONS)
            request = {
                name: pack(column[trigram_idx])
                for name, column in zip(_TRIGRAM_COLUMNS, trigrams)
            }
            request["words"] = pack(ids[word_idx] // layout.shards)
            rows.append(
                {
                    "block": block["block"],
                    "shard": shard,
                    "size": len(trigram_idx),
                    **request,
                }
            )
        yield pa.RecordBatch.from_pylist(rows)


def _lookup_in_shard(requests: pa.Table, layout: ModelLayout) -> pa.Table:
    shard = requests["shard"][0].as_py()
    codes = ngram_trie.lookup_trigrams(
        layout.open(shard, TRIE),
        [unpack_all(requests[name]) for name in _TRIGRAM_COLUMNS],
    )
    discounted_counts = layout.open(shard, WORDS).view("<i8")
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "codes": [
                chunk.T.tobytes()
                for chunk in np.split(
                    codes, np.cumsum(requests["size"].to_numpy())[:-1]
                )
            ],
            "retained": [
                pack(discounted_counts[unpack(offsets)])
                for offsets in requests["words"].to_pylist()
            ],
        }
    )


def _score_blocks(
    batches: Iterator[pa.RecordBatch], layout: ModelLayout
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        tokens = unpack(block["tokens"])
        ids = unpack(block["ids"])
        lengths = unpack(block["lengths"])
        responses = {response["shard"]: response for response in block["answers"]}
        bigram_codes, backoff_codes, trigram_codes = _token_codes(
            tokens, ids, responses, layout
        )
        counts = layout.count_of(ids)
        discounted_counts = np.empty_like(ids)
        for shard, word_idx in layout.deal_words(ids).items():
            discounted_counts[word_idx] = unpack(responses[shard]["retained"])
        word_backoff = 1 - discounted_counts / np.maximum(counts, 1)
        previous = np.roll(tokens, 1)

        codebook = ngram_trie.CODE_TO_PROBABILITY
        unigram_prob = ((counts + 1) / (layout.n_tokens + layout.n_words + 1))[tokens]
        bigram_prob = codebook[bigram_codes] + word_backoff[previous] * unigram_prob
        trigram_prob = (
            codebook[np.roll(trigram_codes, 1)]
            + codebook[np.roll(backoff_codes, 1)] * bigram_prob
        )
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        trigram_prob[starts] = bigram_prob[starts]
        yield pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "n_tokens": lengths,
                "n_known": np.add.reduceat((ids > 0)[tokens], starts, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(unigram_prob), starts),
                "score": np.add.reduceat(np.log10(np.minimum(trigram_prob, 1)), starts),
            }
        )


def _token_codes(
    tokens: np.ndarray, ids: np.ndarray, responses: dict[int, dict], layout: ModelLayout
) -> np.ndarray:
    """Map shard responses to a (3, n_tokens) array of bigram, backoff and trigram codes."""
    mask, trigrams, inverse = _known_trigrams(tokens, ids)
    # The extra last row holds the default codes for tokens that were not looked up.
    code_table = np.tile(ngram_trie.UNSEEN_CODES, (len(trigrams[0]) + 1, 1))
    for shard, trigram_idx in layout.deal(trigrams).items():
        for column, codes in zip(
            code_table.T,
            np.frombuffer(responses[shard]["codes"], np.uint8).reshape(3, -1),
        ):
            column[trigram_idx] = codes
    row_idx = np.full(len(tokens), -1)
    row_idx[mask] = inverse
    return code_table.take(row_idx, axis=0).T
