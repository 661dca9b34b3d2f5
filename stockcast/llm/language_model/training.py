"""Trigram model training: count the n-grams in a corpus and compile them into tries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.cluster import new_scratch_path
from stockcast.llm.common.staging import num_partitions, save, saved_briefly
from stockcast.llm.kernels import arrays
from stockcast.llm.kernels.ngram_trie import build_trie
from stockcast.llm.kernels.packing import pack, unpack, unpack_all
from stockcast.llm.language_model.blocks import iter_rows
from stockcast.llm.language_model.layout import (
    TRIE,
    WORDS,
    ModelLayout,
    context_trigrams,
)
from stockcast.llm.language_model.vocabulary import (
    Vocabulary,
    build_vocabulary,
    assign_word_ids,
)
from stockcast.sources.folders import qualify_path

_TRIGRAM_COLUMNS = ("first", "second", "third", "count")
_BIGRAM_COLUMNS = ("first", "second", "count", "successors")
_CROSS_SHARD_BIGRAM_TYPE = "struct<first bigint, second bigint, count bigint, successors bigint, home bigint, fan bigint>"


@dataclass(frozen=True)
class TrigramModel:
    """Trained trigram model. ``corpus`` holds the input blocks with word IDs assigned, including held-out rows."""

    vocabulary: Vocabulary
    layout: ModelLayout
    corpus: DataFrame


def train_model(blocks: DataFrame, shard_tokens: int = 1_000_000) -> TrigramModel:
    """Fit a model to the training rows in blocks from ``tokenize``. If there are none, every token has probability 1.

    One trie per ``shard_tokens`` tokens is written to shared storage. The shard size controls task memory
    and does not affect the probabilities.
    """
    spark = blocks.sparkSession
    vocabulary = build_vocabulary(blocks, part_entries=num_partitions(shard_tokens, 4))
    layout = _plan_layout(
        vocabulary, shard_tokens, qualify_path(spark, new_scratch_path(spark, "tries"))
    )

    def merge(rows: pa.Table) -> pa.Table:
        return _merge_shard(rows, layout)

    corpus = assign_word_ids(blocks, vocabulary)
    encoded_blocks = corpus.select("lengths", "training", "tokens", "ids")
    schema = ", ".join(
        ["shard bigint", *(f"{name} binary" for name in _TRIGRAM_COLUMNS)]
    )
    counts = encoded_blocks.mapInArrow(partial(_count_trigrams, layout=layout), schema)
    schema = f"shard bigint, pairs array<binary>, triples array<binary>, spread array<{_CROSS_SHARD_BIGRAM_TYPE}>"
    with saved_briefly(counts.groupBy("shard").applyInArrow(merge, schema)) as merged:
        shards = (
            spark.range(layout.shards)
            .toDF("shard")
            .join(merged.drop("spread"), "shard", "left")
        )
        trie_inputs = shards.join(
            _cross_shard_totals(merged, layout.shards), "shard", "left"
        )
        discounted_counts = trie_inputs.mapInArrow(
            partial(_write_tries, layout=layout), "id bigint, retained bigint"
        )
        _write_word_totals(discounted_counts, layout)
    return TrigramModel(vocabulary, layout, corpus)


def _plan_layout(vocabulary: Vocabulary, shard_tokens: int, folder: str) -> ModelLayout:
    id_ranges = vocabulary.runs.groupBy("count").agg(
        F.min("first_id").alias("first"), F.sum("size").alias("words")
    )
    counts, first_ids, sizes = (
        column.to_numpy() for column in id_ranges.toArrow().sort_by("first").columns
    )
    n_tokens = int(counts @ sizes)
    n_shards = num_partitions(n_tokens, shard_tokens)
    return ModelLayout(
        np.append(0, first_ids),
        np.append(0, counts),
        n_tokens,
        int(sizes.sum()),
        n_shards,
        folder,
    )


def _cross_shard_totals(merged: DataFrame, n_shards: int) -> DataFrame:
    """Aggregate global totals for bigrams that span multiple shards and replicate them to each of those shards."""
    grouped = merged.selectExpr("inline(spread)").groupBy(
        "first", "second", "home", "fan"
    )
    totals = grouped.agg(
        F.sum("count").alias("count"), F.sum("successors").alias("successors")
    )
    replicated = totals.selectExpr(
        "*", "explode(sequence(home, home + fan - 1)) AS position"
    )
    by_shard = replicated.groupBy((F.col("position") % n_shards).alias("shard"))
    return by_shard.agg(F.collect_list(F.struct(*_BIGRAM_COLUMNS)).alias("spread"))


def _write_word_totals(discounted_counts: DataFrame, layout: ModelLayout) -> None:
    """Sum the discounted bigram counts ``(id, retained)`` by word and write each shard's totals."""

    def write_shard(rows: pa.Table) -> pa.Table:
        totals = np.zeros(layout.n_words // layout.shards + 1, "<i8")
        totals[rows["id"].to_numpy() // layout.shards] = rows["retained"].to_numpy()
        layout.write(rows["shard"][0].as_py(), WORDS, totals.tobytes())
        return rows.select(["shard"])[:1]

    shard_placeholders = discounted_counts.sparkSession.range(layout.shards).withColumn(
        "retained", F.lit(0)
    )
    word_totals = (
        discounted_counts.union(shard_placeholders)
        .groupBy("id")
        .agg(F.sum("retained").alias("retained"))
    )
    save(
        word_totals.withColumn("shard", F.col("id") % layout.shards)
        .groupBy("shard")
        .applyInArrow(write_shard, "shard bigint")
    )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], layout: ModelLayout
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        is_training = np.repeat(unpack(block["training"]) > 0, unpack(block["lengths"]))
        trigrams, inverse = context_trigrams(
            unpack(block["tokens"]), unpack(block["ids"]), is_training
        )
        columns = dict(zip(_TRIGRAM_COLUMNS, [*trigrams, np.bincount(inverse)]))
        rows = [
            {
                "shard": shard,
                **{name: pack(values[trigram_idx]) for name, values in columns.items()},
            }
            for shard, trigram_idx in layout.deal(trigrams).items()
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _merge_shard(rows: pa.Table, layout: ModelLayout) -> pa.Table:
    """Sum a shard's per-block counts, pruning singleton n-grams after counting them as successors."""
    trigrams, inverse = arrays.distinct_rows(
        *(unpack_all(rows[name]) for name in _TRIGRAM_COLUMNS[:3])
    )
    counts = np.bincount(inverse, unpack_all(rows["count"])).astype(np.int64)
    starts = np.flatnonzero(
        np.diff(trigrams[0], prepend=0) | np.diff(trigrams[1], prepend=0)
    )
    first = trigrams[0][starts]
    second = trigrams[1][starts]
    bigrams = [
        first,
        second,
        np.add.reduceat(counts, starts),
        np.diff(starts, append=len(counts)),
    ]
    fanout = layout.fan(first, second)
    cross_shard = [
        column[fanout > 1] for column in (*bigrams, layout.home(first, second), fanout)
    ]
    cross_shard = pa.StructArray.from_arrays(
        cross_shard, [*_BIGRAM_COLUMNS, "home", "fan"]
    )
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "pairs": [
                [pack(column[(fanout == 1) & (bigrams[2] > 1)]) for column in bigrams]
            ],
            "triples": [[pack(column[counts > 1]) for column in (*trigrams, counts)]],
            "spread": arrays.to_list_array(cross_shard, [len(cross_shard)]),
        }
    )


def _write_tries(
    batches: Iterator[pa.RecordBatch], layout: ModelLayout
) -> Iterator[pa.RecordBatch]:
    """Write each shard's trie and yield its discounted bigram counts, summed by first word."""
    for shard in iter_rows(batches):
        local_bigrams, trigrams = (
            [unpack(packed) for packed in shard[name] or [None] * 4]
            for name in ("pairs", "triples")
        )
        cross_shard = [
            np.array([bigram[name] for bigram in shard["spread"] or []], np.int64)
            for name in _BIGRAM_COLUMNS
        ]
        first, second, count, successors = map(
            np.concatenate, zip(local_bigrams, cross_shard)
        )
        _, bigram_idx = arrays.distinct_rows(
            np.append(first, trigrams[0]), np.append(second, trigrams[1])
        )
        context_count = count[np.argsort(bigram_idx[: len(count)])][
            bigram_idx[len(count) :]
        ]
        trie = build_trie(
            pairs=[first, second],
            pair_probability=(count - 1) / layout.count_of(first),
            pair_backoff=successors / count,
            triples=trigrams[:3],
            triple_probability=(trigrams[3] - 1) / context_count,
        )
        layout.write(shard["shard"], TRIE, trie)

        is_primary = layout.home(first, second) == shard["shard"]
        (ids,), inverse = arrays.distinct_rows(first[is_primary])
        yield pa.record_batch(
            {
                "id": ids,
                "retained": np.bincount(inverse, count[is_primary] - 1).astype(
                    np.int64
                ),
            }
        )
