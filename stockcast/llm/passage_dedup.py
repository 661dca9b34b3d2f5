"""Remove later occurrences of duplicate passages using sharded Aho-Corasick automata.

1. Scan each document for candidate spans that could occur in another document. A window whose anchored
   core is unique cannot be a duplicate, so the remaining text is pruned with no false negatives.
2. Count the windows in the candidate spans to confirm duplicates. Windows that always occur
   consecutively are merged into a passage, whose text is taken from its earliest document.
3. Partition the passages into shards of bounded size, and compile each shard into an automaton.
4. Scan the candidate spans with the shards that can match them. The automata match the actual words,
   so a hash collision can never cause text to be removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.common.documents import (
    KEY_SCHEMA,
    join_on_document_key,
    document_key,
    with_struct_fields,
)
from stockcast.llm.common.staging import (
    broadcast_if_small,
    num_partitions,
    run_staged,
    save,
    total,
)
from stockcast.llm.kernels import arrays, texts
from stockcast.llm.kernels.anchors import find_segments

# Candidate spans are split into blocks of this many windows. Blocks overlap by the maximum passage length.
WINDOWS_PER_BLOCK = 512
WINDOWS_PER_PASSAGE = 128
MAX_BROADCAST_SPANS = 500_000

_BLOCKS_SCHEMA = f"{KEY_SCHEMA}, first_word bigint, n_windows bigint, text string"
_WINDOWS_SCHEMA = "digest bigint, next_word int, doc bigint, place bigint"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shard_characters: int = 1_000_000,
    task_blocks: int = 4_000,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Words are compared exactly, ignoring the whitespace between them. Each row keeps its columns and gains
    ``n_words``, ``n_removed``, ``removed_spans`` (maximal half-open ranges of word positions) and
    ``kept_text``, which overwrite existing columns of the same names. A word is removed together with its
    trailing whitespace.

    Null text has no words and gives an empty ``kept_text``. Rows with the same id are never deduplicated
    against each other, and null ids sort last. ``shard_characters`` bounds the automaton size and
    ``task_blocks`` bounds the text scanned per task; neither affects the result.
    """
    spans_by_document = _group_spans_by_document(
        find_duplicate_spans(docs, window, shard_characters, task_blocks)
    )

    @F.arrow_udf(
        f"n_words bigint, n_removed bigint, removed_spans {texts.SPANS_TYPE}, kept_text string"
    )
    def remove_spans_udf(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(text[batch_slice], spans[batch_slice])
                for batch_slice in texts.iter_batch_slices(text)
            ]
        )

    return with_struct_fields(
        join_on_document_key(docs, spans_by_document),
        remove_spans_udf("text", "removed_spans"),
    )


def find_duplicate_spans(
    docs: DataFrame, window: int, shard_characters: int, task_blocks: int
) -> DataFrame:
    """Return ``(key, start, end)`` word spans, possibly overlapping, of passages found in an earlier document."""
    if window < 2:
        raise ValueError("window must be at least 2 words")
    steps = [
        partial(_candidate_blocks, window=window),
        partial(
            _match_blocks,
            window=window,
            shard_characters=shard_characters,
            task_blocks=task_blocks,
        ),
    ]
    return run_staged(docs.select(document_key(), "text"), steps)


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Return ``(key, removed_spans)``, broadcast when small enough to avoid shuffling the document text."""
    span_lists = save(
        spans.groupBy("key").agg(
            F.collect_set(F.struct("start", "end")).alias("removed_spans")
        )
    )
    return (
        F.broadcast(span_lists)
        if total(span_lists, "size(removed_spans)") <= MAX_BROADCAST_SPANS
        else span_lists
    )


def _match_blocks(
    blocks: DataFrame, window: int, shard_characters: int, task_blocks: int
) -> DataFrame:
    """Find the duplicate passages in ``blocks``, then scan the blocks with automata built from them."""
    block_texts = blocks.selectExpr("block", "key.id AS doc", "n_windows", "text")
    windows = block_texts.mapInArrow(
        partial(_hash_windows, window=window), _WINDOWS_SCHEMA
    )
    passages = save(_confirm_passages(windows, blocks, window))

    # Shard passages by source block so that a duplicate of that block is routed to few shards.
    n_shards = num_partitions(total(passages, "length(phrase)"), shard_characters)
    passages = passages.withColumn(
        "shard", F.pmod(F.xxhash64("block"), F.lit(n_shards))
    ).drop("block")
    passage_heads = broadcast_if_small(passages.select("head", "owner", "shard"))
    head_matches = windows.join(passage_heads, F.expr("digest = head AND doc > owner"))
    block_shards = save(
        head_matches.selectExpr(
            f"place DIV {WINDOWS_PER_BLOCK} AS block", "shard"
        ).distinct()
    )

    # Replicate hot shards to mitigate skew. Each replica compiles its own automaton.
    replica_counts = block_shards.groupBy("shard").agg(
        F.ceil(F.count("*") / task_blocks).alias("replicas")
    )
    replica_counts = broadcast_if_small(save(replica_counts))
    phrases = passages.join(replica_counts, "shard").selectExpr(
        "shard AS phrase_shard",
        "explode(sequence(0L, replicas - 1)) AS replica",
        "phrase",
        "owner",
    )
    routed_blocks = (
        blocks.join(broadcast_if_small(block_shards), "block")
        .join(replica_counts, "shard")
        .selectExpr(
            "shard",
            "pmod(xxhash64(block, shard), replicas) AS replica",
            "key",
            "first_word",
            "text",
        )
    )
    cogrouped = phrases.groupBy("phrase_shard", "replica").cogroup(
        routed_blocks.groupBy("shard", "replica")
    )
    return cogrouped.applyInArrow(
        _locate_phrases, f"{KEY_SCHEMA}, start bigint, end bigint"
    )


def _candidate_blocks(corpus: DataFrame, window: int) -> DataFrame:
    """Return blocks of the spans whose cores occur under multiple ids, with words joined by single spaces."""
    schema = f"{KEY_SCHEMA}, core bigint, start int, end int"
    segments = save(
        corpus.mapInArrow(partial(_extract_segments, window=window), schema)
    )
    shared_cores = (
        segments.groupBy("core")
        .agg(F.expr("min(key.id) < max(key.id) AS shared"))
        .filter("shared")
    )
    shared_segments = segments.join(save(shared_cores), "core", "left_semi")
    candidate_spans = save(
        shared_segments.groupBy("key").agg(
            F.expr("collect_set(struct(start, end)) AS stretches")
        )
    )
    blocks = corpus.join(candidate_spans, "key").mapInArrow(
        partial(_extract_blocks, window=window), _BLOCKS_SCHEMA
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _confirm_passages(windows: DataFrame, blocks: DataFrame, window: int) -> DataFrame:
    """Return ``(block, head, owner, phrase)`` for each run of duplicate windows that always occur together."""
    window_stats = windows.groupBy("digest").agg(
        F.expr("count(*) AS occurrences"),
        F.expr("min(doc) AS owner"),
        F.expr("min(doc) < max(doc) AS recurs"),
        F.expr("min_by(place, doc) AS place"),
        F.expr("min(next_word) = max(next_word) AS one_way_on"),
    )
    position_exprs = (
        f"place DIV {WINDOWS_PER_BLOCK} AS block",
        f"CAST(place % {WINDOWS_PER_BLOCK} AS int) AS offset",
    )
    duplicate_windows = save(window_stats.filter("recurs")).selectExpr(
        "*", *position_exprs
    )

    # If a window has a unique successor with the same occurrence count, the two always occur together.
    block_order = Window.partitionBy("block").orderBy("offset")
    continues_run = (
        F.lag("one_way_on").over(block_order)
        & (F.lag("offset").over(block_order) == F.col("offset") - 1)
        & (F.lag("occurrences").over(block_order) == F.col("occurrences"))
        & (F.col("offset") % WINDOWS_PER_PASSAGE != 0)
    )
    with_run_starts = duplicate_windows.withColumn(
        "opening", F.when(continues_run, None).otherwise(F.col("offset"))
    )
    runs = with_run_starts.withColumn(
        "first", F.max("opening").over(block_order)
    ).groupBy("block", "first")
    passages = runs.agg(
        F.expr("min_by(digest, offset) AS head"),
        F.expr("min(owner) AS owner"),
        F.expr(f"CAST(count(*) AS int) + {window - 1} AS n_words"),
    )
    phrase_expr = (
        "array_join(slice(split(text, ' '), first + 1, n_words), ' ') AS phrase"
    )
    return passages.join(blocks, "block").selectExpr(
        "block", "head", "owner", phrase_expr
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    core_size = max(1, window // 3)
    for batch in texts.split_batches(batches):
        words = texts.split_words(batch["text"])
        core_hashes = arrays.sliding_reduce(
            words.hashes(), core_size, arrays.chain_hash
        )
        segments = find_segments(core_hashes, words.offsets, window, core_size)
        doc_offsets = words.offsets[segments.text]
        yield pa.record_batch(
            {
                "key": batch["key"].take(segments.text),
                "core": core_hashes[segments.anchor].view(np.int64),
                "start": (segments.start - doc_offsets).astype(np.int32),
                "end": (segments.end - doc_offsets).astype(np.int32),
            }
        )


def _extract_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in texts.split_batches(batches):
        words = texts.split_words(batch["text"])
        spans = texts.merged_spans(batch["stretches"])
        span_idx, first_word, n_windows = arrays.split_spans(
            spans.starts, spans.ends, WINDOWS_PER_BLOCK
        )
        doc_idx = spans.text[span_idx]
        n_windows_with_overlap = np.minimum(
            spans.ends[span_idx] - first_word, WINDOWS_PER_BLOCK + WINDOWS_PER_PASSAGE
        )
        n_words = n_windows_with_overlap + window - 1
        block_words = words.values().take(
            arrays.concat_ranges(words.offsets[doc_idx] + first_word, n_words)
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_idx),
                "first_word": first_word,
                "n_windows": n_windows,
                "text": pc.binary_join(
                    arrays.to_list_array(block_words, n_words), b" "
                ).view(pa.string()),
            }
        )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in texts.split_batches(batches):
        words = texts.split_words(batch["text"])
        hashes = words.hashes()
        n_windows = batch["n_windows"].to_numpy()
        block_idx = arrays.segment_ids(n_windows)
        offset = arrays.concat_ranges(0, n_windows)
        start = words.offsets[block_idx] + offset
        has_next_word = start + window < words.offsets[block_idx + 1]
        yield pa.record_batch(
            {
                "digest": arrays.sliding_reduce(hashes, window, arrays.chain_hash)[
                    start
                ].view(np.int64),
                "next_word": hashes.take(start + window, mode="clip").astype(np.int32)
                * has_next_word,
                "doc": batch["doc"].take(block_idx),
                "place": batch["block"].to_numpy()[block_idx] * WINDOWS_PER_BLOCK
                + offset,
            }
        )


def _locate_phrases(phrases: pa.Table, blocks: pa.Table) -> pa.Table:
    """Build one shard's automaton and scan the blocks with it. Space padding ensures whole-word matches."""
    automaton = ahocorasick.Automaton()
    for phrase, first_doc_id in zip(
        _pad_with_spaces(phrases["phrase"]), phrases["owner"].to_pylist()
    ):
        automaton.add_word(phrase, (first_doc_id, phrase.count(" ") - 1))
    automaton.make_automaton()

    spans: list[list[int]] = []
    doc_ids = pc.struct_field(blocks["key"], "id").to_pylist()
    for row, (text, first_word) in enumerate(
        zip(_pad_with_spaces(blocks["text"]), blocks["first_word"].to_pylist())
    ):
        end, prev_match_end = first_word, 0
        for match_end, (first_doc_id, n_words) in automaton.iter(text):
            end += text.count(" ", prev_match_end, match_end)
            prev_match_end = match_end
            if first_doc_id >= doc_ids[row]:
                continue
            if spans and spans[-1][0] == row and spans[-1][2] >= end - n_words:
                spans[-1] = [row, min(spans[-1][1], end - n_words), end]
            else:
                spans.append([row, end - n_words, end])
    rows, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
    return pa.table({"key": blocks["key"].take(rows), "start": starts, "end": ends})


def _pad_with_spaces(column: pa.ChunkedArray) -> Iterator[str]:
    return (
        f" {value.decode('latin-1')} " for value in column.cast(pa.binary()).to_pylist()
    )


def _remove_spans(text: pa.Array, span_lists: pa.ListArray) -> pa.StructArray:
    words = texts.split_words(text)
    spans = texts.merged_spans(span_lists)
    first_word = words.offsets[spans.text]
    first_byte = words.byte_offsets[spans.text]
    starts = np.append(words.starts, len(words.data))
    ends = np.minimum(
        starts[first_word + spans.ends], words.byte_offsets[spans.text + 1]
    )
    byte_spans = texts.Spans(
        spans.text, starts[first_word + spans.starts] - first_byte, ends - first_byte
    )
    columns = {
        "n_words": words.counts,
        "n_removed": spans.covered(len(text)),
        "removed_spans": spans.lists(len(text)),
        "kept_text": texts.remove_byte_spans(
            words.data, words.byte_offsets, byte_spans
        ).view(pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()
