"""Exact substring deduplication with a distributed suffix array (based on Lee et al., 2022).

The suffix array is sparse: it indexes only suffixes that start at content-defined anchors, along with
their preceding bytes. Identical windows have anchors at the same offset, so no duplicate is missed.

1. Filter out suffixes whose leading bytes are unique in the corpus, since they cannot match.
2. Range-partition the remaining suffixes by their leading bytes. Ties are broken by position to avoid
   skew, so a passage shared by a third of the corpus is spread over a third of the buckets.
3. Sort each bucket with multikey quicksort and find duplicates from the longest common prefixes (LCP)
   of adjacent suffixes. This step compares raw bytes, never hashes.
4. Compare windows that tie with a bucket's first or last suffix across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.cluster import task_count
from stockcast.functions.vectors import let
from stockcast.llm.common.documents import (
    KEY_SCHEMA,
    join_on_document_key,
    document_key,
    with_struct_fields,
)
from stockcast.llm.common.staging import num_partitions, save, total
from stockcast.llm.kernels import arrays, texts
from stockcast.llm.kernels.anchors import Segments, find_segments
from stockcast.llm.kernels.multikey import common_prefix_lengths, multikey_quicksort

_SEGMENTS_SCHEMA = (
    f"{KEY_SCHEMA}, core bigint, anchor int, start int, end int, periodic_end int"
)
_MATCHES_SCHEMA = f"{KEY_SCHEMA}, start bigint, end bigint, at_boundary binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = True,
    bucket_suffixes: int = 40_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches never
    span documents. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and
    ``kept_bytes`` to the input columns, overwriting any of the same name. With ``whole_characters``,
    partially covered characters are preserved so that ``kept_bytes`` is valid UTF-8.

    Null text is treated as empty. IDs are ignored and may be null or duplicated; a duplicate row counts as
    another occurrence of its text. ``bucket_suffixes`` affects memory per sort task, not the result.
    """
    spans = find_repeated_spans(docs, length, bucket_suffixes)
    spans_by_doc = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("removed_spans")
    )

    @F.arrow_udf(
        f"n_bytes bigint, n_removed bigint, removed_spans {texts.SPANS_TYPE}, kept_bytes binary"
    )
    def remove_spans_udf(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(text[s], spans[s], whole_characters)
                for s in texts.iter_batch_slices(text)
            ]
        )

    return with_struct_fields(
        join_on_document_key(docs, save(spans_by_doc)),
        remove_spans_udf("text", "removed_spans"),
    )


def find_repeated_spans(
    docs: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    """Return possibly overlapping ``(key, start, end)`` byte spans covering exactly the repeated substrings."""
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    core = 8 * max(1, length // 24)
    corpus = docs.select(document_key(), F.col("text").cast("binary").alias("text"))
    corpus = corpus.filter(F.length("text") >= length)
    segments = save(
        corpus.mapInArrow(
            partial(_extract_segments, length=length, core=core), _SEGMENTS_SCHEMA
        )
    )

    shared_cores = save(segments.groupBy("core").count().filter("count > 1"))
    shared_segments = segments.join(shared_cores, "core", "left_semi")
    candidates = save(
        shared_segments.groupBy("key").agg(
            F.expr("collect_set(struct(anchor, start, end)) AS segments")
        )
    )
    num_buckets = max(
        task_count(docs.sparkSession),
        num_partitions(total(shared_cores, "count"), bucket_suffixes),
    )
    # Spark copies a binary column on every access, so bind the text once for all of its segments.
    contexts = let(
        "transform(segments, s -> struct(s.anchor AS anchor, s.anchor - s.start AS lead, "
        f"substring(bytes, s.start + 1, s.end - s.start + {length - 1}) AS context))",
        bytes="text",
    )
    suffixes = corpus.join(candidates, "key").selectExpr("key", f"inline({contexts})")
    partitioned = suffixes.repartitionByRange(
        num_buckets, F.expr("substring(context, lead + 1)"), "key", "anchor"
    )
    matches = save(
        partitioned.mapInArrow(
            partial(_match_bucket, length=length, core=core), _MATCHES_SCHEMA
        )
    )

    # Each bucket emits a boundary string only once, so a window partition has at most num_buckets rows.
    buckets_per_string = F.count("*").over(Window.partitionBy("at_boundary"))
    cross_bucket = (
        matches.filter("at_boundary IS NOT NULL")
        .withColumn("held", buckets_per_string)
        .filter("held > 1")
    )
    within_bucket = matches.filter("at_boundary IS NULL")
    periodic = segments.filter("periodic_end > 0").withColumn(
        "end", F.col("periodic_end")
    )
    columns = ["key", "start", "end"]
    return (
        within_bucket.select(columns)
        .union(cross_bucket.select(columns))
        .union(periodic.select(columns))
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int, core: int
) -> Iterator[pa.RecordBatch]:
    for batch in texts.split_batches(batches, 2**17):
        data, offsets = texts.text_bytes(batch["text"])
        keys = texts.uint64_windows(data)
        segments = find_segments(keys * arrays.GOLDEN_RATIO_64, offsets, length, core)
        core_hashes = keys[segments.anchor]
        for offset in range(8, core, 8):
            core_hashes = arrays.chain_hash(core_hashes, keys[segments.anchor + offset])
        keep_mask, periodic_end = _collapse_periodic_runs(
            data, segments, core_hashes, length
        )
        positions = {
            "anchor": segments.anchor,
            "start": segments.start,
            "end": segments.end,
            "periodic_end": periodic_end,
        }
        columns = {
            name: (pos - offsets[segments.text]).clip(0).astype(np.int32)
            for name, pos in positions.items()
        }
        rows = pa.record_batch(
            {
                "key": batch["key"].take(segments.text),
                "core": core_hashes.view(np.int64),
                **columns,
            }
        )
        yield rows.filter(keep_mask)


def _collapse_periodic_runs(
    data: np.ndarray, segments: Segments, core_hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse runs like ``ababab``, which produce a segment every few bytes, to their first period.

    Returns a mask of the segments to keep, and each run's end offset at the index of its first period.
    """
    keep_mask = np.ones(len(core_hashes), bool)
    periodic_end = np.zeros(len(core_hashes), np.int64)
    period = segments.end - segments.start
    repeat_idx = np.flatnonzero(
        (np.diff(core_hashes) == 0)
        & (np.diff(period) == 0)
        & (np.diff(segments.text) == 0)
    )
    first_idx, last_idx = arrays.merge_spans(repeat_idx, repeat_idx + 1)
    # Exclude the windows at both ends of a run, which overlap the surrounding text.
    first_idx, last_idx = first_idx + 1, last_idx - 1 - length // period[first_idx]
    for first, last in zip(
        first_idx[first_idx < last_idx], last_idx[first_idx < last_idx]
    ):
        end = segments.end[last] + length - 1
        run_bytes = data[segments.start[first] : end]
        if np.array_equal(run_bytes[period[first] :], run_bytes[: -period[first]]):
            keep_mask[first + 1 : last + 1] = False
            periodic_end[first] = end
    return keep_mask, periodic_end


def _match_bucket(
    batches: Iterator[pa.RecordBatch], length: int, core: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans within a bucket, plus one window per distinct string at its boundaries.

    Two windows that start ``lead`` bytes before their anchors are equal if the suffixes share
    ``length - lead`` bytes and the reversed prefixes share ``lead``.
    """
    if not (input_batches := list(batches)):
        return
    bucket = pa.concat_batches(input_batches)
    data, offsets = texts.text_bytes(bucket["context"])
    anchor, max_lead = (
        bucket[name].to_numpy().astype(np.int64) for name in ("anchor", "lead")
    )
    min_lead = max_lead - (np.diff(offsets) - length)
    anchor_offsets = offsets[:-1] + max_lead
    forward_rank, forward_lcp = _sort_strings(
        data, anchor_offsets, length - min_lead, length
    )
    backward_rank, backward_lcp = _sort_strings(
        data[::-1], len(data) - anchor_offsets, max_lead, length - core + 1
    )
    windows = sliding_window_view(data, length)

    def build_match_batch(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, strings: pa.Array
    ) -> pa.RecordBatch:
        columns = {
            "key": bucket["key"].take(rows),
            "start": starts,
            "end": ends,
            "at_boundary": strings,
        }
        return pa.record_batch(columns)

    is_repeated = np.zeros((len(anchor), length - core + 1), bool)
    for lead in range(length - core + 1):
        rows = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        suffix_classes = np.cumsum(forward_lcp < length - lead)
        suffix_class = suffix_classes[forward_rank[rows]]
        _, string_ids = arrays.distinct_rows(
            suffix_class, np.cumsum(backward_lcp < lead)[backward_rank[rows]]
        )
        is_repeated[rows, lead] = np.bincount(string_ids)[string_ids] > 1
        is_boundary = (suffix_class == suffix_classes[0]) | (
            suffix_class == suffix_classes[-1]
        )
        if is_boundary.any():
            rows = rows[is_boundary][
                np.unique(string_ids[is_boundary], return_index=True)[1]
            ]
            strings = texts.binary_array(
                windows[anchor_offsets[rows] - lead].ravel(), np.full(len(rows), length)
            )
            yield build_match_batch(
                rows, anchor[rows] - lead, anchor[rows] - lead + length, strings
            )

    rows, edges = np.nonzero(np.diff(is_repeated, prepend=False, append=False))
    rows, run_min_lead, run_max_lead = rows[::2], edges[::2], edges[1::2] - 1
    starts = anchor[rows] - run_max_lead
    ends = anchor[rows] - run_min_lead + length
    yield build_match_batch(rows, starts, ends, pa.nulls(len(rows), pa.binary()))


def _sort_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort rank of each zero-padded string and, in rank order, its LCP with the previous one."""
    strings = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    strings *= np.arange(width) < lengths[:, None]
    order = multikey_quicksort(strings)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank, common_prefix_lengths(strings[order])


def _remove_spans(
    text: pa.Array, span_lists: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    data, offsets = texts.text_bytes(text)
    spans = texts.merged_spans(span_lists)
    if whole_characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        starts = spans.starts
        ends = spans.ends
        base = offsets[spans.text]
        for _ in range(3):
            starts = starts + is_continuation[base + starts]
            ends = ends - is_continuation[base + ends]
        spans = texts.Spans(spans.text, starts, ends)
    columns = {
        "n_bytes": np.diff(offsets),
        "n_removed": spans.covered(len(text)),
        "removed_spans": spans.lists(len(text)),
        "kept_bytes": texts.remove_byte_spans(data, offsets, spans),
    }
    return pa.record_batch(columns).to_struct_array()
