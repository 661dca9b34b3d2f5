"""Tests for suffix array deduplication against brute-force counts of all byte windows."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from stockcast.llm.queries import suffix_array_dedup
from stockcast.llm.suffix_dedup import remove_repeated_bytes
from stockcast.llm.tables import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, runs
from tests.support.compare import index_by_key, collect_rows


def brute_force_duplicate_offsets(
    texts: list, length: int
) -> list[tuple[bytes, set[int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    starts_by_doc = [
        {
            start
            for start in range(len(data))
            if window_counts[data[start : start + length]] > 1
        }
        for data in encoded_texts
    ]
    return [
        (
            data,
            {
                offset
                for span in runs(starts)
                for offset in range(span["start"], span["end"] + length - 1)
            },
        )
        for data, starts in zip(encoded_texts, starts_by_doc)
    ]


def remove_bytes(data: bytes, offsets: set[int]) -> bytes:
    return bytes(byte for offset, byte in enumerate(data) if offset not in offsets)


def assert_matches_brute_force(spark, texts: list, length: int, **options) -> None:
    rows = collect_rows(
        remove_repeated_bytes(
            documents(spark, texts), length, whole_characters=False, **options
        )
    )
    assert len(rows) == len(texts)
    for row, (data, duplicate_offsets) in zip(
        rows, brute_force_duplicate_offsets([row["text"] for row in rows], length)
    ):
        assert row["removed_spans"] == runs(duplicate_offsets)
        assert (row["n_bytes"], row["n_removed"]) == (len(data), len(duplicate_offsets))
        assert row["kept_bytes"] == remove_bytes(data, duplicate_offsets)


@pytest.mark.parametrize("length", [8, 19, 50])
def test_small_alphabet_texts_match_brute_force_across_buckets(spark, length):
    rng = random.Random(length)
    char_pool = "".join(rng.choices("ab\x00é", k=60 * length))
    starts_by_doc = [
        [rng.randrange(len(char_pool)) for _ in range(3)] for _ in range(40)
    ]
    texts = [
        "".join(
            char_pool[start : start + rng.randrange(2 * length)] for start in starts
        )
        for starts in starts_by_doc
    ]
    assert_matches_brute_force(
        spark, texts, length, bucket_suffixes=20 if length > 8 else 60
    )


def test_handles_boundary_lengths_periodic_texts_and_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 200,
        "y" * 201,
        "z" * 150,
        "z" * 150,
        "<" + "abc" * 400 + ">",
        "bca" * 67,
    ]
    for size in (199, 200, 201):
        texts += [
            f"{delimiter}{generate_text(size, 60)[:size]}{delimiter}"
            for delimiter in "12"
        ]
    texts += [
        f"{generate_text(1, 40)} - {generate_text(1, 40)}",
        (None, generate_text(2, 40)),
        (None, generate_text(2, 45)),
        *[(7, generate_text(3, 40))] * 2,
    ]
    assert_matches_brute_force(spark, texts, 200)


def test_matches_boilerplate_across_bucket_boundaries(spark):
    boilerplate = generate_text(0, 40)[:185]
    texts = [
        f"{generate_text(i // 2 + 1, 5)}{boilerplate}{generate_text(1000 + i % 170, 5)}"
        for i in range(300)
    ]
    assert_matches_brute_force(spark, texts[::3] + texts[1::7], 200, bucket_suffixes=15)


def test_removes_long_periodic_text_as_single_span(spark):
    (row,) = collect_rows(
        remove_repeated_bytes(documents(spark, ["[" + "ab" * 2_000_000 + "]"])).drop(
            "text"
        )
    )
    assert (row["removed_spans"], row["kept_bytes"]) == (
        [{"start": 1, "end": 4_000_001}],
        b"[]",
    )


def test_removes_long_duplicate_as_single_span(spark):
    text = random.Random(0).randbytes(2_000_000).hex()
    rows = collect_rows(
        remove_repeated_bytes(documents(spark, [f"[{text}]", f"({text})"])).select(
            "kept_bytes"
        )
    )
    assert sorted(row["kept_bytes"] for row in rows) == [b"()", b"[]"]


def test_preserves_partially_matched_multibyte_characters(spark):
    shared_text = generate_text(0, 40)
    rows = collect_rows(
        remove_repeated_bytes(
            documents(spark, [f"é{shared_text}🙂", f"ĩ{shared_text}🙃"])
        )
    )
    assert sorted(row["kept_bytes"].decode() for row in rows) == ["é🙂", "ĩ🙃"]


def test_report_matches_brute_force(spark, small_corpus):
    docs = collect_rows(read_corpus_table(spark, small_corpus, "documents"))
    report = index_by_key(
        collect_rows(suffix_array_dedup(spark, small_corpus)), "doc_id"
    )
    assert len(report) == len(docs)
    for doc, (data, duplicate_offsets) in zip(
        docs, brute_force_duplicate_offsets([doc["text"] for doc in docs], 200)
    ):
        digest = sha256(remove_bytes(data, duplicate_offsets)).hexdigest()
        assert list(report[doc["doc_id"]].values())[1:] == [
            len(data),
            len(duplicate_offsets),
            len(runs(duplicate_offsets)),
            digest,
        ]
