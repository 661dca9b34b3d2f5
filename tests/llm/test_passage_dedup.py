"""Tests for passage deduplication against a brute-force index of all word windows."""

import math
import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from stockcast.cluster import get_shared_dir
from stockcast.llm.passage_dedup import remove_repeated_passages
from stockcast.llm.queries import substring_dedup
from stockcast.llm.queries_sql import SUBSTRING_DEDUP
from stockcast.sources.folders import local_path, qualify_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    runs,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows


def assert_matches_brute_force(spark, texts: list, window: int, **options) -> None:
    rows = collect_rows(
        remove_repeated_passages(documents(spark, texts), window, **options)
    )
    assert len(rows) == len(texts)
    first_seen = {}
    for row in sorted(rows, key=rank):
        words, duplicate_positions = split_words(row["text"]), set()
        for start in range(len(words) - window + 1):
            if first_seen.setdefault(
                tuple(words[start : start + window]), rank(row)
            ) < rank(row):
                duplicate_positions.update(range(start, start + window))
        assert row["removed_spans"] == runs(duplicate_positions)
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(duplicate_positions),
        )
        assert split_words(row["kept_text"]) == [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]


def rank(row: dict) -> float:
    return math.inf if row["doc_id"] is None else row["doc_id"]


@pytest.mark.parametrize("window", [2, 9])
def test_small_vocabulary_texts_match_brute_force_across_shards(spark, window):
    rng = random.Random(window)
    word_pool = rng.choices(["a", "aa", "A", "é", "\x00", "a a"], k=100 * window)
    starts_by_doc = [
        [rng.randrange(len(word_pool)) for _ in range(3)] for _ in range(50)
    ]
    texts = [
        " ".join(
            word
            for start in starts
            for word in word_pool[start : start + rng.randrange(3 * window)]
        )
        for starts in starts_by_doc
    ]
    assert_matches_brute_force(
        spark, texts, window, shard_characters=300, task_blocks=4
    )


def test_handles_long_duplicates_boundary_lengths_and_edge_case_rows(spark):
    long_text = generate_text(0, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        edited(long_text, 1, 9),
        long_text[5000:].replace(" ", "\r\n "),
        "go " * 2000,
        "go " * 70,
    ]
    for size in (49, 50, 51):
        texts += [
            f"{delimiter} {generate_text(size, size)} {delimiter}" for delimiter in "12"
        ]
    texts += [
        f"{generate_text(1, 60)} {generate_text(1, 60)}",
        (None, generate_text(2, 60)),
        (99, generate_text(2, 70)),
        *[(-7, generate_text(3, 60))] * 2,
    ]
    assert_matches_brute_force(spark, texts, 50)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, ["one two three", " start\n\none  two three\tend.\n"])
    actual = {
        row["doc_id"]: row["kept_text"]
        for row in collect_rows(remove_repeated_passages(docs_df, window=3))
    }
    assert actual == {0: "one two three", 1: " start\n\nend.\n"}


def test_report_matches_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SUBSTRING_DEDUP).to_arrow_table().to_pylist()
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(collect_rows(substring_dedup(spark, sample_tables)), expected)


def test_retains_only_span_files_and_avoids_shuffle_for_few_spans(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shared_dir = Path(local_path(qualify_path(spark, get_shared_dir(spark))))
    existing_paths = set(shared_dir.iterdir())
    deduped_df = remove_repeated_passages(
        documents(
            spark, [generate_text(0, 80), generate_text(1, 80), generate_text(0, 80)]
        )
    )
    staged_files = [
        file
        for folder in set(shared_dir.iterdir()) - existing_paths
        for file in folder.rglob("*.parquet")
    ]
    assert {name for file in staged_files for name in pq.read_schema(file).names} == {
        "key",
        "start",
        "end",
        "removed_spans",
    }
    assert {row["doc_id"]: row["n_removed"] for row in deduped_df.collect()} == {
        0: 0,
        1: 0,
        2: 80,
    }
    deduped_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
