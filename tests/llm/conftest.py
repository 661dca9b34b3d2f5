"""Fixtures for corpus table directories: the smallest sample, synthetic edge cases and empty tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockcast.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table

# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = """
    key KEPT score size taken digest count row block node component content tokens position start end
    original epoch n_words n_removed removed_spans kept_bytes group_id contaminated item_ids lang_pred
    held_out n_links part perspective quality a.b
""".split()


@pytest.fixture(scope="session")
def small_corpus(sample_tables) -> str:
    return str(Path(sample_tables).with_name("sf0.001"))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    docs = [
        (doc_id, text, "aa", None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)])
    ]
    docs += [(50, generate_text(1, 80), "aa", "x", 1)] * 2 + [
        (50, generate_text(2, 80), None, "x", 1)
    ]
    docs += [
        (51, "w" * 300_000, None, "", 1),
        (None, generate_text(3, 80, "bb"), "bb", "y", None),
        (None,) * 5,
    ]
    rows_by_table = {
        "documents": docs,
        "benchmark": [
            (None, None),
            (1, ""),
            (2, generate_text(2, 20)),
            (2, generate_text(2, 20)),
        ],
        "labels": [
            (None, None, None),
            (50, 1, None),
            (50, 0, 1),
            (9, 1, 0),
            (6, 0, 0),
            (0, 1, 0),
        ],
        "conversations": [
            (None,) * 4,
            (1, 0, "a", ""),
            (1, 0, "b", generate_text(0, 200_000)),
        ],
        "embeddings": [
            (None,) * 3,
            (1, [1.0], None),
            (1, [1.0], None),
            (1, [], 0),
            (None, [2.0], 1),
        ],
    }
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, rows in rows_by_table.items():
        df = table(spark, rows, name)
        extra_columns = {
            column: F.lit("extra")
            for column in CLASHING_NAMES
            if column not in df.columns
        }
        df.withColumns(extra_columns | {"tags": F.expr("map('a', 1)")}).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in SCHEMAS:
        table(spark, [], name).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)
