"""Tests for the corpus pipeline, using synthetic documents with one test case per stage."""

from collections import Counter

import corpus_pipeline
from stockcast.llm.common.staging import save
from stockcast.llm.tables import read_corpus_table
from tests.llm.support import edited, generate_text, split_words, table
from tests.support.compare import collect_rows


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    passage = generate_text(100, 60)
    question = generate_text(101, 20)
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(12)}
    texts |= {
        20: "1234 !!!",
        21: texts[0],
        22: edited(texts[1], 0, 1),
        25: f"{generate_text(25, 50)} {question}",
    }
    texts |= {
        23: f"{generate_text(23, 99)}({passage})",
        24: f"{generate_text(24, 99)}[{passage}]",
        26: passage,
    }
    table(spark, [(1, question)], "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = table(
        spark,
        [
            (doc_id, text, "aa", "xy"[doc_id % 2], len(text))
            for doc_id, text in texts.items()
        ],
        "documents",
    )
    deduped_texts = {
        23: f"{generate_text(23, 99)}()",
        24: f"{generate_text(24, 99)}[]",
        26: None,
    }
    changes_by_stage = [{20: None}, {21: None, 22: None}, deduped_texts, {25: None}]

    for (_, stage), expected_changes in zip(corpus_pipeline.STAGES, changes_by_stage):
        input_dtypes = docs_df.dtypes
        docs_df = save(stage(spark, docs_df, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in (texts | expected_changes).items() if text
        }
        assert docs_df.dtypes == input_dtypes
        assert sorted(
            map(tuple, docs_df.select("doc_id", "text", "n_chars").collect())
        ) == [(doc_id, text, len(text)) for doc_id, text in sorted(texts.items())]

    words_by_source = Counter()
    for row in collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    ):
        words_by_source[row["source"]] += len(split_words(row["text"]))
    total_words = sum(len(split_words(text)) for text in texts.values())
    assert words_by_source == {
        "x": round(total_words / 3),
        "y": round(2 * total_words / 3),
    }


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, odd_corpus):
    mixed_df = corpus_pipeline.run(spark, odd_corpus)
    assert mixed_df.columns == read_corpus_table(spark, odd_corpus, "documents").columns
    rows = collect_rows(mixed_df.drop("text"))
    assert rows and all(
        row[name] == "extra"
        for row in rows
        for name in ("key", "KEPT", "score", "n_removed", "a.b")
    )


def test_empty_tables_produce_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
