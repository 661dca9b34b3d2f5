"""Tests for language identification and k-NN quality scoring: held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    read_vocabulary,
    train_language_models,
)
from stockcast.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    knn_vote,
)
from stockcast.llm.queries import language_identification, quality_scores
from stockcast.llm.tables import read_corpus_table
from tests.llm.support import SYLLABLES, documents, generate_text, table
from tests.support.compare import assert_same_rows, index_by_key, collect_rows


def assign_fold(row: dict, n_folds: int) -> int:
    return zlib.crc32(str(row["doc_id"]).encode()) % n_folds


def test_identifies_language_of_short_long_and_non_alphabetic_texts(spark):
    train_data = [
        (generate_text(seed, 40, language), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    train_data = table(
        spark,
        [*train_data, (None, "dd"), ("unlabelled", None)],
        "text string, lang string",
    )
    models = train_language_models(train_data, read_vocabulary(), docs_per_language=20)
    assert models.languages == ["aa", "bb", "cc"]
    assert models.probabilities.sum(axis=0) == pytest.approx(1)

    expected = {generate_text(99, 2, language): language for language in SYLLABLES} | {
        generate_text(1, 20, "bb").upper().replace(" ", "!!! "): "bb",
        generate_text(2, 20_000, "cc").replace(" ", ""): "cc",
        f"{generate_text(3, 2_000, 'bb')} {generate_text(3, 100_000, 'aa')}": "aa",
    }
    non_alphabetic = dict.fromkeys([None, "", " \n", "12 + 3 🙂"], "und")
    docs_df = documents(spark, expected | non_alphabetic)
    rows = index_by_key(collect_rows(identify_languages(docs_df, models)), "doc_id")
    assert [rows[doc_id]["lang_pred"] for doc_id in sorted(rows)] == list(
        (expected | non_alphabetic).values()
    )
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0.9 < row["score"] <= 1
        for row in rows.values()
    )
    assert filter_by_language_score(docs_df, models).count() == len(expected)


def test_filters_out_gibberish_and_unseen_languages(spark):
    # Synthetic gibberish: words made of random letters.
    letters = np.random.default_rng(0).choice(
        list("abcdefghijklmnopqrstuvwxyz"), (60, 6)
    )
    unknown_texts = [
        " ".join(map("".join, letters)),
        generate_text(1, 40, "cc"),
        generate_text(2, 5_000, "cc"),
        "这是一个测试句子。" * 9,
    ]
    for train_languages in (["aa"], ["aa", "bb"]):
        train_data = [
            (generate_text(seed, 40, language), language)
            for language in train_languages
            for seed in range(20)
        ]
        models = train_language_models(
            table(spark, train_data, "text string, lang string"), read_vocabulary()
        )
        valid_texts = [
            generate_text(99, n_words, language)
            for language in train_languages
            for n_words in (1, 40, 5_000)
        ]
        valid_texts += [
            f"{generate_text(98, 3)} Zyxwell",
            f"{generate_text(97, 10)} {' '.join(map(str, range(500)))}",
        ]
        filtered_df = filter_by_language_score(
            documents(spark, valid_texts + unknown_texts), models
        )
        assert sorted(row["doc_id"] for row in filtered_df.collect()) == list(
            range(len(valid_texts))
        )


def test_without_labels_predicts_undetermined_and_drops_only_non_alphabetic_texts(
    spark,
):
    docs_df = documents(spark, ["some words", "123", None])
    models = train_language_models(
        docs_df.withColumn("lang", F.lit(None).cast("string")), [b"so", b"me"]
    )
    assert identify_languages(docs_df, models).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0)]
    assert filter_by_language_score(docs_df, models).collect() == [(0, "some words")]


def test_language_report_is_accurate_on_held_out_documents(spark, sample_tables):
    docs_df = read_corpus_table(spark, sample_tables, "documents")
    rows = collect_rows(
        language_identification(spark, sample_tables).join(
            docs_df.select("doc_id", "lang"), "doc_id"
        )
    )
    assert len(rows) == docs_df.count() and all(
        row["held_out"] == (assign_fold(row, 5) == 0) for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        >= 0.98
    )


def test_knn_vote_matches_brute_force_cosine_search():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((5600, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    model = QualityModel(
        np.zeros(6), np.eye(6), vectors[600:], rng.integers(0, 2, 5000).astype(float)
    )
    similarities = vectors[:600] @ model.examples.T
    nearest = np.argsort(-similarities, axis=1)[:, :7]
    expected = np.average(
        model.labels[nearest],
        axis=1,
        weights=np.take_along_axis(similarities, nearest, axis=1),
    )
    assert knn_vote(vectors[:600], model, 7) == pytest.approx(expected)


def test_knn_vote_includes_ties_and_ignores_negative_similarities():
    model = QualityModel(
        np.zeros(1), np.eye(1), np.ones((4, 1)), np.array([1.0, 0, 0, 0])
    )
    assert knn_vote(np.array([[1.0], [-1.0]]), model, 1).tolist() == [0.25, 0.5]


def test_quality_model_handles_edge_case_labels_and_respects_max_examples(spark):
    # Odd-numbered documents are synthetic low-quality text.
    texts = [
        generate_text(seed, 60).replace(" ", " ### " if seed % 2 else " ")
        for seed in range(80)
    ] + [None, " "]
    labels = [(doc_id, 1 - doc_id % 2, None) for doc_id in range(60)]
    labels = table(
        spark,
        [*labels, *labels[:5], (None, 1, 0), (3, None, 0), (80, 1, 0), (999, 0, 0)],
        "labels",
    )
    model = fit_quality_model(documents(spark, texts), labels, max_examples=40)
    assert len(model.labels) == 40
    scores = dict(
        score_quality(documents(spark, texts), model, neighbours=5)
        .select("doc_id", "score")
        .collect()
    )
    assert [scores[doc_id] for doc_id in range(60, 82)] == [1.0, 0.0] * 10 + [0.5, 0.5]


def test_quality_report_is_accurate_on_both_classes_of_held_out_documents(
    spark, sample_tables
):
    labels_df = read_corpus_table(spark, sample_tables, "labels")
    rows = collect_rows(
        quality_scores(spark, sample_tables).join(labels_df, "doc_id", "left")
    )
    assert all(
        row["held_out"] == (assign_fold(row, 4) == 2) and 0 <= row["score"] <= 1
        for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row["held_out"] and row["quality"] == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.9


def test_held_out_labels_do_not_leak_into_predictions(spark, small_corpus, tmp_path):
    id_hash = F.crc32(F.col("doc_id").cast("string"))
    column_overrides = {
        "documents": {
            "lang": F.when(id_hash % 5 == 0, "xx").otherwise(F.col("lang")),
            "source": F.lit("other"),
        },
        "labels": {
            "quality": F.when(id_hash % 4 == 2, 1 - F.col("quality")).otherwise(
                F.col("quality")
            )
        },
    }
    for name, columns in column_overrides.items():
        read_corpus_table(spark, small_corpus, name).withColumns(columns).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for query in (language_identification, quality_scores):
        assert_same_rows(
            collect_rows(query(spark, str(tmp_path))),
            collect_rows(query(spark, small_corpus)),
        )
