"""Predefined corpus reports that run each operator on its full input table with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.chat import rotate_perspectives
from stockcast.llm.common.documents import words
from stockcast.llm.decontamination import flag_contamination
from stockcast.llm.embedding_dedup import group_similar_vectors
from stockcast.llm.language_id import (
    identify_languages,
    read_vocabulary,
    train_language_models,
)
from stockcast.llm.language_model import score_corpus, tokenize, train_model
from stockcast.llm.mixing import round_robin_weights, plan_mix
from stockcast.llm.near_dedup import group_near_duplicates
from stockcast.llm.passage_dedup import remove_repeated_passages
from stockcast.llm.quality import fit_quality_model, score_quality
from stockcast.llm.suffix_dedup import remove_repeated_bytes
from stockcast.llm.tables import read_corpus_table

SOURCE_WEIGHTS = (1, 2, 3)
GOOD_QUALITY = 0.7


def benchmark_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Report the benchmark items that each document contains, either verbatim or with different parameters."""
    flagged = flag_contamination(
        _read_documents(spark, tables), read_corpus_table(spark, tables, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "matched_tokens", "reparameterised"
    )


def minhash_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is kept as the group's representative."""
    return group_near_duplicates(_read_documents(spark, tables)).select(
        "doc_id", "group_id", "group_size", "kept"
    )


def chat_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Format each conversation as training data from the perspective of each participant."""
    return rotate_perspectives(read_corpus_table(spark, tables, "conversations"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many words a corpus-sized mix samples from each document, over at most three epochs."""
    docs = _read_documents(spark, tables)
    plan = plan_mix(docs, round_robin_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def suffix_array_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once in the corpus."""
    deduplicated = remove_repeated_bytes(
        _read_documents(spark, tables), whole_characters=False
    )
    n_spans = F.size("removed_spans").cast("bigint").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    held_out = _in_fold(2, of=7)
    model = train_model(tokenize(_read_documents(spark, tables), training=~held_out))
    train_tokens = F.lit(model.layout.n_tokens).cast("bigint").alias("train_tokens")
    scores = score_corpus(model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that occur in an earlier document."""
    deduplicated = remove_repeated_passages(_read_documents(spark, tables))
    digest = F.sha2(F.array_join(words("kept_text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality by k-NN vote, holding out 1/4 of the labelled documents from training."""
    docs = _read_documents(spark, tables)
    held_out = _in_fold(2, of=4)
    model = fit_quality_model(
        docs, read_corpus_table(spark, tables, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def language_identification(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding out 1/5 of the documents from training."""
    docs = _read_documents(spark, tables)
    held_out = _in_fold(0, of=5)
    models = train_language_models(docs.filter(~held_out), read_vocabulary())
    return identify_languages(docs, models).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def embedding_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Report each vector's neighbour count at cosine similarity >= 0.9 and its connected component."""
    grouped = group_similar_vectors(read_corpus_table(spark, tables, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_corpus_table(spark, tables, "documents")


def _in_fold(fold_idx: int, of: int) -> Column:
    """Return a ``held_out`` flag for ids whose CRC32 falls in the given fold. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % of
    return fold.eqNullSafe(fold_idx).alias("held_out")
