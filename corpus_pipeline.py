"""Build a training mix from raw documents: language filtering, deduplication, decontamination and mixing.

Each stage consumes the previous stage's output. All stages but the last preserve the input schema,
including any extra columns; the last overwrites only ``epoch`` and ``n_words``. Texts are read in full
regardless of length, and empty input produces empty output.

The first stage drops null and empty texts. The next three would pass them through unchanged, and mixing
ignores them. The second stage deduplicates rows with the same id and text. Null ids rank last, rows with
a null language are only excluded from language model training, and a null source is a separate source.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.cluster import build_session
from stockcast.llm.common.staging import run_staged
from stockcast.llm.decontamination import drop_contaminated
from stockcast.llm.language_id import (
    filter_by_language_score,
    read_vocabulary,
    train_language_models,
)
from stockcast.llm.mixing import apply_mix, round_robin_weights, plan_mix
from stockcast.llm.near_dedup import drop_near_duplicates
from stockcast.llm.queries import SOURCE_WEIGHTS
from stockcast.llm.suffix_dedup import remove_repeated_bytes
from stockcast.llm.tables import read_corpus_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have no language with a probability above 0.5.

    The language models are trained on the labeled documents. Texts that score poorly even under their most
    likely language, such as gibberish or an unknown language, are also dropped.
    """
    return filter_by_language_score(
        docs, train_language_models(docs, read_vocabulary())
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings and drop documents that become empty."""
    deduped_df = remove_repeated_bytes(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    text = F.col("kept_bytes").cast("string")
    updated_doc = (
        F.col("original")
        .withField("text", text)
        .withField("n_chars", F.length(text).cast("bigint"))
    )
    output_docs = F.when(F.col("n_removed") == 0, F.array("original")).when(
        text != "", F.array(updated_doc)
    )
    return deduped_df.select(F.inline(output_docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, even with different parameters."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and truncate documents to match the source weights. Adds ``epoch`` and ``n_words``."""
    mixed_df = apply_mix(
        docs, plan_mix(docs, round_robin_weights(docs, SOURCE_WEIGHTS))
    )
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("language_id", filter_by_language),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging Parquet in the shared directory.

    Intermediate tables are deleted once they are no longer needed, so only the final mix remains.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    return run_staged(
        docs, [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    )


def main() -> None:
    """Run the pipeline on a directory of input tables and write the mixed corpus."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixed corpus")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
