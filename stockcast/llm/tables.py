"""Corpus table schemas and reader. Each table is stored as ``<name>.parquet`` in a shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table. It may have extra columns or wider numeric types than its declared schema."""
    if table_name not in SCHEMAS:
        raise ValueError(
            f"{table_name!r} is none of the corpus tables {sorted(SCHEMAS)}"
        )
    return spark.read.parquet(f"{folder}/{table_name}.parquet")
