"""Helpers for word tokenization, document keys and joining results back to documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by spaces and the ASCII control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

KEY_SCHEMA = "key struct<id bigint, digest bigint>"
_NULL_ID_SENTINEL = 2**63 - 1


def words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a ``key`` that distinguishes documents even with duplicate or null ids. Sorts by id, nulls last.

    The key depends only on the row's values, so it is deterministic across task retries.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias(
            "id"
        ),
        F.xxhash64(F.isnull("doc_id"), "text").alias("digest"),
    ).alias("key")


def row_digest(docs: DataFrame) -> Column:
    """Hash all columns, regardless of their data types."""
    metadata_cols = [
        "`" + name.replace("`", "``") + "`" for name in docs.columns if name != "text"
    ]
    return F.xxhash64("text", F.to_json(F.struct(*metadata_cols)))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_on_document_key(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results_df`` (one row per ``key``) to ``docs``, overwriting columns with the same name."""
    join_key = temp_column_name()
    results_df = results_df.withColumnRenamed("key", join_key)
    return (
        docs.drop(*results_df.columns)
        .withColumn(join_key, document_key())
        .join(results_df, join_key, how)
        .drop(join_key)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into top-level columns, overwriting columns with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )
