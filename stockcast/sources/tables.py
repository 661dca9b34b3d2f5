"""Input tables and their schemas. Each table is stored as ``<name>.parquet`` in a common directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SALE_COLUMNS = (
    "sold_at timestamp_ntz, description string, pack_size int, cases double, pieces double, "
    "amount decimal(18,2)"
)

SCHEMAS = {
    "ledger_workbooks": "source_file string, received_at timestamp_ntz, content binary",
    "workbook_removals": "source_file string, removed_at timestamp_ntz",
    "ledger_cells": "source_file string, row_idx int, cells array<string>",
    "ledger_lines": (
        f"item string, {SALE_COLUMNS}, source_file string, row_idx int, received_at timestamp_ntz"
    ),
    "ledger_revisions": (
        "revision_id bigint, source_file string, received_at timestamp_ntz, "
        f"lines array<struct<item string, {SALE_COLUMNS}, row_idx int>>"
    ),
    "item_registry": "item string, description string",
    "item_aliases": "spelling string, canonical string",
    "excluded_items": "item string, note string",
    "price_exceptions": "item string, price_year int",
    "planning_policies": (
        "policy_id bigint, policy_name string, weekdays int, holidays int, holding_rate double, "
        "order_rate double, order_fee double, lead_days double, safety_days double"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string, in order."""
    return StructType.fromDDL(schema).names


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan that uses it."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")
