"""Helpers for comparing query results against reference SQL and rows computed in Python."""

import csv
import math
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


@cache
def result_of(query, spark, tables: str) -> list[dict]:
    """Run a query and return its rows, cached across tests."""
    return collect_rows(query(spark, tables))


def index_by_key(rows: list[dict], *key_cols: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} is not unique"
    return by_key


def read_csv_rows(folder: Path) -> list[dict]:
    """Read a CSV export independently of Spark, in file name order."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows.extend(csv.DictReader(file, strict=True))
    return rows


def run_sql(sql: str, tables: str):
    with duckdb.connect() as conn:
        for table_path in Path(tables).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, tables: str) -> list[dict]:
    return run_sql(sql, tables).to_pylist()


def assert_matches_sql(df, sql: str, tables: str) -> None:
    expected = run_sql(sql, tables)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(collect_rows(df), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in actual + expected
        for name in row
        if isinstance(row[name], float)
    }

    def sort_key(row: dict) -> list:
        columns = sorted(row, key=lambda name: (name in float_cols, name))
        return [
            (row[c] is None, (row[c] or 0) if c in float_cols else str(row[c]))
            for c in columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[c], expected_row[c]) for c in actual_row
        ), f"{actual_row} != {expected_row}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-8)
    return actual == expected
