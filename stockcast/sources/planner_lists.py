"""Lookup tables maintained manually by planners, stored as editable CSV files or Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stockcast.cluster import materialize
from stockcast.sources.csv_files import scan_edited_csv
from stockcast.sources.folders import list_entry_names, exists
from stockcast.sources.tables import SCHEMAS, empty_table, read_table

LIST_NAMES = ("item_aliases", "excluded_items", "price_exceptions")


@dataclass(frozen=True)
class PlannerLists:
    """The three lookup tables that configure a run. Each may contain nulls, duplicates and stale entries."""

    aliases: DataFrame
    excluded_items: DataFrame
    price_exceptions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str | None) -> PlannerLists:
        """Read each list from ``<name>.csv`` in ``folder``, falling back to ``<name>.parquet``, then an empty table.

        CSV files are materialized eagerly, so a malformed file is reported before processing starts
        and edits made during a run do not affect that run.
        """
        if folder is not None and not exists(spark, folder):
            raise FileNotFoundError(f"The folder of lists {folder} is missing")
        entry_names = [] if folder is None else list_entry_names(spark, folder)

        def read_list(name: str) -> DataFrame:
            if f"{name}.csv" in entry_names:
                return _import_csv(spark, f"{folder}/{name}.csv", SCHEMAS[name])
            if f"{name}.parquet" in entry_names:
                return read_table(spark, folder, name)
            return empty_table(spark, SCHEMAS[name])

        return cls(*map(read_list, LIST_NAMES))


def _import_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return materialize(scan_edited_csv(spark, path, schema))
    except (PySparkException, Py4JJavaError) as error:
        raise ValueError(
            f"{path} could not be read as a CSV file of {schema}"
        ) from error
