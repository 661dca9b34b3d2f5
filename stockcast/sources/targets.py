"""Publishing targets for the dashboard tables: a Spark catalog or a SQL database."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stockcast.cluster import run_concurrently, new_scratch_path


class Target(Protocol):
    """A destination for publishing named tables."""

    def publish_tables(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> None:
        """Create or replace each table; never append. No table changes until all new rows are written."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a published table."""


@dataclass(frozen=True)
class CatalogTarget:
    """Publish Parquet tables to a Spark catalog database, which is created at ``location`` if missing.

    Each publish writes a new ``release-`` directory there and repoints the tables to it. Previous
    releases are retained for queries still reading them and must be cleaned up by their owner.
    """

    database: str
    location: str | None = None

    def publish_tables(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> None:
        create_sql = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
        location_clause = " LOCATION :location" if self.location else ""
        spark.sql(
            create_sql + location_clause,
            {"database": self.database, "location": self.location},
        )
        database_dir = unquote(spark.catalog.getDatabase(self.database).locationUri)
        release_dir = f"{database_dir}/release-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{release_dir}/{name}")
                for name, df in tables.items()
            ],
        )
        for name, df in tables.items():
            spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")
            spark.catalog.createTable(
                self._qualified(name), f"{release_dir}/{name}", "parquet", df.schema
            )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self._qualified(name))

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{_quote_identifier(name, '`')}"


@dataclass(frozen=True)
class JdbcTarget:
    """Publish tables to a SQL database. ``properties`` are JDBC options, such as ``user`` and ``password``.

    Executors write to staging tables over at most ``connections`` parallel connections, and those tables are then
    swapped in. ``quote`` is the database's identifier quote character, used to preserve the case of table names.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    quote: str = '"'

    def publish_tables(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> None:
        staging_names = {name: f"staged{uuid.uuid4().hex[:20]}" for name in tables}
        try:
            for name, df in tables.items():
                writer = df.write.options(
                    numPartitions=self.connections, batchsize=10_000
                )
                writer.jdbc(
                    self.url,
                    _quote_identifier(staging_names[name], self.quote),
                    "error",
                    dict(self.properties),
                )
        except Exception:
            self._switch(spark, dropped=staging_names.values(), renamed={})
            raise
        self._switch(
            spark,
            dropped=staging_names,
            renamed={old: new for new, old in staging_names.items()},
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read in parallel, partitioned by ranges of the first timestamp column or else by the item id's last digit."""
        table = _quote_identifier(name, self.quote)
        read_jdbc = partial(spark.read.jdbc, self.url, properties=dict(self.properties))
        timestamp_cols = [
            column for column, dtype in read_jdbc(table).dtypes if dtype == "timestamp"
        ]
        if timestamp_cols:
            quoted_col = _quote_identifier(timestamp_cols[0], self.quote)
            bounds = read_jdbc(
                f"(SELECT MIN({quoted_col}) AS earliest, MAX({quoted_col}) AS latest FROM {table}) span"
            )
            lower, upper = bounds.selectExpr(
                "string(earliest)", "string(latest)"
            ).first()
            if lower is not None:
                reader = spark.read.options(
                    partitionColumn=timestamp_cols[0],
                    lowerBound=lower,
                    upperBound=upper,
                )
                reader = reader.option("numPartitions", self.connections)
                return reader.jdbc(self.url, table, properties=dict(self.properties))
        item_col = _quote_identifier("item", self.quote)
        predicates = [f"{item_col} LIKE '%{digit}'" for digit in range(10)]
        return read_jdbc(
            table,
            predicates=[
                *predicates,
                f"{item_col} IS NULL OR NOT ({' OR '.join(predicates)})",
            ],
        )

    def _switch(
        self, spark: SparkSession, dropped: Iterable[str], renamed: Mapping[str, str]
    ) -> None:
        """In one transaction, drop the tables in ``dropped`` if they exist and rename those in ``renamed``."""
        jvm = spark._jvm
        uses_rename_table = self.url.startswith(("jdbc:derby:", "jdbc:db2:"))
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if uses_rename_table
            else "ALTER TABLE {} RENAME TO {}"
        )
        connection_properties = jvm.java.util.Properties()
        connection_properties.putAll(dict(self.properties))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, connection_properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                execute = connection.createStatement().executeUpdate
                for name in dropped:
                    if (
                        connection.getMetaData()
                        .getTables(None, connection.getSchema(), name, None)
                        .next()
                    ):
                        execute(f"DROP TABLE {_quote_identifier(name, self.quote)}")
                for name_pair in renamed.items():
                    execute(
                        rename_sql.format(
                            *(_quote_identifier(name, self.quote) for name in name_pair)
                        )
                    )
                connection.commit()
            except Exception:
                connection.rollback()
                raise


def scratch_target(spark: SparkSession) -> CatalogTarget:
    """Return a target for a new database in shared scratch storage, so trial runs overwrite nothing."""
    return CatalogTarget(
        f"stockcast_{uuid.uuid4().hex}", new_scratch_path(spark, "tables")
    )


def _quote_identifier(name: str, quote: str) -> str:
    return quote + name.replace(quote, quote * 2) + quote
