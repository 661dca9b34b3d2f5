"""Versioned Parquet tables with atomic commits and label-based idempotent updates."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from stockcast.sources.folders import list_entry_names, is_file, read_text, write_text
from stockcast.sources.tables import column_names, empty_table

_MANIFEST = "_manifest.json"
# Maximum number of keys to push down to the Parquet reader so it can skip non-matching row groups.
_MAX_PUSHDOWN_KEYS = 100


class _Manifest(NamedTuple):
    """The labels of all commits so far, and the directories that contain the table's live data."""

    labels: list[str]
    live: list[str]


class VersionedTable:
    """A table that writes each version to a new ``<number>-<label>`` directory.

    A version is committed only once its manifest is written, so a job that fails midway leaves the
    table unchanged. The label identifies the source batch or delivery, so replays can be detected.
    Only one writer at a time is supported. Directories are never deleted automatically, but any
    that are not in ``live_folders`` may be removed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def labels(self) -> list[str]:
        """Return the labels of all committed versions, oldest first."""
        return self._manifest().labels

    def version(self) -> int:
        """Return the latest committed version number (1-based), or 0 if there are no commits."""
        return len(self.labels())

    def live_folders(self) -> list[str]:
        """Return the names of the directories that make up the current snapshot."""
        return self._manifest().live

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot committed with the label ``as_of``."""
        version = None if as_of is None else self.labels().index(as_of) + 1
        manifest = (
            self._manifest()
            if version is None
            else self._manifest_in(_version_folder_name(version, as_of))
        )
        return self._scan(manifest.live)

    def commit(self, df: DataFrame, label: str) -> None:
        """Commit ``df`` as the next version, replacing the table's contents."""
        self._write(df, label, self._manifest()._replace(live=[]))

    def _write(self, df: DataFrame, label: str, base_manifest: _Manifest) -> None:
        folder = _version_folder_name(len(base_manifest.labels) + 1, label)
        df.select(*column_names(self.schema)).write.parquet(
            f"{self.path}/{folder}", mode="overwrite"
        )
        manifest = _Manifest(
            [*base_manifest.labels, label], [*base_manifest.live, folder]
        )
        write_text(
            self.spark,
            f"{self.path}/{folder}/{_MANIFEST}",
            json.dumps(manifest._asdict()),
        )

    def _manifest(self) -> _Manifest:
        for folder in reversed(list_entry_names(self.spark, self.path)):
            if is_file(self.spark, f"{self.path}/{folder}/{_MANIFEST}"):
                return self._manifest_in(folder)
        return _Manifest([], [])

    def _manifest_in(self, folder: str) -> _Manifest:
        return _Manifest(
            **json.loads(read_text(self.spark, f"{self.path}/{folder}/{_MANIFEST}"))
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )


class AppendOnlyTable(VersionedTable):
    """A versioned table in which each version appends rows to the previous one."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless ``label`` has already been committed."""
        manifest = self._manifest()
        if label not in manifest.labels:
            self._write(df, label, manifest)


class MergeOnReadTable(VersionedTable):
    """A versioned table that stores each update as a delta and merges the deltas on read.

    ``combine`` must be associative, like a sum or last-write-wins: merging some deltas first must not
    change the result. Every ``fan_in`` deltas of the same tier are compacted into one, so both the
    number of deltas and the write amplification grow logarithmically with the number of updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ) -> None:
        super().__init__(spark, path, schema)
        self._key = key
        self._combine = combine
        self._fan_in = fan_in

    def read(self, as_of: str | None = None) -> DataFrame:
        return self._combine(super().read(as_of))

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``lookup_df``, which may be evaluated twice."""
        keys, deltas = lookup_df.select(self._key).distinct(), super().read()
        pushdown_keys = [key for (key,) in keys.take(_MAX_PUSHDOWN_KEYS + 1)]
        if len(pushdown_keys) <= _MAX_PUSHDOWN_KEYS:
            return self._combine(deltas.filter(deltas[self._key].isin(pushdown_keys)))
        return self._combine(deltas.join(keys, self._key, "left_semi"))

    def add(self, changes: DataFrame, label: str) -> None:
        """Commit ``changes`` as a delta, compacting if due, unless ``label`` has already been committed."""
        labels, live_folders = self._manifest()
        if label in labels:
            return
        tier_version = len(labels) + 1
        num_retained = len(live_folders)
        while tier_version % self._fan_in == 0:
            tier_version = tier_version // self._fan_in
            num_retained = max(0, num_retained - self._fan_in + 1)
        if live_folders[num_retained:]:
            changes = self._combine(
                self._scan(live_folders[num_retained:]).unionByName(changes)
            )
        self._write(
            changes.sortWithinPartitions(self._key),
            label,
            _Manifest(labels, live_folders[:num_retained]),
        )


def _version_folder_name(version: int, label: str) -> str:
    return f"{version:09d}-{quote(label, safe='')}"
