"""File and directory utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import re
from contextlib import closing

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

# Spark writes this file last, so its presence marks an output directory as complete.
SUCCESS_MARKER = "_SUCCESS"
# Writer options that enable the marker even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?part-|\w+=|_temporary|\.spark-staging|\._SUCCESS"
)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def local_path(qualified_path: str) -> str | None:
    """Convert a ``file:`` URI to a local path. Return None for any other scheme."""
    return (
        re.sub(r"\Afile:/+", "/", qualified_path)
        if qualified_path.startswith("file:")
        else None
    )


def resolve_task_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for use in tasks, where no Spark session is available."""
    if path := local_path(qualified_path):
        return LocalFileSystem(), path
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", qualified_path))


def lists_ascii_only(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark skips non-ASCII file names in ``folder`` (local disk without a UTF-8 locale)."""
    name_encoding = spark._jvm.System.getProperty("sun.jnu.encoding")
    return (
        name_encoding != "UTF-8" and local_path(qualify_path(spark, folder)) is not None
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed Spark write."""
    return is_file(spark, f"{folder}/{SUCCESS_MARKER}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder`` (empty if it is missing), fetched from the JVM in bulk."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file to a temporary path and rename it, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".part")
    with closing(fs.create(temp_path)) as file:
        file.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"{path} could not be put in place")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is missing, empty, or the complete or partial output of a previous Spark write."""
    if not is_complete(spark, path) and not all(
        map(_SPARK_OUTPUT_PATTERN.match, list_entry_names(spark, path))
    ):
        raise FileExistsError(f"{path} holds other files than an earlier output")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
