"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    return len(_glob_statuses(spark, pattern))


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist, and return its fully qualified path."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent``, and delete only that directory on success.

    It is kept on failure, since it may then hold the only complete copy of a table.
    """
    temp_dir = f"{parent}/waymark-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    yield temp_dir
    fs.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, pattern: str) -> list[tuple]:
    """Return the path, modification time, size in bytes and file count of each match, to detect input changes."""
    fs, _ = _resolve_path(spark, pattern)
    entries = []
    for status in _glob_statuses(spark, pattern):
        summary = fs.getContentSummary(status.getPath())
        entries.append(
            (
                status.getPath().toString(),
                status.getModificationTime(),
                summary.getLength(),
                summary.getFileCount(),
            )
        )
    return sorted(entries)
