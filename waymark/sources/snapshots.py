"""Parquet snapshots with schema validation on read and full replacement on write."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waymark.session import use_utc
from waymark.sources import files
from waymark.sources.schemas import ENRICHED, conform_to_schema, require_fields

Paths = str | Sequence[str]


def to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an externally produced table, raising ``SchemaError`` if a field of ``schema`` is missing or mistyped.

    The stored schema is inspected because the Parquet reader would otherwise fill a missing field with nulls.
    """
    use_utc(spark)
    df = spark.read.parquet(path)
    require_fields(df, schema, path)
    return df


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with a known ``schema``, without validation."""
    use_utc(spark)
    return spark.read.schema(schema).parquet(path)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    _finish_replacement(spark, path)
    return conform_to_schema(read_validated(spark, path, ENRICHED), ENRICHED)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot at ``path`` with ``df``, and return the written table.

    Data is written to a sibling staging directory and renamed into place once complete, so a failed write leaves
    the previous snapshot intact and ``df`` may be derived from it. The previous snapshot is archived under
    ``_<name>.retired`` for rollback or cleanup by your retention policy; nothing is deleted. To guard against a
    mistyped path, ``FileExistsError`` is raised if ``path`` holds anything other than Spark output.
    """
    spark = df.sparkSession
    _finish_replacement(spark, path)
    unexpected_count = files.count_glob_matches(
        spark, f"{path}/*"
    ) - files.count_glob_matches(spark, f"{path}/{{part-,_,.}}*")
    if unexpected_count or files.is_file(spark, path):
        raise FileExistsError(f"{path} holds something other than an earlier snapshot")
    staging_path = _get_sibling_path(path, f"draft-{uuid.uuid4().hex}")
    df.write.parquet(staging_path, compression="zstd")
    files.move(spark, staging_path, _get_sibling_path(path, "next"))
    _finish_replacement(spark, path)
    return read_snapshot(spark, path, df.schema)


def _get_sibling_path(path: str, suffix: str) -> str:
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}_{name}.{suffix}"


def _finish_replacement(spark: SparkSession, path: str) -> None:
    """Promote a fully written pending snapshot to ``path``, including one left by a job interrupted between renames."""
    if not files.exists(spark, pending_path := _get_sibling_path(path, "next")):
        return
    if files.exists(spark, path):
        archive_dir = files.ensure_directory(spark, _get_sibling_path(path, "retired"))
        files.move(spark, path, f"{archive_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
    files.move(spark, pending_path, path)
