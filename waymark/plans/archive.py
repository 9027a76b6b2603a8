"""Parquet archive of raw events, partitioned by event day and kind, that ingests daily loads and late-arriving rows.

Files are immutable. Appends and compactions each write a new batch under ``rows``, followed by a new manifest listing
the active directories. A batch is committed only once its manifest is complete, so an interrupted job neither loses nor
duplicates data, and no file renames are needed. Directories not in the latest manifest are left to your retention policy.
Concurrent writers are not supported.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    to_date,
    when,
)

from waymark.operators.skew import salt_skewed_keys
from waymark.session import get_shuffle_partitions
from waymark.sources import files
from waymark.sources.events import EVENT_TYPES, read_events, build_typed_columns
from waymark.sources.schemas import (
    DATE,
    DATED_EVENTS,
    STRING,
    SchemaError,
    build_schema,
)
from waymark.sources.snapshots import Paths, read_snapshot

ROWS_PER_FILE = 2_000_000
PARTITION_COLUMNS = ["event_day", "kind"]
DAILY_FEED = "daily"
# One row for each load that has rows in a partition of a batch.
_MANIFEST_SCHEMA = build_schema(
    batch=STRING, event_day=DATE, kind=STRING, feed=STRING, load_date=DATE
)
_COMPLETE_MARKER = "_COMPLETE"
# The Hive-style relative path that Spark writes a partition to.
_PARTITION_PATH_EXPR = "concat('event_day=', coalesce(string(event_day), '__HIVE_DEFAULT_PARTITION__'), '/kind=', kind)"


def with_partition_columns(events: DataFrame) -> DataFrame:
    """Add ``event_day``, null without a readable time, and ``kind``. Unknown types are 'other' and have no day."""
    kind = when(col("event_type").isin(*EVENT_TYPES), col("event_type")).otherwise(
        "other"
    )
    return events.withColumns(
        {"event_day": to_date(build_typed_columns()["event_time"]), "kind": kind}
    )


class EventArchive:
    """An event archive under ``folder``, initially empty. Rows are stored unmodified, including duplicates."""

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rows_per_file = rows_per_file

    def add(self, events: DataFrame, feed: str = DAILY_FEED) -> None:
        """Append the loads in ``events`` not yet archived. A load is all rows of a ``feed`` with the same ``load_date``.

        Null counts as a distinct date. Use a separate feed for backfills so that daily loads of that date are not skipped.
        """
        manifest = self._manifest()
        for path in self._folders(manifest.limit(1)):
            if dict(self.spark.read.parquet(path).dtypes) != dict(events.dtypes):
                raise SchemaError(
                    f"the load's columns differ from those stored in {self.folder}"
                )
        # At most one row per calendar day, so this is small enough to broadcast.
        archived_loads = (
            manifest.filter(col("feed") == feed)
            .selectExpr("load_date AS _stored")
            .distinct()
        )
        new_events = with_partition_columns(
            events.join(
                broadcast(archived_loads), expr("load_date <=> _stored"), "left_anti"
            )
        )
        if not new_events.isEmpty():
            self._commit(
                new_events,
                new_events.select(
                    *PARTITION_COLUMNS, lit(feed).alias("feed"), "load_date"
                ),
                manifest,
            )

    def compact(self) -> None:
        """Compact each partition that spans multiple batches. Other partitions are not read."""
        window = Window.partitionBy(*PARTITION_COLUMNS)
        entries = self._manifest().withColumn(
            "grew", F.min("batch").over(window) != F.max("batch").over(window)
        )
        fragmented = entries.filter("grew").drop("grew")
        unchanged = entries.filter("NOT grew").drop("grew")
        if paths := self._folders(fragmented):
            self._commit(self._scan(paths), fragmented.drop("batch"), unchanged)

    def read(self, partition_filter: Column | str = "true") -> DataFrame:
        """Read the partitions matching a predicate on ``event_day`` and ``kind``. Others are pruned before file listing."""
        entries = self._manifest().select("batch", *PARTITION_COLUMNS).distinct()
        return self._scan(self._folders(entries.filter(partition_filter)))

    def contents(self) -> DataFrame:
        """Return the number of ``batches``, the number of dated ``loads`` and the latest load date per partition."""
        batch_count = count_distinct("batch").alias("batches")
        return (
            self._manifest()
            .groupBy(*PARTITION_COLUMNS)
            .agg(batch_count, *_load_summary_aggregates())
        )

    def _versions(self) -> list[str]:
        markers = files.glob_paths(
            self.spark, f"{self.folder}/manifests/*/{_COMPLETE_MARKER}"
        )
        return sorted(marker.removesuffix(_COMPLETE_MARKER) for marker in markers)

    def _manifest(self) -> DataFrame:
        if versions := self._versions():
            return read_snapshot(self.spark, versions[-1], _MANIFEST_SCHEMA)
        return self.spark.createDataFrame([], _MANIFEST_SCHEMA).limit(0)

    def _folders(self, entries: DataFrame) -> list[str]:
        batch_partitions = (
            entries.selectExpr("batch", _PARTITION_PATH_EXPR).distinct().collect()
        )
        return [
            f"{self.folder}/rows/batch={batch_id}/{partition_path}"
            for batch_id, partition_path in batch_partitions
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return with_partition_columns(
                self.spark.createDataFrame([], DATED_EVENTS).limit(0)
            )
        schema = build_schema(
            *self.spark.read.parquet(paths[0]).schema,
            batch=STRING,
            event_day=DATE,
            kind=STRING,
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.folder}/rows")
            .parquet(*paths)
            .drop("batch")
        )

    def _commit(
        self, events: DataFrame, new_entries: DataFrame, retained_entries: DataFrame
    ) -> None:
        """Write ``events`` as a batch, then a manifest of the new and retained entries. Large partitions span tasks."""
        batch_id = uuid.uuid4().hex
        salted = salt_skewed_keys(
            events.withColumn("_folder", expr(_PARTITION_PATH_EXPR)),
            ["_folder"],
            self.rows_per_file,
        )
        repartitioned = salted.repartition(
            get_shuffle_partitions(self.spark), "_folder", "_block"
        ).drop("_folder", "_block")
        repartitioned.write.partitionBy(*PARTITION_COLUMNS).parquet(
            f"{self.folder}/rows/batch={batch_id}"
        )

        manifest_path = f"{self.folder}/manifests/{self._next_version():010}-{batch_id}"
        retained_entries.unionByName(
            new_entries.distinct().withColumn("batch", lit(batch_id))
        ).hint("rebalance").write.parquet(manifest_path)
        files.touch(self.spark, f"{manifest_path}/{_COMPLETE_MARKER}")

    def _next_version(self) -> int:
        names = (version.rstrip("/").rpartition("/")[2] for version in self._versions())
        return max((int(name.partition("-")[0]) for name in names), default=0) + 1


def _load_summary_aggregates() -> list[Column]:
    return [
        count_distinct("load_date").alias("loads"),
        F.max("load_date").alias("last_load"),
    ]


def compute_partition_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two archive snapshots, returning the ``events`` count, ``added`` count and load summary per partition."""
    baseline = before.selectExpr(
        *PARTITION_COLUMNS, "date(NULL) AS load_date", "-1 AS sign"
    )
    return (
        baseline.union(after.selectExpr(*PARTITION_COLUMNS, "load_date", "1"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count_if(col("sign") > 0).alias("events"),
            F.sum("sign").alias("added"),
            *_load_summary_aggregates(),
        )
    )


def archive_events(
    spark: SparkSession, events_path: Paths, archive_dir: str
) -> DataFrame:
    """Append new daily loads to the raw event archive and compact the affected partitions."""
    archive = EventArchive(spark, archive_dir)
    archive.add(read_events(spark, events_path, DATED_EVENTS))
    archive.compact()
    return archive.contents().orderBy(desc("event_day"), "kind")
