"""Keyed Parquet tables that support upserts through an append-only changelog.

Each batch writes one partition, ``version=<n>``, with the rows it adds (``sign=1``) and those it retracts
(``sign=-1``); an update is a retraction plus an addition. Committed data is never rewritten, and a version is visible
only once Spark has written its ``_SUCCESS`` marker. An interrupted job therefore loses no rows, and retries are
idempotent.
"""

from collections.abc import Callable, Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    max_by,
    struct,
    to_date,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from waymark.functions.columns import null_safe_join_condition
from waymark.operators.sieve import sieve
from waymark.session import estimate_size_in_bytes, is_broadcastable
from waymark.sources import files
from waymark.sources.schemas import (
    DATE,
    INT,
    LONG,
    TIMESTAMP,
    conform_to_schema,
    build_schema,
)
from waymark.sources.scratch import stage

ADDED, RETRACTED = 1, -1
# Limits on the size of the predicates that ``on_days_of`` and ``on_keys_of`` build.
MAX_RANGES = 64
MAX_KEYS = 1000
# Parquet stores min/max statistics per page, so a filter on a sorted file reads only the matching pages.
ROWS_PER_PAGE = 512
_SECONDS_PER_DAY = 86_400


def with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("sign", lit(sign))


def compute_signed_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the signed rows that turn ``old_df`` into ``new_df``.

    Neither input may contain duplicates. Rows present in both are omitted.
    """
    signed_df = with_sign(old_df, RETRACTED).unionByName(
        with_sign(new_df.select(*old_df.columns), ADDED)
    )
    return (
        signed_df.groupBy(*old_df.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def on_days_of(
    stored: DataFrame,
    batch: DataFrame,
    time: str,
    margin_seconds: int = 0,
    until: str | None = None,
) -> DataFrame:
    """Prefilter ``stored`` to the dates present in ``batch``, padded by ``margin_seconds``, ahead of a join.

    The range predicates are pushed down to the Parquet scan, skipping history that the batch can't affect. If
    ``until`` is given, each stored row is an interval from ``time`` to ``until``. If there are more than
    ``MAX_RANGES`` ranges, the closest ones are merged.
    """
    if not estimate_size_in_bytes(stored):
        return stored
    days = sorted(
        row[0]
        for row in batch.select(unix_date(to_date(time))).dropna().distinct().collect()
    )
    gaps = nlargest(
        MAX_RANGES - 1,
        (
            (next_day - day, day, next_day)
            for day, next_day in pairwise(days)
            if next_day > day + 1
        ),
    )
    starts = days[:1] + sorted(gap[2] for gap in gaps)
    ends = sorted(gap[1] for gap in gaps) + days[-1:]

    def build_time_literal(microseconds: int) -> str:
        return f"CAST(timestamp_micros({microseconds}) AS {stored.schema[time].dataType.simpleString()})"

    range_predicates = [
        f"`{until or time}` >= {build_time_literal((start * _SECONDS_PER_DAY - margin_seconds) * 10**6)}"
        f" AND `{time}` <= {build_time_literal(((end + 1) * _SECONDS_PER_DAY + margin_seconds) * 10**6 - 1)}"
        for start, end in zip(starts, ends)
    ]
    return stored.filter(" OR ".join(range_predicates) or "false")


def on_keys_of(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter ``stored`` to the ``key`` values present in ``batch``, ahead of a join.

    The filter is skipped above ``MAX_KEYS`` distinct values, since most Parquet pages would be read anyway.
    """
    if not estimate_size_in_bytes(stored):
        return stored
    key_values = [
        row[0] for row in batch.select(key).distinct().limit(MAX_KEYS + 1).collect()
    ]
    if len(key_values) > MAX_KEYS:
        return stored
    key_predicate = col(key).isin([value for value in key_values if value is not None])
    return stored.filter(
        key_predicate | col(key).isNull() if None in key_values else key_predicate
    )


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``stored``, without shuffling it, to the ``keys`` of a materialized ``batch`` of any size.

    Matching is null-safe. If the batch is too large to broadcast, the result may include false-positive keys, each
    with all of its rows.
    """
    if is_broadcastable(batch):
        return stored.join(
            broadcast(batch), null_safe_join_condition(stored, batch, keys), "left_semi"
        )
    key = xxhash64(*keys).alias("key")
    return sieve(stored.select("*", key), batch.select(key))[0].drop("key")


class ChangeLog:
    """A single-writer table at ``path`` with at most one row per key. Null is a valid key value.

    Files are sorted by ``order``, which defaults to the first key column, and ties are broken by the ``then_by``
    columns. Filter reads on ``order`` to benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] | None = None,
        order: str = "",
        then_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys or schema.names)
        self.order = order or self.keys[0]
        self._sorting = [self.order, *then_by]
        self._compacted = f"{path}/compacted"

    def versions(self) -> list[int]:
        return self._complete(self.path)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table state prior to version ``before``."""
        return self._live_rows(before).drop("version")

    def changes(self, version: int) -> DataFrame:
        """Return the rows added or retracted in ``version``, with their ``sign``."""
        return self._scan(self.path, self._folders(self.path, [version], "*")).drop(
            "version"
        )

    def commit(
        self, version: int, compute_changes: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Commit ``version`` unless it already exists, and return its changes.

        ``compute_changes`` takes the table state prior to this version and returns the signed rows to write.
        """
        committed_versions = self.versions()
        if version not in committed_versions:
            if committed_versions and version < committed_versions[-1]:
                raise ValueError(
                    f"{self.path} is at version {committed_versions[-1]}, so version {version} comes too late"
                )
            self._write(compute_changes(self.read(before=version)), self.path, version)
        return self.changes(version)

    def insert_new(self, version: int, df: DataFrame) -> DataFrame:
        """Insert the rows of ``df`` whose key is not in the table yet, and return them.

        ``df`` must already be deduplicated, and the table's ``order`` must be one of its key columns.
        """

        def compute_inserts(stored: DataFrame) -> DataFrame:
            if not estimate_size_in_bytes(stored):
                return with_sign(df, ADDED)
            incoming_df = stage(df, self.spark)
            prefilter = (
                on_days_of
                if self.schema[self.order].dataType in (DATE, TIMESTAMP)
                else on_keys_of
            )
            existing_df = prefilter(stored, incoming_df, self.order)
            return with_sign(
                incoming_df.join(
                    existing_df,
                    null_safe_join_condition(incoming_df, existing_df, self.keys),
                    "left_anti",
                ),
                ADDED,
            )

        return self.commit(version, compute_inserts).drop("sign")

    def report(self, version: int) -> DataFrame:
        """Return the rows as of ``version`` plus those it deleted, with each row's change type in ``change``."""
        unchanged_df = (
            self._live_rows(before=version + 1)
            .filter(col("version") < version)
            .drop("version")
        )
        change_type = expr(
            "CASE sum(sign) WHEN 1 THEN 'inserted' WHEN 0 THEN 'updated' ELSE 'deleted' END AS change"
        )
        latest_row = max_by(struct(*self.schema.names), "sign").alias("row")
        changed_df = (
            self.changes(version)
            .groupBy(*self.keys)
            .agg(latest_row, change_type)
            .select("row.*", "change")
        )
        return unchanged_df.withColumn("change", lit("unchanged")).unionByName(
            changed_df
        )

    def compact(self) -> None:
        """Compact the current rows into a snapshot. Reads start from it, so older versions can be archived."""
        for version in set(self.versions()[-1:]) - set(self._complete(self._compacted)):
            snapshot_df = self.read().repartitionByRange(*self._sorting, *self.keys)
            self._write(with_sign(snapshot_df, ADDED), self._compacted, version)

    def _live_rows(self, before: int | None) -> DataFrame:
        def list_visible_versions(root: str) -> list[int]:
            return [
                version
                for version in self._complete(root)
                if before is None or version < before
            ]

        base_versions = list_visible_versions(self._compacted)[-1:]
        later_versions = [
            version
            for version in list_visible_versions(self.path)
            if not base_versions or version > base_versions[0]
        ]
        df = self._scan(self.path, self._folders(self.path, later_versions, ADDED))
        if base_versions:
            df = df.unionByName(
                self._scan(
                    self._compacted,
                    self._folders(self._compacted, base_versions, ADDED),
                )
            )
        if retraction_paths := self._folders(self.path, later_versions, RETRACTED):
            retracted_df = self._scan(self.path, retraction_paths)
            df = df.join(
                retracted_df,
                null_safe_join_condition(df, retracted_df, self.keys)
                & (df["version"] < retracted_df["version"]),
                "left_anti",
            )
        return df.drop("sign")

    def _write(self, changes_df: DataFrame, root: str, version: int) -> None:
        sorted_df = conform_to_schema(
            changes_df, build_schema(*self.schema, sign=INT)
        ).sortWithinPartitions("sign", *self._sorting)
        writer = sorted_df.write.partitionBy("sign").option(
            "parquet.page.row.count.limit", ROWS_PER_PAGE
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{root}/version={version}", mode="overwrite"
        )

    def _complete(self, root: str) -> list[int]:
        return sorted(
            map(
                _parse_version,
                files.glob_paths(self.spark, f"{root}/version=*/_SUCCESS"),
            )
        )

    def _folders(
        self, root: str, versions: Sequence[int], sign: int | str
    ) -> list[str]:
        if not versions:
            return []
        return files.glob_paths(
            self.spark, f"{root}/version={{{','.join(map(str, versions))}}}/sign={sign}"
        )

    def _scan(self, root: str, partition_paths: Sequence[str]) -> DataFrame:
        schema = build_schema(*self.schema, version=LONG, sign=INT)
        if not partition_paths:
            null_columns = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in schema
            )
            return self.spark.range(1).selectExpr(*null_columns).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*partition_paths)
        )


def _parse_version(child_path: str) -> int:
    return int(child_path.split("/")[-2].removeprefix("version="))
