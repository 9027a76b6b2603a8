"""Run streaming queries that update live tables from event files in a landing directory."""

import threading
from abc import abstractmethod
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, isnull, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from waymark.operators.ranking import cumulative_histogram
from waymark.plans.live import LiveTable
from waymark.session import (
    SHUFFLE_PARTITIONS,
    estimate_size_in_bytes,
    get_shuffle_partitions,
)
from waymark.sources import files
from waymark.sources.events import read_events, nullify_message_text
from waymark.sources.schemas import DATED_EVENTS
from waymark.sources.scratch import new_scratch_path, scratch_scope

COMPACT_EVERY_BATCHES = 50
BYTES_PER_BATCH = 64 << 30
MIN_BATCHES = 3
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


class StatefulTable(LiveTable):
    """A live table whose ``apply`` receives the updates of a streaming aggregation instead of raw events."""

    @abstractmethod
    def track(self, events: DataFrame) -> DataFrame:
        """Return the streaming aggregation over ``events``, which Spark maintains in its state store."""


def read_event_stream(
    spark: SparkSession,
    path: str,
    max_files_per_batch: int | None = None,
    schema: StructType = DATED_EVENTS,
) -> DataFrame:
    """Stream Parquet event files from ``path`` or its partition directories, oldest first."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    ).parquet(path)


def is_streamed(live: LiveTable) -> bool:
    """Return whether the table has a streaming checkpoint.

    If so, the stream assigns the table's batch IDs and must be its only writer.
    """
    return files.exists(live.spark, f"{live.folder}/checkpoint")


def start(
    live: LiveTable, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``live`` from an event stream, resuming from its checkpoint.

    With a trigger ``interval`` such as '5 minutes' the query keeps running; otherwise it stops after processing all
    available data.
    """
    if live.table.versions() and not is_streamed(live):
        raise ValueError(
            f"{live.folder} holds deliveries but no checkpoint, so a new stream would reuse their numbers"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if isinstance(live, StatefulTable) and batch_id in live.table.versions():
            # The table already has this batch, but Spark commits its state store only if the batch is consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            with scratch_scope(live.spark):
                live.apply(batch_df, batch_id)
        if (batch_id + 1) % COMPACT_EVERY_BATCHES == 0:
            live.compact()

    if not live.needs_text:
        # A micro-batch reads every column of the stream, regardless of what the table selects, so prune the text here.
        events = nullify_message_text(events)
    stream_df = live.track(events) if isinstance(live, StatefulTable) else events
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(live.spark):
        return writer.option("checkpointLocation", f"{live.folder}/checkpoint").start()


def process_available_events(tables: Sequence[LiveTable], events: DataFrame) -> None:
    """Update the live tables concurrently with all available events, then stop the queries."""
    queries = []
    try:
        queries.extend(start(live, events) for live in tables)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    spark: SparkSession,
    log_path: str,
    tables: Sequence[LiveTable],
    bytes_per_delivery: int = BYTES_PER_BATCH,
) -> None:
    """Backfill live tables by streaming a stored event log in load date order, regardless of its file layout.

    The log is copied into several equally sized batches, none much larger than ``bytes_per_delivery``. As each batch
    lands, the queries resume from their checkpoints, process it and stop. To stream the files in place, without a
    copy, use ``start``.
    """
    events = read_events(spark, log_path, DATED_EVENTS)
    num_batches = max(
        -(-estimate_size_in_bytes(events) // bytes_per_delivery), MIN_BATCHES
    )
    if not any(live.needs_text for live in tables):
        events = nullify_message_text(events)
    dated_df = events.withColumn(
        "_day", struct(isnull("load_date").alias("is_undated"), "load_date")
    )
    # One row per load date, so this is small enough to broadcast. A hash spreads each day's rows over its row range.
    histogram_df = broadcast(cumulative_histogram(dated_df, [], "_day"))
    batch_index_col = expr(
        f"(up_to - 1 - pmod(xxhash64(event, lat, lon), frequency)) * {num_batches} DIV total AS delivery"
    )
    scratch_dir = new_scratch_path(spark, "replay")
    dated_df.join(histogram_df, "_day").select(
        *events.columns, batch_index_col
    ).write.partitionBy("delivery").parquet(f"{scratch_dir}/waiting")
    files.ensure_directory(spark, f"{scratch_dir}/landed")
    for batch_index in range(num_batches):
        if files.exists(spark, f"{scratch_dir}/waiting/delivery={batch_index}"):
            files.move(
                spark,
                f"{scratch_dir}/waiting/delivery={batch_index}",
                f"{scratch_dir}/landed/{batch_index}",
            )
            process_available_events(
                tables,
                read_event_stream(
                    spark, f"{scratch_dir}/landed/*", schema=events.schema
                ),
            )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession):
    """Default to the RocksDB state store unless configured otherwise, since unbounded state would exhaust the heap."""
    with _QUERY_START_LOCK:
        defaults = {
            **_STATE_STORE_SETTINGS,
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
