"""Validate incoming events before they reach the marts, splitting them into accepted and quarantined rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from waymark.functions.geo import is_valid_coordinate
from waymark.session import run_concurrently
from waymark.sources.events import (
    EVENT_TYPES,
    MESSAGE,
    SUBSCRIPTION,
    read_events,
    build_typed_columns,
)
from waymark.sources.schemas import DATED_EVENTS
from waymark.sources.snapshots import Paths, write_snapshot

OK = "ok"


def event_status() -> Column:
    """Return the name of the first validation check that a raw event fails, or 'ok'."""
    event_type = col("event_type")
    typed_columns = build_typed_columns()
    error_conditions = {
        "unknown_type": event_type.isNull() | ~event_type.isin(*EVENT_TYPES),
        "no_user": typed_columns["user_id"].isNull(),
        "no_time": typed_columns["event_time"].isNull(),
        "no_position": (event_type == MESSAGE)
        & (typed_columns["lat"].isNull() | typed_columns["lon"].isNull()),
        "bad_position": (event_type == MESSAGE)
        & ~is_valid_coordinate(typed_columns["lat"], typed_columns["lon"]),
        "no_message_id": (event_type == MESSAGE) & typed_columns["message_id"].isNull(),
        "no_channel": (event_type == SUBSCRIPTION)
        & typed_columns["channel_id"].isNull(),
    }
    return coalesce(
        *(when(condition, status) for status, condition in error_conditions.items()),
        lit(OK)
    )


def validate_events(
    spark: SparkSession, events_path: Paths, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows unchanged and quarantine invalid rows with their ``status``.

    Return the number of rows written per load date and status.
    """
    validated_df = read_events(spark, events_path, DATED_EVENTS).withColumn(
        "status", event_status()
    )
    accepted_df, quarantined_df = run_concurrently(
        spark,
        lambda: write_snapshot(
            validated_df.filter(col("status") == OK).drop("status"), accepted_path
        ),
        lambda: write_snapshot(
            validated_df.filter(col("status") != OK), quarantine_path
        ),
    )
    written_df = accepted_df.withColumn("status", lit(OK)).unionByName(quarantined_df)
    return written_df.groupBy("load_date", "status").agg(count("*").alias("events"))
