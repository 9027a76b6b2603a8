"""Read the nested event log and flatten it into typed columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct, when
from pyspark.sql.types import StructType

from waymark.functions.parsing import (
    parse_activity_time,
    as_id,
    parse_message_time,
    get_payload_field,
)
from waymark.sources.schemas import EVENTS
from waymark.sources.snapshots import Paths, to_path_list, read_validated

MESSAGE, REACTION, SUBSCRIPTION = EVENT_TYPES = ("message", "reaction", "subscription")
# The payload field that identifies the acting user, by event type.
ACTOR_FIELDS = {
    MESSAGE: "message_from",
    REACTION: "reaction_from",
    SUBSCRIPTION: "subscription_user",
}
TYPE_COUNTERS = {
    "messages": MESSAGE,
    "reactions": REACTION,
    "subscriptions": SUBSCRIPTION,
}


def read_events(
    spark: SparkSession, paths: Paths, schema: StructType = EVENTS
) -> DataFrame:
    """Read and union one or more Parquet paths, validating each against ``schema``."""
    dfs = [read_validated(spark, path, schema) for path in to_path_list(paths)]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_events_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter events to the given types by exact match: 'Message' and 'message ' do not match 'message'."""
    return events.filter(col("event_type").isin(*event_types))


def nullify_message_text(events: DataFrame) -> DataFrame:
    """Replace the message text with null, so that the log's largest field is pruned from the scan."""
    other_fields = [
        get_payload_field(name).alias(name)
        for name in EVENTS["event"].dataType.names
        if name != "message"
    ]
    return events.withColumn(
        "event", struct(*other_fields, lit(None).cast("string").alias("message"))
    )


def build_typed_columns(event_types: Sequence[str] = EVENT_TYPES) -> dict[str, Column]:
    """Build the flattened column expressions for raw events whose type is known to be in ``event_types``.

    Only the payload fields of those types are referenced, so that the Parquet scan prunes the others.
    """

    def select_by_type(columns_by_type: dict[tuple[str, ...], Column]) -> Column:
        result = None
        for branch_types, column in columns_by_type.items():
            if set(event_types) <= set(branch_types):
                return column
            if set(event_types) & set(branch_types):
                result = when(col("event_type").isin(*branch_types), column).otherwise(
                    result
                )
        return lit(None).cast("string") if result is None else result

    return {
        "user_id": select_by_type(
            {
                (event_type,): as_id(get_payload_field(ACTOR_FIELDS[event_type]))
                for event_type in event_types
            }
        ),
        "event_time": select_by_type(
            {
                (MESSAGE,): parse_message_time(
                    get_payload_field("datetime"), get_payload_field("message_ts")
                ),
                (REACTION, SUBSCRIPTION): parse_activity_time(
                    get_payload_field("datetime")
                ),
            }
        ),
        "lat": col("lat").cast("double"),
        "lon": col("lon").cast("double"),
        "message_id": select_by_type(
            {(MESSAGE,): as_id(get_payload_field("message_id"))}
        ),
        "message_to": select_by_type(
            {(MESSAGE,): as_id(get_payload_field("message_to"))}
        ),
        "message_text": select_by_type({(MESSAGE,): get_payload_field("message")}),
        "channel_id": select_by_type(
            {(SUBSCRIPTION,): as_id(get_payload_field("subscription_channel"))}
        ),
    }


def typed_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Flatten events of the given types (all three by default), with common ``user_id`` and ``event_time`` columns.

    Duplicates and rows with a null user or timestamp are kept.
    """
    event_types = event_types or EVENT_TYPES
    typed_columns = [
        column.alias(name) for name, column in build_typed_columns(event_types).items()
    ]
    load_date = ["load_date"] if "load_date" in events.columns else []
    return filter_events_by_type(events, *event_types).select(
        "event_type", *typed_columns, *load_date
    )


def get_valid_user_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the flattened events that have both a user ID and a parseable timestamp."""
    return typed_events(events, *event_types).filter(
        "user_id IS NOT NULL AND event_time IS NOT NULL"
    )


def count_by_type() -> list[Column]:
    """Return aggregate expressions that count ``messages``, ``reactions`` and ``subscriptions``."""
    return [
        count_if(col("event_type") == event_type).alias(name)
        for name, event_type in TYPE_COUNTERS.items()
    ]
