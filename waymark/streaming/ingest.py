"""Ingest the event stream into a flat, typed table."""

from pyspark.sql import DataFrame, SparkSession

from waymark.plans.live import LiveTable
from waymark.sources.changelog import ADDED, with_sign
from waymark.sources.events import build_typed_columns, get_valid_user_events
from waymark.sources.schemas import (
    DATED_EVENTS,
    DOUBLE,
    STRING,
    TIMESTAMP,
    build_schema,
)

FLAT_EVENTS = build_schema(
    event_type=STRING,
    user_id=STRING,
    event_time=TIMESTAMP,
    lat=DOUBLE,
    lon=DOUBLE,
    message_id=STRING,
    message_to=STRING,
    message_text=STRING,
    channel_id=STRING,
)


class AcceptedEvents(LiveTable):
    """Events with a known type, a user and a timestamp, deduplicated no matter how late a duplicate arrives.

    Duplicates share the same event time, so each batch is compared only with stored events from the same dates.
    """

    needs_text = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._stored("events", FLAT_EVENTS, order="event_time")

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        self.table.insert_new(
            batch_id,
            get_valid_user_events(events).select(*FLAT_EVENTS.names).distinct(),
        )


class QuarantinedEvents(LiveTable):
    """The raw rows that ``AcceptedEvents`` rejects, stored without deduplication."""

    needs_text = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._stored("events", DATED_EVENTS)

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        typed_columns = build_typed_columns()
        invalid_df = events.filter(
            typed_columns["user_id"].isNull() | typed_columns["event_time"].isNull()
        )
        self.table.commit(
            batch_id, lambda _: with_sign(invalid_df.to(DATED_EVENTS), ADDED)
        )
