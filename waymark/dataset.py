"""Access to a directory of input tables in the layout that the named queries expect."""

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from waymark.marts.enrichment import enrich_messages
from waymark.marts.friends import contact_pairs, memberships
from waymark.marts.users import get_latest_positions
from waymark.marts.zones import daily_activity
from waymark.sources import schemas
from waymark.sources.cities import build_city_dimension, read_city_text
from waymark.sources.events import read_events
from waymark.sources.scratch import new_scratch_path, stage
from waymark.sources.snapshots import read_snapshot

EVENTS = "geo_events"
NEW_EVENTS = "geo_events_new"
CITIES = "cities"
TIMEZONES = "city_timezones"

# Fixed timestamps keep the named queries reproducible: the end of the event log, the following nightly run,
# and the run after the next incremental batch. The underlying jobs take these timestamps as arguments.
CUTOFF_TIME = datetime(2025, 1, 6, tzinfo=UTC)
RUN_TIME = datetime(2025, 1, 6, 3, tzinfo=UTC)
NEXT_RUN_TIME = datetime(2025, 2, 3, 3, tzinfo=UTC)
# Users count as dormant after six months of inactivity.
INACTIVITY_CUTOFF = datetime(2024, 7, 6, tzinfo=UTC)


class Dataset:
    """The input tables at ``<folder>/<name>.parquet`` and the derived DataFrames that most queries use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def events(self) -> DataFrame:
        return read_events(self.spark, self.path(EVENTS), schemas.DATED_EVENTS)

    @cached_property
    def new_events(self) -> DataFrame:
        """The next incremental batch of events."""
        return read_events(self.spark, self.path(NEW_EVENTS), schemas.DATED_EVENTS)

    @cached_property
    def app_events(self) -> DataFrame:
        """Events from accounts that use the network through third-party apps."""
        return read_events(self.spark, self.path("app_events"), schemas.DATED_EVENTS)

    @cached_property
    def both_logs(self) -> DataFrame:
        return self.events.unionByName(self.app_events, allowMissingColumns=True)

    @cached_property
    def reviews(self) -> DataFrame:
        """Moderator reviews for a subset of accounts."""
        return read_snapshot(self.spark, self.path("account_reviews"), schemas.REVIEWS)

    @cached_property
    def raw_cities(self) -> DataFrame:
        return read_snapshot(self.spark, self.path(CITIES), schemas.RAW_PLACES)

    @cached_property
    def raw_localities(self) -> DataFrame:
        return read_snapshot(self.spark, self.path("localities"), schemas.RAW_PLACES)

    @cached_property
    def timezones(self) -> DataFrame:
        return read_snapshot(self.spark, self.path(TIMEZONES), schemas.TIMEZONES)

    @cached_property
    def cities(self) -> DataFrame:
        return build_city_dimension(self.raw_cities, self.timezones)

    @cached_property
    def revised_cities(self) -> DataFrame:
        """The next version of the city list. It arrives as numbered lines, which are written as text and parsed."""
        lines = read_snapshot(self.spark, self.path("city_file"), schemas.TEXT_LINES)
        text_path = new_scratch_path(self.spark, "city-file")
        lines.orderBy("line_no").select("line").write.text(text_path)
        return build_city_dimension(
            read_city_text(self.spark, text_path), self.timezones
        )

    @cached_property
    def messages(self) -> DataFrame:
        """The enriched messages without their text, which no analysis reads."""
        return enrich_messages(self.events, self.cities, with_text=False)

    @cached_property
    def stored_messages(self) -> DataFrame:
        """Materialized ``messages``, for queries that read them several times."""
        return stage(self.messages)

    @cached_property
    def new_messages(self) -> DataFrame:
        """Messages from the next incremental batch, enriched independently of earlier events."""
        return enrich_messages(self.new_events, self.cities, with_text=False)

    @cached_property
    def daily_activity(self) -> DataFrame:
        return daily_activity(self.messages, self.events)

    @cached_property
    def positions(self) -> DataFrame:
        return get_latest_positions(self.messages)

    @cached_property
    def stored_positions(self) -> DataFrame:
        """Materialized ``positions``, for queries that read them several times."""
        return stage(self.positions)

    @cached_property
    def memberships(self) -> DataFrame:
        return memberships(self.events)

    @cached_property
    def contacts(self) -> DataFrame:
        return contact_pairs(self.events)
