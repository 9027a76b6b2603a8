"""Streaming per-user tables: positions, city changes and sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lag,
    lit,
    make_dt_interval,
    struct,
    to_date,
)

from waymark.functions.clock import local_time, time_bucket
from waymark.functions.geo import is_finite
from waymark.marts.enrichment import geocode_events
from waymark.operators.geocoding import with_nearest_city
from waymark.operators.skew import allow_skew_split
from waymark.operators.timeline import with_previous
from waymark.plans.live import LiveTable
from waymark.sources.changelog import compute_signed_diff, on_days_of, on_keys_of
from waymark.sources.events import (
    MESSAGE,
    TYPE_COUNTERS,
    count_by_type,
    get_valid_user_events,
)
from waymark.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from waymark.sources.scratch import stage
from waymark.streaming.runner import StatefulTable

SESSION_GAP_SECONDS = 30 * 60


class UserPositions(StatefulTable):
    """Each user's first and latest position, from events of any type that have coordinates.

    Spark's state store holds two observations per user. Only those of a batch's users are geocoded, not every event.
    """

    def __init__(self, spark: SparkSession, folder: str, cities: DataFrame):
        super().__init__(spark, folder)
        self.cities = cities
        schema = build_schema(
            user_id=STRING,
            first_time=TIMESTAMP,
            first_zone_id=INT,
            last_time=TIMESTAMP,
            zone_id=INT,
            lat=DOUBLE,
            lon=DOUBLE,
            local_time=TIMESTAMP,
        )
        self.table = self._stored("user_positions", schema, ["user_id"])

    def track(self, events: DataFrame) -> DataFrame:
        observation = struct("event_time", "lat", "lon")
        located_events = get_valid_user_events(events).filter(is_finite("lat", "lon"))
        return located_events.groupBy("user_id").agg(
            F.min(observation).alias("first"), F.max(observation).alias("last")
        )

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        def compute_changes(stored: DataFrame) -> DataFrame:
            user_states = stage(events, self.spark)
            geocoded = with_nearest_city(
                user_states.select("user_id", inline(array("first", "last"))),
                self.cities,
            )
            position = struct("event_time", "lat", "lon", "city_id", "timezone")
            updated = (
                geocoded.groupBy("user_id")
                .agg(F.min(position).alias("first"), F.max(position).alias("last"))
                .select(
                    "user_id",
                    col("first.event_time").alias("first_time"),
                    col("first.city_id").alias("first_zone_id"),
                    col("last.event_time").alias("last_time"),
                    col("last.city_id").alias("zone_id"),
                    "last.lat",
                    "last.lon",
                    local_time("last.event_time", "last.timezone").alias("local_time"),
                )
            )
            return compute_signed_diff(
                on_keys_of(stored, user_states, "user_id").join(
                    user_states, "user_id", "left_semi"
                ),
                updated,
            )

        self.table.commit(batch_id, compute_changes)


class CityChanges(LiveTable):
    """One row per change of city between a user's consecutive messages.

    Messages are ordered by event time, so a late message causes its day to be recomputed. The user's other days
    contribute only their first and last observations.
    """

    SIGHTING = build_schema(event_time=TIMESTAMP, city_id=INT)

    def __init__(self, spark: SparkSession, folder: str, cities: DataFrame):
        super().__init__(spark, folder)
        self.cities = cities
        self.sightings = self._stored(
            "sightings", build_schema(*self.SIGHTING, user_id=STRING, day=DATE)
        )
        days_schema = build_schema(
            user_id=STRING, day=DATE, first=self.SIGHTING, last=self.SIGHTING
        )
        self.days = self._stored("user_days", days_schema, ["user_id", "day"])
        schema = build_schema(
            user_id=STRING,
            arrived_at=TIMESTAMP,
            to_city_id=INT,
            from_city_id=INT,
            last_seen_at=TIMESTAMP,
        )
        self.table = self._stored(
            "city_changes",
            schema,
            ["user_id", "arrived_at", "to_city_id"],
            "arrived_at",
        )

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        order_cols = self.SIGHTING.names
        user_day_keys = self.days.keys
        geocoded = geocode_events(
            get_valid_user_events(events, MESSAGE), self.cities
        ).filter("city_id IS NOT NULL")
        batch_observations = geocoded.select(
            *order_cols, "user_id", to_date("event_time").alias("day")
        ).distinct()
        new_observations = self.sightings.insert_new(batch_id, batch_observations)
        affected_days = new_observations.select(
            *user_day_keys, lit(True).alias("is_touched")
        ).distinct()
        observations = on_days_of(
            self.sightings.read(before=batch_id + 1), new_observations, "event_time"
        )
        affected_observations = stage(
            observations.join(
                allow_skew_split(affected_days), user_day_keys, "left_semi"
            )
        )

        def compute_daily_summary_changes(stored: DataFrame) -> DataFrame:
            first_last_exprs = F.min(struct(*order_cols)).alias("first"), F.max(
                struct(*order_cols)
            ).alias("last")
            existing = on_keys_of(stored, new_observations, "user_id").join(
                affected_days, user_day_keys, "left_semi"
            )
            return compute_signed_diff(
                existing,
                affected_observations.groupBy(*user_day_keys).agg(*first_last_exprs),
            )

        def compute_changes(stored: DataFrame) -> DataFrame:
            user_window = Window.partitionBy("user_id").orderBy("day")
            first_per_day = stage(
                on_keys_of(
                    self.days.read(before=batch_id + 1), new_observations, "user_id"
                )
                .join(affected_days.select("user_id"), "user_id", "left_semi")
                .join(affected_days, user_day_keys, "left")
                .withColumns(
                    {
                        "previous": lag("last").over(user_window),
                        "follows": lag("is_touched").over(user_window),
                    }
                )
                .filter("is_touched OR follows")
                .select(*user_day_keys, "first.*", "previous", "is_touched")
            )
            intraday_pairs = with_previous(
                affected_observations, "user_id", order_cols, order_cols
            ).filter("to_date(previous.event_time) = day")
            updated = (
                intraday_pairs.unionByName(first_per_day.drop("is_touched"))
                .filter("city_id != previous.city_id")
                .select(
                    "user_id", *order_cols, "previous.city_id", "previous.event_time"
                )
                .toDF(*stored.columns)
            )
            existing = (
                on_days_of(
                    stored, first_per_day.selectExpr("day AS arrived_at"), "arrived_at"
                )
                .withColumn("day", to_date("arrived_at"))
                .join(first_per_day, user_day_keys)
                .filter(
                    "is_touched OR arrived_at = event_time AND to_city_id = city_id"
                )
            )
            return compute_signed_diff(existing.select(*stored.columns), updated)

        self.days.commit(batch_id, compute_daily_summary_changes)
        self.table.commit(batch_id, compute_changes)


class UserSessions(LiveTable):
    """User activity sessions: inactivity longer than ``gap_seconds`` starts a new session.

    Spark's session windows need a watermark, which would drop late events. Instead, each batch is aggregated into
    partial sessions, one per user and gap-sized time bucket, which are merged with the stored sessions they could
    extend or bridge. Both row counts are bounded by the time span, regardless of a user's event volume.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        counters = dict.fromkeys(TYPE_COUNTERS, LONG)
        schema = build_schema(
            user_id=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP, **counters
        )
        self.table = self._stored(
            "user_sessions", schema, ["user_id", "started_at"], "started_at"
        )

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        gap = make_dt_interval(secs=lit(self.gap_seconds))

        def compute_changes(stored: DataFrame) -> DataFrame:
            partial_sessions = stage(
                get_valid_user_events(events)
                .groupBy("user_id", time_bucket("event_time", self.gap_seconds))
                .agg(
                    F.min("event_time").alias("started_at"),
                    F.max("event_time").alias("ended_at"),
                    *count_by_type(),
                )
                .select(*stored.columns),
                self.spark,
            )
            user_cutoffs = partial_sessions.groupBy("user_id").agg(
                (F.min("started_at") - gap).alias("since")
            )
            # Use a two-gap margin: a partial session spans less than one gap and can merge across one more.
            candidates = on_days_of(
                stored,
                partial_sessions,
                "started_at",
                2 * self.gap_seconds,
                until="ended_at",
            )
            existing = (
                candidates.join(user_cutoffs, "user_id")
                .filter("ended_at >= since")
                .drop("since")
            )
            user_window = Window.partitionBy("user_id").orderBy(
                "started_at", "ended_at"
            )
            max_previous_end = F.max("ended_at").over(
                user_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            merged = (
                existing.unionByName(partial_sessions)
                .withColumn("after_pause", col("started_at") > max_previous_end + gap)
                .withColumn("session_no", count_if("after_pause").over(user_window))
                .groupBy("user_id", "session_no")
                .agg(
                    F.min("started_at").alias("started_at"),
                    F.max("ended_at").alias("ended_at"),
                    *(F.sum(name).alias(name) for name in TYPE_COUNTERS),
                )
            )
            return compute_signed_diff(existing, merged)

        self.table.commit(batch_id, compute_changes)
