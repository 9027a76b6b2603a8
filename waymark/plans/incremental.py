"""The four data products as live tables, updated incrementally per batch instead of recomputed from the full log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import ArrayType

from waymark.functions.clock import month_start
from waymark.functions.columns import ordered_pair
from waymark.marts import enrichment, friends, users, zones
from waymark.marts.friends import PAIR_KEYS
from waymark.operators.proximity import (
    distance_join,
    with_grid_cell,
    explode_to_neighbouring_cells,
    with_cartesian_coordinates,
    max_chord_km,
)
from waymark.operators.ranking import top_per_key
from waymark.operators.sieve import sieve
from waymark.operators.skew import salted_join
from waymark.plans.live import LiveTable
from waymark.session import is_broadcastable, run_concurrently
from waymark.sources import files, schemas
from waymark.sources.changelog import (
    ADDED,
    RETRACTED,
    compute_signed_diff,
    prefilter_by_batch_keys,
    on_days_of,
    on_keys_of,
    with_sign,
)
from waymark.sources.events import MESSAGE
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


class EnrichedMessages(LiveTable):
    """Incremental enriched messages. Duplicate IDs are resolved by version precedence, not by arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cities: DataFrame,
        with_text: bool = True,
    ):
        super().__init__(spark, folder)
        self.cities, self.needs_text = cities, with_text
        fields = [
            field
            for field in schemas.ENRICHED
            if with_text or field.name != "message_text"
        ]
        self.table = self._stored(
            "enriched_messages",
            build_schema(*fields, distance_km=DOUBLE),
            ["message_id"],
        )

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        """Upsert a batch by message ID, geocoding only the incoming rows."""

        def merge(stored: DataFrame) -> DataFrame:
            geocoded = enrichment.geocode_messages(
                enrichment.filter_located_messages(events), self.cities
            )
            incoming = enrichment.deduplicate_messages(geocoded.select(*stored.columns))
            if not self.table.versions():
                return with_sign(incoming, ADDED)
            incoming = stage(incoming, self.spark)
            existing = prefilter_by_batch_keys(
                on_keys_of(stored, incoming, "message_id"), incoming, ["message_id"]
            )
            if is_broadcastable(incoming):
                return self._contest(existing, incoming)
            # Nearly all IDs in a large batch are new, so split those rows off to avoid another shuffle.
            existing, key = stage(existing), col("message_id").alias("key")
            candidates, inserts = (
                df.drop("key")
                for df in sieve(incoming.select("*", key), existing.select(key))
            )
            return self._contest(existing, candidates).unionByName(
                with_sign(inserts, ADDED)
            )

        self.table.commit(batch_id, merge)

    @staticmethod
    def _contest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Add new or higher-ranked incoming rows and retract the rows they replace. Ties keep the stored row."""
        combined = with_sign(stored, RETRACTED).unionByName(with_sign(incoming, ADDED))
        ranked = top_per_key(
            combined, ["message_id"], [*enrichment.version_order(combined), "sign"], 2
        )
        return ranked.filter((col("rank") == 1) == (col("sign") == ADDED)).drop("rank")

    def read(self) -> DataFrame:
        return self.table.read().drop("distance_km")

    def sent_by(self, senders: DataFrame, batch_id: int) -> DataFrame:
        """Return the messages sent by ``senders`` as of the given batch, inclusive."""
        return salted_join(
            self.table.read(before=batch_id + 1),
            senders.select("user_id"),
            ["user_id"],
            "left_semi",
        )


class UserMart(LiveTable):
    """Incremental user mart, derived from each user's monthly segments (``legs``).

    Only the months in which a user had a message added or retracted are reprocessed.
    """

    MESSAGE = build_schema(
        event_time=TIMESTAMP,
        message_id=STRING,
        city_id=INT,
        city_name=STRING,
        timezone=STRING,
    )
    MONTH = build_schema(user_id=STRING, month=DATE)

    def __init__(self, spark: SparkSession, folder: str, cities: DataFrame):
        super().__init__(spark, folder)
        self.messages = EnrichedMessages(spark, folder, cities, with_text=False)
        self.trail = self._stored(
            "trail",
            build_schema(*self.MESSAGE, *self.MONTH),
            ["message_id"],
            "month",
            ["user_id"],
        )
        days_type = ArrayType(
            build_schema(event_time=TIMESTAMP, city_id=INT, city_name=STRING)
        )
        schema = build_schema(
            *self.MONTH,
            leg=LONG,
            last=self.MESSAGE,
            names=ArrayType(STRING),
            days=days_type,
        )
        self.legs = self._stored("user_legs", schema, [*self.MONTH.names, "leg"])
        self.table = self._stored("user_mart", schemas.USER_MART, ["user_id"])

    def apply(self, events: DataFrame, batch_id: int) -> None:
        if files.exists(self.spark, f"{self.folder}/user_days"):
            raise ValueError(
                f"{self.folder} keeps its state by day; replay the log into a new folder"
            )
        super().apply(events, batch_id)

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        self.messages.apply(events, batch_id)
        month_keys = self.MONTH.names
        message_changes = self.messages.table.changes(batch_id).withColumn(
            "month", month_start("event_time")
        )
        trail_changes = self.trail.commit(
            batch_id, lambda _: message_changes.hint("rebalance", "month")
        )
        affected = stage(trail_changes.select(*month_keys).distinct())

        def filter_affected_users(stored: DataFrame) -> DataFrame:
            return on_keys_of(stored, affected, "user_id").join(
                affected, "user_id", "left_semi"
            )

        old_segments = filter_affected_users(self.legs.read(before=batch_id))
        old_segments = stage(
            old_segments.join(
                affected.withColumn("is_stale", lit(True)), month_keys, "left"
            )
        )

        def rebuild_segments(_: DataFrame) -> DataFrame:
            messages = on_keys_of(
                on_days_of(self.trail.read(before=batch_id + 1), affected, "month"),
                affected,
                "user_id",
            )
            segments = users.build_monthly_segments(
                prefilter_by_batch_keys(messages, affected, month_keys)
            ).join(affected, month_keys, "left_semi")
            return with_sign(
                old_segments.filter("is_stale").drop("is_stale"), RETRACTED
            ).unionByName(with_sign(segments, ADDED))

        new_segments = (
            self.legs.commit(batch_id, rebuild_segments)
            .filter(col("sign") == ADDED)
            .drop("sign")
        )
        history = (
            old_segments.filter("is_stale IS NULL")
            .drop("is_stale")
            .unionByName(new_segments)
        )
        profiles = users.build_user_mart_from_segments(history)
        self.table.commit(
            batch_id,
            lambda stored: compute_signed_diff(filter_affected_users(stored), profiles),
        )


class UserEndpoints(LiveTable):
    """Each user's ``first`` and ``last`` enriched message, which give their registration and latest position."""

    MESSAGE = build_schema(
        event_time=TIMESTAMP,
        message_id=STRING,
        city_id=INT,
        lat_msg=DOUBLE,
        lon_msg=DOUBLE,
    )
    POSITION = (
        "user_id",
        "last.city_id AS zone_id",
        "last.lat_msg AS lat",
        "last.lon_msg AS lon",
    )

    def __init__(self, spark: SparkSession, folder: str, cities: DataFrame):
        super().__init__(spark, folder)
        self.messages = EnrichedMessages(spark, folder, cities, with_text=False)
        schema = build_schema(user_id=STRING, first=self.MESSAGE, last=self.MESSAGE)
        self.table = self._stored("user_endpoints", schema, ["user_id"])

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        """Merge new messages into the endpoints, rereading history only for users with a retracted endpoint."""
        self.messages.apply(events, batch_id)
        changes = self.messages.table.changes(batch_id)

        def update(stored: DataFrame) -> DataFrame:
            added = self._of_messages(changes.filter(col("sign") == ADDED))
            if not self.table.versions():
                return with_sign(self._outermost(added), ADDED)
            stored = on_keys_of(stored, changes, "user_id")
            old_endpoints = stored.join(
                changes.select("user_id").distinct(), "user_id", "left_semi"
            )
            retracted = self._outermost(
                self._of_messages(changes.filter(col("sign") == RETRACTED))
            )
            is_endpoint = (stored["first"] == retracted["first"]) | (
                stored["last"] == retracted["last"]
            )
            users_to_recompute = stage(
                stored.join(retracted, "user_id").filter(is_endpoint).select("user_id")
            )
            candidates = old_endpoints
            if not users_to_recompute.isEmpty():
                history = self._of_messages(
                    self.messages.sent_by(users_to_recompute, batch_id)
                )
                candidates = old_endpoints.join(
                    users_to_recompute, "user_id", "left_anti"
                ).unionByName(history)
            return compute_signed_diff(
                old_endpoints, self._outermost(candidates.unionByName(added))
            )

        self.table.commit(batch_id, update)

    def positions(self, batch_id: int) -> DataFrame:
        """Return each user's latest position as of the given batch, inclusive."""
        return self.table.read(before=batch_id + 1).selectExpr(*self.POSITION)

    def _of_messages(self, messages: DataFrame) -> DataFrame:
        message = struct(*self.MESSAGE.names)
        return messages.select("user_id", message.alias("first"), message.alias("last"))

    @staticmethod
    def _outermost(endpoints: DataFrame) -> DataFrame:
        return endpoints.groupBy("user_id").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )


class ZoneMart(LiveTable):
    """Zone mart updated with signed deltas. Past reactions and subscriptions are reassigned to a user's new zone."""

    WEEK = ["month", "week", "zone_id"]

    def __init__(self, spark: SparkSession, folder: str, cities: DataFrame):
        super().__init__(spark, folder)
        self.endpoints = UserEndpoints(spark, folder, cities)
        counts_schema = build_schema(
            user_id=STRING, day=DATE, event_type=STRING, events=LONG, delivery=LONG
        )
        self.responses = self._stored("daily_responses", counts_schema)
        self.table = self._stored("zone_mart", schemas.ZONE_MART, self.WEEK)

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        daily_counts = zones.daily_responses(zones.responses(events)).withColumn(
            "delivery", lit(batch_id)
        )
        run_concurrently(
            self.spark,
            lambda: self.endpoints.apply(events, batch_id),
            lambda: self.responses.commit(
                batch_id, lambda _: with_sign(daily_counts, ADDED)
            ),
        )

        def apply_deltas(stored: DataFrame) -> DataFrame:
            deltas = zones.aggregate_weekly_activity(self._signed_activity(batch_id))
            weekly = self._net_counts(
                stored.select(*deltas.columns).unionByName(deltas)
            )
            return compute_signed_diff(stored, zones.with_month_totals(weekly))

        self.table.commit(batch_id, apply_deltas)

    def restatement(self, batch_id: int) -> DataFrame:
        """Return the net change a batch made to the counters of each week and zone."""
        changes = self.table.changes(batch_id)
        net = self._net_counts(
            changes.withColumns(
                {name: col(name) * col("sign") for name in zones.WEEK_COUNTERS}
            )
        )
        return net.withColumnsRenamed(
            {f"week_{name}": f"{name}_change" for name in zones.COUNTERS}
        )

    def _net_counts(self, df: DataFrame) -> DataFrame:
        totals = df.groupBy(*self.WEEK).agg(
            *(F.sum(name).alias(name) for name in zones.WEEK_COUNTERS)
        )
        return totals.filter(
            " OR ".join(f"{name} != 0" for name in zones.WEEK_COUNTERS)
        )

    def _signed_activity(self, batch_id: int) -> DataFrame:
        """Return a batch's changes to daily activity per zone, with the signed delta in ``events``."""

        def to_activity(event_type: str, messages: DataFrame) -> DataFrame:
            return messages.selectExpr(
                "to_date(event_time) AS day",
                f"'{event_type}' AS event_type",
                "city_id AS zone_id",
                "sign AS events",
            )

        endpoint_changes = self.endpoints.table.changes(batch_id)
        message_deltas = to_activity(
            MESSAGE, self.endpoints.messages.table.changes(batch_id)
        )
        registration_deltas = to_activity(
            zones.REGISTRATION, endpoint_changes.select("first.*", "sign")
        )
        moves = (
            endpoint_changes.groupBy("user_id", col("last.city_id").alias("zone_id"))
            .agg(F.sum("sign").alias("direction"))
            .filter("direction != 0")
        )
        reassigned = on_keys_of(
            self.responses.read(before=batch_id), moves, "user_id"
        ).join(moves, "user_id")
        counts = self.responses.changes(batch_id)
        new_responses = counts.join(
            on_keys_of(self.endpoints.positions(batch_id), counts, "user_id"), "user_id"
        )
        response_deltas = (
            reassigned.withColumn("events", col("events") * col("direction"))
            .select(*message_deltas.columns)
            .unionByName(new_responses.select(*message_deltas.columns))
        )
        return message_deltas.unionByName(registration_deltas).unionByName(
            response_deltas.filter("zone_id IS NOT NULL")
        )


class FriendRecommendations(LiveTable):
    """Incremental friend recommendations. Candidates are recomputed only for users with a new position or channel."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cities: DataFrame,
        radius_km: float = friends.RADIUS_KM,
    ):
        super().__init__(spark, folder)
        self.radius_km = radius_km
        self.endpoints = UserEndpoints(spark, folder, cities)
        self.memberships = self._stored(
            "memberships", build_schema(user_id=STRING, channel_id=STRING)
        )
        self.contacts = self._stored(
            "contacts", build_schema(user_left=STRING, user_right=STRING)
        )
        places_schema = build_schema(
            user_id=STRING, zone_id=INT, lat=DOUBLE, lon=DOUBLE, cell=LONG
        )
        self.places = self._stored("user_places", places_schema, ["user_id"], "cell")
        self.table = self._stored(
            "recommendations",
            build_schema(*self.contacts.schema, zone_id=INT),
            PAIR_KEYS,
        )

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        _, new_members, new_contacts = run_concurrently(
            self.spark,
            lambda: self.endpoints.apply(events, batch_id),
            lambda: self.memberships.insert_new(batch_id, friends.memberships(events)),
            lambda: self.contacts.insert_new(
                batch_id, friends.contact_pairs(events).select(*PAIR_KEYS)
            ),
        )
        chord_km = max_chord_km(self.radius_km)
        positions = self.endpoints.table.changes(batch_id).selectExpr(
            *self.endpoints.POSITION, "sign"
        )
        moves = self.places.commit(
            batch_id,
            lambda _: with_grid_cell(
                with_cartesian_coordinates(positions), 2 * chord_km
            ),
        )

        def update(stored: DataFrame) -> DataFrame:
            changed_users = (
                moves.select("user_id").union(new_members.select("user_id")).distinct()
            )
            affected = stage(changed_users.selectExpr("user_id", "true AS is_affected"))
            # Only pairs near an affected user's current or previous position need to be recomputed.
            member_positions = on_keys_of(
                self.endpoints.positions(batch_id), new_members, "user_id"
            ).join(new_members, "user_id", "semi")
            centres = with_cartesian_coordinates(
                moves.select("lat", "lon").union(member_positions.select("lat", "lon"))
            )
            cells = stage(
                explode_to_neighbouring_cells(centres, 2 * chord_km, chord_km)
                .select("cell")
                .distinct()
            )
            nearby = on_keys_of(
                self.places.read(before=batch_id + 1), cells, "cell"
            ).join(cells, "cell", "left_semi")
            nearby = stage(nearby.drop("cell").join(affected, "user_id", "left"))

            candidates = stage(self._sharing_pairs(nearby, batch_id))
            contacts = on_keys_of(
                self.contacts.read(before=batch_id + 1), candidates, "user_left"
            )
            lookup_keys = (
                new_contacts.select("user_left")
                .union(nearby.select("user_id"))
                .union(affected.select("user_id"))
            )
            flagged = on_keys_of(stored, lookup_keys, "user_left")
            flagged = flagged.join(
                new_contacts.withColumn("has_met", lit(True)), PAIR_KEYS, "left"
            )
            for side in PAIR_KEYS:
                flagged = flagged.join(
                    affected.toDF(side, f"affects_{side}"), side, "left"
                )
            stale_pairs = flagged.filter(
                "has_met OR affects_user_left OR affects_user_right"
            ).select(*stored.columns)
            return compute_signed_diff(
                stale_pairs, friends.exclude_contacts(candidates, contacts)
            )

        self.table.commit(batch_id, update)

    def _sharing_pairs(self, positions: DataFrame, batch_id: int) -> DataFrame:
        """Return user pairs within the radius that share a channel and include at least one ``is_affected`` user."""
        memberships = on_keys_of(
            self.memberships.read(before=batch_id + 1), positions, "user_id"
        )
        members = salted_join(memberships, positions, ["user_id"])
        members = stage(
            members.withColumnsRenamed({"user_id": "user", "zone_id": "zone"})
        )
        return (
            distance_join(
                members.filter("is_affected"),
                members,
                self.radius_km,
                on=["channel_id"],
            )
            .filter("user_left < user_right OR is_affected_right IS NULL")
            .select(
                *ordered_pair("user_left", "user_right"),
                expr("IF(user_left < user_right, zone_left, zone_right)").alias(
                    "zone_id"
                ),
            )
            .distinct()
        )
