"""Streaming traffic tables: hourly activity per zone, trending channels and message replies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    desc,
    explode,
    least,
    lit,
    unix_seconds,
    when,
)

from waymark.functions.clock import seconds_between, time_bucket
from waymark.functions.columns import ordered_pair
from waymark.marts.enrichment import geocode_events
from waymark.marts.friends import PAIR_KEYS, message_edges
from waymark.operators.ranking import top_per_key
from waymark.plans.live import LiveTable
from waymark.sources.changelog import (
    ADDED,
    ChangeLog,
    compute_signed_diff,
    on_days_of,
    with_sign,
)
from waymark.sources.events import (
    SUBSCRIPTION,
    TYPE_COUNTERS,
    count_by_type,
    get_valid_user_events,
)
from waymark.sources.schemas import DATE, INT, LONG, STRING, TIMESTAMP, build_schema
from waymark.sources.scratch import stage


def _add_counts(
    table: ChangeLog, batch_id: int, increments: DataFrame, time_col: str
) -> DataFrame:
    """Add ``increments`` to the counters stored under the same keys, one of which is ``time_col``."""

    def compute_changes(stored: DataFrame) -> DataFrame:
        existing = on_days_of(stored, increments, time_col).join(
            increments, table.keys, "left_semi"
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in stored.columns if name not in table.keys
        ]
        return compute_signed_diff(
            existing,
            existing.unionByName(increments, allowMissingColumns=True)
            .groupBy(*table.keys)
            .agg(*sum_exprs),
        )

    return table.commit(batch_id, compute_changes)


class ZoneHours(LiveTable):
    """Event counts and exact distinct users per zone and UTC hour, geocoding each event by its own coordinates."""

    def __init__(self, spark: SparkSession, folder: str, cities: DataFrame):
        super().__init__(spark, folder)
        self.cities = cities
        key_schema = build_schema(zone_id=INT, hour_start=TIMESTAMP)
        self.present = self._stored(
            "zone_hour_users",
            build_schema(*key_schema, user_id=STRING),
            order="hour_start",
        )
        counters = dict.fromkeys([*TYPE_COUNTERS, "users"], LONG)
        self.table = self._stored(
            "zone_hours",
            build_schema(*key_schema, **counters),
            key_schema.names,
            "hour_start",
        )

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        user_counts = stage(
            geocode_events(get_valid_user_events(events), self.cities)
            .selectExpr(
                "city_id AS zone_id",
                "date_trunc('hour', event_time) AS hour_start",
                "user_id",
                "event_type",
            )
            .filter("zone_id IS NOT NULL")
            .groupBy(*self.present.keys)
            .agg(*count_by_type()),
            self.spark,
        )

        def find_new_users(stored: DataFrame) -> DataFrame:
            return with_sign(
                user_counts.join(
                    on_days_of(stored, user_counts, "hour_start"),
                    stored.columns,
                    "left_anti",
                ),
                ADDED,
            )

        new_users = self.present.commit(batch_id, find_new_users).withColumnRenamed(
            "sign", "users"
        )
        increments = user_counts.unionByName(new_users, allowMissingColumns=True).drop(
            "user_id"
        )
        _add_counts(self.table, batch_id, increments, "hour_start")


class ChannelTrends(LiveTable):
    """Top channels by distinct subscribers in each sliding window of whole UTC days.

    Counts never decrease, so only a window's previous top N and the channels whose counts increased need reranking.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window_days: int = 7, top: int = 10
    ):
        super().__init__(spark, folder)
        self.window_days, self.top = window_days, top
        self.subscriptions = self._stored(
            "subscriptions", build_schema(day=DATE, channel_id=STRING, user_id=STRING)
        )
        counts_schema = build_schema(
            window_start=DATE, channel_id=STRING, subscribers=LONG
        )
        self.counts = self._stored(
            "channel_windows", counts_schema, ["window_start", "channel_id"]
        )
        schema = build_schema(
            window_start=DATE, rank=INT, channel_id=STRING, subscribers=LONG
        )
        self.table = self._stored("channel_trends", schema, ["window_start", "rank"])

    def _windows(self, subscriptions: DataFrame) -> DataFrame:
        window_starts = explode(
            array(*(date_sub("day", offset) for offset in range(self.window_days)))
        )
        return subscriptions.select(
            window_starts.alias("window_start"), "channel_id", "user_id"
        )

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        batch_subs = get_valid_user_events(events, SUBSCRIPTION).selectExpr(
            "to_date(event_time) AS day", "channel_id", "user_id"
        )
        new_subs = self.subscriptions.insert_new(
            batch_id, batch_subs.filter("channel_id IS NOT NULL").distinct()
        )
        prior_subs = on_days_of(
            self.subscriptions.read(before=batch_id),
            new_subs,
            "day",
            (self.window_days - 1) * 86_400,
        )
        new_window_users = self._windows(new_subs).subtract(
            self._windows(prior_subs.join(new_subs, ["channel_id", "user_id"], "semi"))
        )
        increments = stage(
            new_window_users.groupBy(*self.counts.keys).agg(
                count("*").alias("subscribers")
            )
        )
        updated_counts = (
            _add_counts(self.counts, batch_id, increments, "window_start")
            .filter(col("sign") == ADDED)
            .drop("sign")
        )

        def compute_changes(stored: DataFrame) -> DataFrame:
            existing = stored.join(
                updated_counts.select("window_start").distinct(),
                "window_start",
                "left_semi",
            )
            candidates = (
                existing.drop("rank")
                .unionByName(updated_counts)
                .groupBy(*self.counts.keys)
            )
            latest_counts = candidates.agg(F.max("subscribers").alias("subscribers"))
            top_channels = top_per_key(
                latest_counts,
                ["window_start"],
                [desc("subscribers"), "channel_id"],
                self.top,
            )
            return compute_signed_diff(existing, top_channels)

        self.table.commit(batch_id, compute_changes)


class MessageReplies(LiveTable):
    """Every direct message with its first reply by event time, regardless of arrival order.

    Conversations are split into time buckets of ``wait_seconds``. A batch recomputes only the buckets containing or
    adjacent to its messages. Replies are found by sorting, which avoids a quadratic self-join on busy conversations.
    """

    KEY = ["sender", "recipient", "sent_at"]

    def __init__(self, spark: SparkSession, folder: str, wait_seconds: int = 3600):
        super().__init__(spark, folder)
        self.wait_seconds = wait_seconds
        schema = build_schema(
            sender=STRING,
            recipient=STRING,
            sent_at=TIMESTAMP,
            replied_at=TIMESTAMP,
            reply_seconds=LONG,
        )
        self.table = self._stored("message_replies", schema, self.KEY, "sent_at")

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        def compute_changes(stored: DataFrame) -> DataFrame:
            messages = (
                message_edges(events)
                .withColumnRenamed("event_time", "sent_at")
                .filter("sent_at IS NOT NULL")
            )
            batch_messages = stage(messages.distinct(), self.spark)
            affected_buckets = self._in_slots(batch_messages, -1, 0, 1)
            candidates = on_days_of(
                stored, batch_messages, "sent_at", self.wait_seconds
            )
            existing = (
                self._in_slots(candidates, 0)
                .join(affected_buckets, [*PAIR_KEYS, "slot"], "left_semi")
                .select(*stored.columns)
            )
            combined = existing.unionByName(batch_messages, allowMissingColumns=True)
            return compute_signed_diff(existing, self._match(combined))

        self.table.commit(batch_id, compute_changes)

    def _in_slots(self, messages: DataFrame, *offsets: int) -> DataFrame:
        """Replicate each message per offset, adding its conversation key and its time bucket plus that offset."""
        offset_col = explode(lit(list(offsets))).alias("shift")
        replicated = messages.select(
            "*", *ordered_pair("sender", "recipient"), offset_col
        )
        return replicated.withColumn(
            "slot", time_bucket("sent_at", self.wait_seconds) + col("shift")
        )

    def _match(self, messages: DataFrame) -> DataFrame:
        """Match each message to the earlier of its existing reply and its first reply in ``messages``."""
        later_messages_window = (
            Window.partitionBy(*PAIR_KEYS, "slot")
            .orderBy(unix_seconds("sent_at").desc())
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        is_left_sender = col("sender") == col("user_left")

        def get_next_sent_at(sender_condition):
            return F.min(when(sender_condition, col("sent_at"))).over(
                later_messages_window
            )

        reply_within_timeout = when(
            seconds_between("sent_at", "answer") <= self.wait_seconds, col("answer")
        )
        return (
            self._in_slots(messages, -1, 0)
            .withColumn(
                "answer",
                when(is_left_sender, get_next_sent_at(~is_left_sender)).otherwise(
                    get_next_sent_at(is_left_sender)
                ),
            )
            .filter("shift = 0")
            .groupBy(*PAIR_KEYS, "slot", *self.KEY)
            .agg(
                F.min(least(col("replied_at"), reply_within_timeout)).alias(
                    "replied_at"
                )
            )
            .withColumn("reply_seconds", seconds_between("sent_at", "replied_at"))
        )
