"""Named queries that replay a stored event log as a stream and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from waymark.dataset import EVENTS, Dataset
from waymark.plans import incremental
from waymark.plans.live import LiveTable
from waymark.sources.scratch import new_scratch_path
from waymark.streaming import ingest, traffic, users
from waymark.streaming.runner import replay


def _replay_and_read(
    spark: SparkSession, data_dir: str, kind: type[LiveTable], zoned: bool = False
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stream")
    live_table = (
        kind(spark, scratch_dir, dataset.cities) if zoned else kind(spark, scratch_dir)
    )
    replay(spark, dataset.path(EVENTS), [live_table])
    return live_table.read()


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream as a flat, typed, deduplicated table, writing invalid rows to a quarantine directory."""
    scratch_dir = new_scratch_path(spark, "stream")
    accepted = ingest.AcceptedEvents(spark, f"{scratch_dir}/accepted")
    quarantined = ingest.QuarantinedEvents(spark, f"{scratch_dir}/quarantine")
    replay(spark, Dataset(spark, data_dir).path(EVENTS), [accepted, quarantined])
    return accepted.read()


def stream_enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched messages, upserted in each micro-batch."""
    return _replay_and_read(spark, data_dir, incremental.EnrichedMessages, zoned=True)


def stream_user_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and latest known location."""
    return _replay_and_read(spark, data_dir, users.UserPositions, zoned=True)


def stream_city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's city changes, corrected for late-arriving messages."""
    return _replay_and_read(spark, data_dir, users.CityChanges, zoned=True)


def stream_zone_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event and user counts per zone."""
    return _replay_and_read(spark, data_dir, traffic.ZoneHours, zoned=True)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, allowing inactivity gaps of at most 30 minutes."""
    return _replay_and_read(spark, data_dir, users.UserSessions)


def stream_channel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels by subscriber count in each one-week sliding window."""
    return _replay_and_read(spark, data_dir, traffic.ChannelTrends)


def stream_message_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct messages joined to the replies sent within an hour."""
    return _replay_and_read(spark, data_dir, traffic.MessageReplies)


def stream_user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user mart, updated incrementally for the users affected by each micro-batch."""
    return _replay_and_read(spark, data_dir, incremental.UserMart, zoned=True)


def stream_zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone mart, updated in each micro-batch."""
    return _replay_and_read(spark, data_dir, incremental.ZoneMart, zoned=True)


def stream_friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended user pairs, added and retracted as users move, subscribe and message each other."""
    return _replay_and_read(
        spark, data_dir, incremental.FriendRecommendations, zoned=True
    )
