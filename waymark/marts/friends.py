"""Friend recommendations: users who share a channel, are close to each other and have never been in contact.

The join key combines channel and grid cell, so only nearby users in the same channel are compared. This avoids
generating all pairs within a large channel or a densely populated area.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from waymark.functions.clock import DEFAULT_TIMEZONE, timestamp_or_now, local_time
from waymark.functions.columns import ordered_pair
from waymark.marts.users import get_latest_positions
from waymark.operators.proximity import distance_join
from waymark.operators.skew import salted_join
from waymark.sources.events import MESSAGE, SUBSCRIPTION, typed_events
from waymark.sources.schemas import RECOMMENDATIONS, conform_to_schema
from waymark.sources.scratch import stage

RADIUS_KM = 1.0
PAIR_KEYS = ["user_left", "user_right"]


def subscription_edges(events: DataFrame) -> DataFrame:
    """Return subscriptions that have both a user and a channel. Timestamp and coordinates are optional."""
    return (
        typed_events(events, SUBSCRIPTION)
        .select("user_id", "channel_id", "event_time")
        .filter("user_id IS NOT NULL AND channel_id IS NOT NULL")
    )


def channel_memberships(events: DataFrame) -> DataFrame:
    """Return the subscription count and first subscription time per user and channel. Memberships never expire."""
    return (
        subscription_edges(events)
        .groupBy("user_id", "channel_id")
        .agg(count("*").alias("subscriptions"), F.min("event_time").alias("first_time"))
    )


def memberships(events: DataFrame) -> DataFrame:
    return channel_memberships(events).select("user_id", "channel_id")


def message_edges(events: DataFrame) -> DataFrame:
    """Return raw messages between distinct users. Message id, timestamp and coordinates are optional."""
    return (
        typed_events(events, MESSAGE)
        .selectExpr("user_id AS sender", "message_to AS recipient", "event_time")
        .filter("sender != recipient")
    )


def contact_pairs(events: DataFrame) -> DataFrame:
    """Return one row per pair of users with a message between them, with message counts for each direction."""
    return (
        message_edges(events)
        .groupBy(*ordered_pair("sender", "recipient"))
        .agg(
            expr("count_if(sender < recipient)").alias("left_to_right"),
            expr("count_if(sender > recipient)").alias("right_to_left"),
        )
        .withColumn("two_way", expr("left_to_right > 0 AND right_to_left > 0"))
    )


def _find_close_pairs(
    users: DataFrame, radius_km: float, on: tuple[str, ...] = ()
) -> DataFrame:
    points = users.withColumnsRenamed({"user_id": "user", "zone_id": "zone"})
    return distance_join(points, points, radius_km, on).filter("user_left < user_right")


def find_nearby_pairs(positions: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Return all pairs of users at most ``radius_km`` apart, regardless of zone."""
    pairs = _find_close_pairs(
        positions.select("user_id", "zone_id", "lat", "lon"), radius_km
    )
    return pairs.select(*PAIR_KEYS, "zone_left", "zone_right", "distance_km")


def join_member_positions(positions: DataFrame, members: DataFrame) -> DataFrame:
    return salted_join(
        members, positions.select("user_id", "zone_id", "lat", "lon"), ["user_id"]
    )


def find_shared_channel_pairs(
    positions: DataFrame, members: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return nearby pairs that share a channel, with the left user's zone and the number of shared channels."""
    return (
        _find_close_pairs(
            stage(join_member_positions(positions, members)),
            radius_km,
            on=("channel_id",),
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("zone_left").alias("zone_id"),
            F.min("distance_km").alias("distance_km"),
            count("*").alias("shared_channels"),
        )
    )


def exclude_contacts(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    return pairs.join(contacts, PAIR_KEYS, "left_anti")


def recommended_pairs(
    positions: DataFrame, events: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return nearby pairs that share a channel, excluding pairs with any message between them in the raw log."""
    return exclude_contacts(
        find_shared_channel_pairs(positions, memberships(events), radius_km),
        contact_pairs(events),
    )


def recommend_friends(
    messages: DataFrame,
    events: DataFrame,
    radius_km: float = RADIUS_KM,
    run_time: datetime | None = None,
    timezone: str | None = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Build the recommendation mart: recommended pairs with ``run_time`` (default: now) and its local time.

    ``timezone=None`` converts the run time to the left user's time zone instead of using one time zone for all rows.
    """
    positions = get_latest_positions(messages)
    pairs = recommended_pairs(positions, events, radius_km).select(
        *PAIR_KEYS, "zone_id"
    )
    if timezone is None:
        pairs = salted_join(
            pairs,
            positions.selectExpr("user_id AS user_left", "timezone"),
            ["user_left"],
        )
    else:
        pairs = pairs.withColumn("timezone", lit(timezone))
    processed_at = timestamp_or_now(run_time)
    return conform_to_schema(
        pairs.withColumns(
            {
                "processed_dttm": processed_at,
                "local_time": local_time(processed_at, "timezone"),
            }
        ),
        RECOMMENDATIONS,
    )
