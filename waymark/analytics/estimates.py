"""Approximate aggregations using mergeable sketches, for metrics too costly to compute exactly over the full log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from waymark.analytics.zones import filter_zoned_messages
from waymark.functions.clock import month_start
from waymark.operators.skew import salted_join
from waymark.session import get_shuffle_partitions
from waymark.sources.events import MESSAGE, SUBSCRIPTION, typed_events
from waymark.sources.scratch import stage

# Log2 of each sketch size; the relative standard error is about 1 / sqrt(size).
ZONE_DAY_SKETCH_BITS = 14
CHANNEL_SKETCH_BITS = 12
ZONE_SKETCH_BITS = 16
QUANTILE_ACCURACY = 10_000


def build_zone_day_summaries(daily_activity: DataFrame) -> DataFrame:
    """Return the exact event count and a HyperLogLog sketch of users (at most 16 KB) per zone and day."""
    return (
        daily_activity.filter("zone_id IS NOT NULL")
        .groupBy("zone_id", "day")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_agg(xxhash64("user_id"), ZONE_DAY_SKETCH_BITS).alias(
                "user_sketch"
            ),
        )
    )


def roll_up_zone_users(summaries: DataFrame) -> DataFrame:
    """Roll up event counts and approximate distinct users by zone and month, by zone, by month and overall."""
    aggregations = [
        F.sum("events").alias("events"),
        hll_union_agg("user_sketch").alias("user_sketch"),
    ]
    level = get(lit(["zone_month", "zone", "month", "all"]), grouping_id().cast("int"))
    return (
        summaries.groupBy("zone_id", month_start("day").alias("month_start"))
        .agg(*aggregations)
        .cube("zone_id", "month_start")
        .agg(level.alias("level"), *aggregations)
        .select(
            "level",
            "zone_id",
            "month_start",
            "events",
            hll_sketch_estimate("user_sketch").alias("users"),
        )
    )


def estimate_city_distance_quantiles(geocoded: DataFrame) -> DataFrame:
    """Estimate event-to-city distance percentiles per zone. High values show where the city list is too sparse."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "distance_km",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        filter_zoned_messages(geocoded)
        .groupBy("zone_id")
        .agg(
            count("*").alias("events"),
            *(
                quantiles[index].alias(f"p{percentile}_km")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("distance_km").alias("max_km"),
        )
    )


def find_hot_keys(events: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return senders, recipients and channels that account for at least ``1 / share_denominator`` of their role's rows.

    Map-side aggregation collapses the hot keys before the shuffle, so no sketch is needed and the counts are exact.
    """
    counts = (
        typed_events(events, MESSAGE, SUBSCRIPTION)
        .withColumn("sender", when(col("event_type") == MESSAGE, col("user_id")))
        .selectExpr(
            "stack(3, 'sender', sender, 'recipient', message_to, 'channel', channel_id) AS (role, id)"
        )
        .filter("id IS NOT NULL")
        .groupBy("role", "id")
        .agg(count("*").alias("events"))
    )
    role_totals = counts.groupBy("role").agg(F.sum("events").alias("total"))
    return counts.join(broadcast(role_totals), "role").filter(
        col("events") * share_denominator >= col("total")
    )


def estimate_channel_peers(members: DataFrame) -> DataFrame:
    """Estimate how many other users share at least one channel with each user, using one sketch per channel."""
    channel_sketches = members.groupBy("channel_id").agg(
        hll_sketch_agg(xxhash64("user_id"), CHANNEL_SKETCH_BITS).alias("sketch"),
        (count("*") - 1).alias("others"),
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch")) - 1
    # Clamp the estimate: the true count lies between the maximum and the sum of the per-channel peer counts.
    peer_count = least(greatest(estimate, F.max("others")), F.sum("others"))
    per_user = salted_join(members, channel_sketches, ["channel_id"]).groupBy("user_id")
    return per_user.agg(count("*").alias("channels"), peer_count.alias("peers"))


def estimate_zone_overlap(messages: DataFrame) -> DataFrame:
    """Estimate how many users sent messages from both zones of each zone pair by intersecting theta sketches."""
    sketches = stage(
        filter_zoned_messages(messages)
        .groupBy("zone_id")
        .agg(theta_sketch_agg(xxhash64("user_id"), ZONE_SKETCH_BITS).alias("sketch"))
    )
    # Generate every zone pair from the collected zone ids. The array size is bounded by the number of cities.
    pairs = (
        sketches.agg(collect_list("zone_id").alias("zones"))
        .selectExpr("explode(zones) AS zone_left", "zones")
        .selectExpr(
            "zone_left",
            "explode(filter(zones, zone -> zone > zone_left)) AS zone_right",
        )
        .repartition(
            get_shuffle_partitions(messages.sparkSession), "zone_left", "zone_right"
        )
    )
    shared_users = theta_sketch_estimate(
        theta_intersection("sketch_left", "sketch_right")
    )
    return (
        pairs.join(sketches.toDF("zone_left", "sketch_left"), "zone_left")
        .join(sketches.toDF("zone_right", "sketch_right"), "zone_right")
        .select(
            "zone_left", "zone_right", shared_users.cast("long").alias("shared_users")
        )
    )
