"""Detect rings of accounts that subscribe to the same channels at nearly the same time.

A self-join on channel and time window is quadratic during a subscription burst, so candidates are generated with
prefix filtering. The time windows of all channels share a global order, by ascending row count. Partners must match
on several channels, so in their first matching window both users have all the other matching channels later in that
order. Only windows followed by enough other channels generate pairs, so a user's busiest one or two channels do not
cause a quadratic blowup. Candidate pairs are then verified against all their subscriptions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
)

from waymark.functions.columns import add_side_suffix
from waymark.marts.friends import PAIR_KEYS, subscription_edges
from waymark.operators.graphs import symmetrize_edges, connected_components
from waymark.operators.ranking import top_per_key
from waymark.operators.skew import ROWS_PER_BLOCK, block_join, salted_join
from waymark.sources.scratch import stage

MAX_SECONDS = 60
MIN_CHANNELS = 3
_WINDOW_KEYS = ["channel_id", "window"]


def detect_subscription_rings(
    events: DataFrame, max_seconds: int = MAX_SECONDS, min_channels: int = MIN_CHANNELS
) -> DataFrame:
    """Return one row per ring member with ``ring_id``, ``ring_size`` and counts of ``partners`` and ``channels``.

    Two users match on a channel if any of their subscriptions to it are at most ``max_seconds`` apart, and are
    partners if they match on at least ``min_channels`` channels. A ring is a connected component of the partner graph,
    identified by its smallest user ID. Subscriptions with a null user, channel or time are ignored, and duplicates
    do not affect the result.
    """
    if max_seconds < 1 or min_channels < 1:
        raise ValueError(
            "partners need a span of at least one second and at least one channel"
        )
    span_micros = max_seconds * 1_000_000
    subscriptions = aggregate_subscription_windows(events, span_micros, min_channels)
    candidates = stage(generate_candidate_pairs(subscriptions, span_micros))
    channel_matches = stage(
        block_join(
            candidates,
            add_side_suffix(subscriptions, "left", _WINDOW_KEYS),
            ["user_left"],
            ROWS_PER_BLOCK,
        )
        .join(
            add_side_suffix(subscriptions, "right", _WINDOW_KEYS),
            ["user_right", *_WINDOW_KEYS],
        )
        .filter(_is_within_span(span_micros))
        .selectExpr("user_left AS src", "user_right AS dst", "channel_id")
        .distinct()
        .withColumn("shared", count("*").over(Window.partitionBy("src", "dst")))
        .filter(col("shared") >= min_channels)
    )
    counts = symmetrize_edges(channel_matches).groupBy(col("src").alias("user_id"))
    counts = counts.agg(
        count_distinct("dst").alias("partners"),
        count_distinct("channel_id").alias("channels"),
    )
    rings = connected_components(channel_matches.select("src", "dst").distinct())
    return rings.selectExpr(
        "node AS user_id", "group_id AS ring_id", "group_size AS ring_size"
    ).join(counts, "user_id")


def aggregate_subscription_windows(
    events: DataFrame, span_micros: int, min_channels: int
) -> DataFrame:
    """Aggregate ``first`` and ``last`` subscription times per user, channel and time bucket, exploded by ``window``.

    Buckets are ``span_micros`` wide, and each sliding window covers two consecutive buckets. Windows with a single row
    are dropped, as are users left with fewer than ``min_channels`` channels. ``can_pair`` flags the rows that pass the
    prefix filter, meaning their window could be the smallest one in which two partners match.
    """
    event_micros = unix_micros("event_time")
    time_buckets = stage(
        subscription_edges(events)
        .filter("event_time IS NOT NULL")
        .groupBy(
            col("user_id").alias("user"),
            "channel_id",
            (event_micros - pmod(event_micros, lit(span_micros))).alias("slot"),
        )
        .agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))
    )
    subscriptions = time_buckets.withColumn(
        "window", explode(array("slot", col("slot") + span_micros))
    ).drop("slot")
    window_counts = (
        subscriptions.groupBy(*_WINDOW_KEYS)
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    subscriptions = stage(salted_join(subscriptions, window_counts, _WINDOW_KEYS))

    sort_key = struct("crowd", *_WINDOW_KEYS)
    peak_windows = subscriptions.groupBy("user", "channel_id").agg(
        F.max(sort_key).alias("peak")
    )
    prefix_bounds = top_per_key(
        peak_windows, ["user"], [desc("peak")], min_channels
    ).filter(col("rank") == min_channels)
    user_stats = prefix_bounds.select("user", "peak").join(
        subscriptions.groupBy("user").agg(count("*").alias("visits")), "user"
    )
    flagged = salted_join(subscriptions, stage(user_stats), ["user"]).withColumn(
        "can_pair", sort_key <= col("peak")
    )
    return stage(flagged.drop("crowd", "peak"))


def generate_candidate_pairs(subscriptions: DataFrame, span_micros: int) -> DataFrame:
    """Return distinct candidate pairs, a superset of all partner pairs.

    The user with fewer rows goes on the left because verification expands each pair by the left user's rows.
    """
    left, right = (
        add_side_suffix(subscriptions.filter("can_pair"), side, _WINDOW_KEYS)
        for side in ("left", "right")
    )
    return (
        block_join(right, left, _WINDOW_KEYS)
        .filter(
            "visits_left < visits_right OR visits_left = visits_right AND user_left < user_right"
        )
        .filter(_is_within_span(span_micros))
        .select(*PAIR_KEYS)
        .distinct()
    )


def _is_within_span(span_micros: int) -> Column:
    """Check whether the left and right subscription time ranges are at most ``span_micros`` apart.

    Always true within one bucket. Across buckets, compares the earlier one's ``last`` with the later one's ``first``.
    """
    return (
        greatest("first_left", "first_right") - least("last_left", "last_right")
        <= span_micros
    )
