"""Rule-based detection of automated accounts, which would otherwise distort zone counts and recommendations.

There are no training labels, and each verdict must be explainable, so the rules check separate signals in timing,
movement and messaging. Any single signal may have a human cause, so two are required to flag an account.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    exp,
    hypot,
    lit,
    log,
    sin,
    size,
    to_date,
    unix_seconds,
    when,
)

from waymark.analytics.mobility import hops, is_impossible_travel
from waymark.marts.friends import contact_pairs
from waymark.operators.skew import salted_join
from waymark.sources.events import build_typed_columns, get_valid_user_events
from waymark.sources.scratch import stage

MIN_SIGNALS_TO_FLAG = 2
# Timing and movement signals are unreliable with fewer events or positions than this.
MIN_OBSERVATIONS = 50
MIN_RECIPIENTS = 20


def build_account_profiles(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the detection features for every user with a timestamped event.

    ``daily_rhythm`` is 0 when events are spread evenly across the day and 1 when all occur at the same time of day.
    """
    time_of_day_angle = unix_seconds("event_time") % 86400 * (2 * math.pi / 86400)
    timing_features = (
        get_valid_user_events(events)
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            (count("*") / count_distinct(to_date("event_time"))).alias(
                "events_per_day"
            ),
            F.round(
                hypot(avg(sin(time_of_day_angle)), avg(cos(time_of_day_angle))), 6
            ).alias("daily_rhythm"),
        )
    )
    movement_features = (
        hops(messages)
        .groupBy("user_id")
        .agg(
            count("distance_km").alias("hops"),
            avg((col("distance_km") == 0).cast("int")).alias("unmoved_share"),
            avg(is_impossible_travel().cast("int")).alias("impossible_share"),
        )
    )
    outreach_features = (
        contact_pairs(events)
        .selectExpr(
            "stack(2, user_left, left_to_right, user_right, right_to_left) AS (user_id, sent)",
            "two_way",
        )
        .filter("sent > 0")
        .groupBy("user_id")
        .agg(
            count("*").alias("recipients"),
            avg((~col("two_way")).cast("int")).alias("unanswered_share"),
        )
    )
    return (
        timing_features.join(movement_features, "user_id", "left")
        .join(outreach_features, "user_id", "left")
        .fillna(0)
    )


def flag_automated_accounts(
    events: DataFrame, messages: DataFrame, min_signals: int = MIN_SIGNALS_TO_FLAG
) -> DataFrame:
    """Return each account's profile with its triggered automation signals (``signs``) and an ``is_automated`` flag."""
    profiles = stage(build_account_profiles(events, messages))
    # Use geometric means to describe the typical account, as they are robust to a few outliers.
    typical_event_rate, typical_recipients = profiles.agg(
        *(
            coalesce(F.round(exp(avg(log(name))), 6), lit(1.0))
            for name in ("events_per_day", "recipients")
        )
    ).first()
    has_enough_events = col("events") >= MIN_OBSERVATIONS
    has_enough_hops = col("hops") >= MIN_OBSERVATIONS
    has_many_recipients = col("recipients") >= max(
        MIN_RECIPIENTS, 5 * typical_recipients
    )
    signals = {
        "high_volume": has_enough_events
        & (col("events_per_day") >= 10 * typical_event_rate),
        "never_sleeps": has_enough_events & (col("daily_rhythm") < 0.1),
        "fixed_position": has_enough_hops & (col("unmoved_share") > 0.5),
        "impossible_travel": has_enough_hops & (col("impossible_share") > 0.1),
        "unanswered_outreach": has_many_recipients & (col("unanswered_share") > 0.8),
    }
    triggered_signals = array_compact(
        array(*(when(condition, name) for name, condition in signals.items()))
    )
    return profiles.withColumn("signs", triggered_signals).withColumn(
        "is_automated", size("signs") >= min_signals
    )


def exclude_accounts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return raw events whose acting user is non-null and not in ``accounts``, usable as input to any mart."""
    user_events = events.withColumn("user_id", build_typed_columns()["user_id"]).filter(
        "user_id IS NOT NULL"
    )
    return salted_join(
        user_events, accounts.select("user_id"), ["user_id"], "left_anti"
    ).select(*events.columns)
