"""Link prediction for recommended user pairs, trained on pairs that would have been recommended at earlier dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from waymark.functions.columns import add_side_suffix, ordered_pair
from waymark.marts.enrichment import MESSAGE_ORDER
from waymark.marts.friends import (
    PAIR_KEYS,
    RADIUS_KM,
    channel_memberships,
    contact_pairs,
    message_edges,
)
from waymark.models.churn import build_activity_profiles
from waymark.models.learning import Backtest, score_present
from waymark.operators.proximity import distance_join
from waymark.operators.ranking import first_per_key
from waymark.operators.skew import salted_join
from waymark.sources.scratch import stage, stage_concurrently


def predict_contacts(
    messages: DataFrame, events: DataFrame, backtest: Backtest
) -> DataFrame:
    """Predict the probability that each recommended pair exchanges a message within the horizon."""
    positions, memberships, contacts, profiles = stage_concurrently(
        _get_positions_per_view(messages, backtest),
        backtest.in_views(channel_memberships(events), "first_time").select(
            "user_id", "view", "channel_id"
        ),
        message_edges(events)
        .groupBy(*ordered_pair("sender", "recipient"))
        .agg(F.min("event_time").alias("met_at")),
        build_activity_profiles(events, backtest).select(
            "user_id", "view", "idle_days", "tenure_days", "days_28"
        ),
    )
    # A pair is an example in the views before its first contact, and is labelled positive in the most recent of them.
    first_contact_view = when(
        col("is_contact"), backtest.earliest_view("met_at")
    ).otherwise(-1)
    examples = (
        _candidates(positions, memberships)
        .join(contacts.withColumn("is_contact", lit(True)), PAIR_KEYS, "left")
        .filter(first_contact_view < col("view"))
        .withColumn(
            "label", (first_contact_view == col("view") - 1) & col("met_at").isNotNull()
        )
    )
    endpoints = backtest.in_views(contacts, "met_at").select(
        "view", explode(array(*PAIR_KEYS)).alias("user_id")
    )
    degrees = endpoints.groupBy("user_id", "view").agg(count("*").alias("contacts"))
    user_features = profiles.join(degrees, ["user_id", "view"], "left")
    for side in ("left", "right"):
        side_features = add_side_suffix(
            user_features.withColumnRenamed("user_id", "user"), side, ["view"]
        )
        examples = examples.join(side_features, [f"user_{side}", "view"], "left")

    features = {
        "distance": col("distance_km"),
        "shared_channels": log("shared_channels"),
        "smallest_channel": log("smallest_channel"),
    }
    for name in ("idle_days", "tenure_days", "days_28", "contacts"):
        features[f"low_{name}"] = log1p(least(f"{name}_left", f"{name}_right"))
        features[f"high_{name}"] = log1p(greatest(f"{name}_left", f"{name}_right"))
    return score_present(examples.fillna(0), PAIR_KEYS, features)


def _get_positions_per_view(messages: DataFrame, backtest: Backtest) -> DataFrame:
    """Return each user's latest position per view. Only their last message per period is replicated across views."""
    newest_first = [desc(name) for name in MESSAGE_ORDER]
    with_period = messages.withColumn("period", backtest.earliest_view("event_time"))
    latest_per_period = first_per_key(with_period, ["user_id", "period"], newest_first)
    latest_per_view = first_per_key(
        backtest.in_views(latest_per_period, "event_time"),
        ["user_id", "view"],
        newest_first,
    )
    return latest_per_view.selectExpr(
        "user_id", "view", "lat_msg AS lat", "lon_msg AS lon"
    )


def _candidates(positions: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the nearby user pairs that share a channel in each view, using one distance join for all views."""
    channel_sizes = memberships.groupBy("view", "channel_id").agg(
        count("*").alias("size")
    )
    member_positions = salted_join(
        memberships, channel_sizes, ["view", "channel_id"]
    ).join(positions, ["user_id", "view"])
    member_positions = stage(member_positions.withColumnRenamed("user_id", "user"))
    return (
        distance_join(
            member_positions, member_positions, RADIUS_KM, on=["view", "channel_id"]
        )
        .filter("user_left < user_right")
        .groupBy(*PAIR_KEYS, "view")
        .agg(
            F.min("distance_km").alias("distance_km"),
            count("*").alias("shared_channels"),
            F.min("size_left").alias("smallest_channel"),
        )
    )


def with_contact_labels(scores: DataFrame, holdout_events: DataFrame) -> DataFrame:
    """Add ``contacted``: whether the holdout events contain a message between the two users."""
    joined = scores.join(contact_pairs(holdout_events), PAIR_KEYS, "left")
    return joined.select(*scores.columns, col("two_way").isNotNull().alias("contacted"))
