"""Automation risk scoring, trained on moderators' verdicts and used to prioritise accounts for review.

The rules in ``accounts`` catch obvious automation. Subtler bots also have normal activity, and humans show milder
forms of the same behaviour, so no fixed threshold separates the two. A random forest combines the rules' features
with three more behaviours: posting at fixed intervals, replying instantly, and coordinated subscribing.
"""

from datetime import datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    struct,
    to_date,
    trim,
)

from waymark.analytics.rings import detect_subscription_rings
from waymark.functions.clock import timestamp_or_now, seconds_between
from waymark.functions.columns import ordered_pair
from waymark.marts.friends import message_edges
from waymark.models.accounts import build_account_profiles
from waymark.models.learning import SEED, as_vector, repartition_deterministically
from waymark.operators.timeline import with_previous
from waymark.sources.events import MESSAGE, get_valid_user_events
from waymark.sources.scratch import new_scratch_path, stage

TREES, TREE_DEPTH = 100, 8
# Relative tolerance within which two intervals between messages are considered equal.
TIMER_JITTER = 0.002
INSTANT_SECONDS = 15
BEHAVIOUR_FEATURES = (
    "timed_messages",
    "answers",
    "instant_answers",
    "ring_size",
    "ring_channels",
)
# A tree splits on one feature at a time, so include both counts and ratios.
FEATURES = (
    *("events", "events_per_day", "daily_rhythm"),
    *("hops", "unmoved_share", "impossible_share", "impossible_share * hops"),
    *("recipients", "unanswered_share", "unanswered_share * recipients"),
    *(*BEHAVIOUR_FEATURES, "instant_answers / (answers + 1)"),
)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``is_automated`` from each account's latest valid review, breaking ties by highest id.

    Verdicts are trimmed and lowercased. Reviews without an account, a date or a recognised verdict are ignored.
    """
    verdict = lower(trim("verdict"))
    valid_reviews = reviews.filter(
        "user_id IS NOT NULL AND reviewed_on IS NOT NULL"
    ).filter(verdict.isin("automated", "human"))
    latest = F.max(
        struct("reviewed_on", "review_id", (verdict == "automated").alias("says"))
    )
    return valid_reviews.groupBy(col("user_id").cast("string").alias("user_id")).agg(
        latest["says"].alias("is_automated")
    )


def compute_timer_features(events: DataFrame) -> DataFrame:
    """Count ``timed_messages`` per sender: messages whose interval since the last one matches the previous interval."""
    message_times = (
        get_valid_user_events(events, MESSAGE)
        .select("user_id", "event_time")
        .distinct()
    )
    interval = seconds_between("previous.event_time", "event_time")
    previous_interval = seconds_between("previous_2.event_time", "previous.event_time")
    return (
        with_previous(message_times, "user_id", ["event_time"], ["event_time"], depth=2)
        .groupBy("user_id")
        .agg(
            count_if(
                F.abs(interval - previous_interval) <= TIMER_JITTER * interval
            ).alias("timed_messages")
        )
    )


def compute_reply_features(events: DataFrame) -> DataFrame:
    """Count ``answers`` and ``instant_answers`` per sender. An answer directly follows a message from the recipient."""
    edges = message_edges(events).filter("event_time IS NOT NULL").distinct()
    conversations = edges.withColumn(
        "talk", struct(*ordered_pair("sender", "recipient"))
    )
    order_cols = ["event_time", "sender"]
    is_instant = seconds_between("previous.event_time", "event_time") <= INSTANT_SECONDS
    return (
        with_previous(conversations, "talk", order_cols, order_cols)
        .filter("sender != previous.sender")
        .groupBy(col("sender").alias("user_id"))
        .agg(count("*").alias("answers"), count_if(is_instant).alias("instant_answers"))
    )


def build_behaviour_profiles(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Extend the output of ``build_account_profiles`` with ``BEHAVIOUR_FEATURES``, filling missing values with 0."""
    ring_features = detect_subscription_rings(events).selectExpr(
        "user_id", "ring_size", "channels AS ring_channels"
    )
    profiles = build_account_profiles(events, messages)
    for features_df in (
        compute_timer_features(events),
        compute_reply_features(events),
        ring_features,
    ):
        profiles = profiles.join(features_df, "user_id", "left")
    return profiles.fillna(0)


def score_account_risk(
    profiles: DataFrame, reviews: DataFrame, cut_off: datetime
) -> DataFrame:
    """Add an automation ``score`` to ``build_behaviour_profiles`` output, training on reviews before ``cut_off``.

    ``known_verdict`` is the label from those reviews. ``later_verdict`` comes from the remaining reviews and is never
    used for training, so accounts with only that label form the holdout set. Both are true for automated accounts and
    null without a review. If either class is missing from the training data, every account gets the smoothed base rate.
    """
    is_before_cut_off = col("reviewed_on") < to_date(timestamp_or_now(cut_off))
    for name, condition in (
        ("known_verdict", is_before_cut_off),
        ("later_verdict", ~is_before_cut_off),
    ):
        profiles = profiles.join(
            get_latest_verdicts(reviews.filter(condition)).toDF("user_id", name),
            "user_id",
            "left",
        )
    features_df = stage(profiles).withColumn(
        "features", as_vector([*map(expr, FEATURES)])
    )
    examples = features_df.selectExpr(
        "user_id", "features", "double(known_verdict) AS label"
    ).filter("label IS NOT NULL")
    row_count, positive_count = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, row_count):
        return features_df.select(
            *profiles.columns,
            lit((positive_count + 1) / (row_count + 2)).alias("score")
        )
    classifier = RandomForestClassifier(
        numTrees=TREES, maxDepth=TREE_DEPTH, minInstancesPerNode=2, seed=SEED
    )
    # A newly fitted model references the session through its training summary, and a session with observed metrics
    # cannot be serialised for tasks. Saving and reloading the model keeps only the trees.
    model_path = new_scratch_path(profiles.sparkSession, "forest")
    classifier.fit(repartition_deterministically(examples, "user_id", row_count)).save(
        model_path
    )
    scored = RandomForestClassificationModel.load(model_path).transform(features_df)
    return scored.select(
        *profiles.columns, vector_to_array("probability")[1].alias("score")
    )
