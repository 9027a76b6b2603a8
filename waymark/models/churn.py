"""Churn prediction for recently active users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, log1p, to_date

from waymark.models.learning import Backtest, score_present
from waymark.sources.events import get_valid_user_events

RECENT_DAYS = 84


def build_activity_profiles(events: DataFrame, backtest: Backtest) -> DataFrame:
    """Compute tenure, idle days and activity counts per user and backtest view."""
    daily_counts = (
        get_valid_user_events(events)
        .groupBy("user_id", to_date("event_time").alias("day"))
        .agg(count("*").alias("events"), F.max("event_time").alias("last_time"))
        .filter(backtest.days_before("last_time") > 0)
    )
    recent_day_counts = [
        count_if(col("days_ago") <= span).alias(f"days_{span}")
        for span in (7, 28, RECENT_DAYS)
    ]
    return (
        backtest.in_views(daily_counts, "day")
        .groupBy("user_id", "view")
        .agg(
            F.max("last_time").alias("last_time"),
            F.min("days_ago").alias("idle_days"),
            F.max("days_ago").alias("tenure_days"),
            count("*").alias("active_days"),
            F.sum("events").alias("events"),
            *recent_day_counts,
        )
    )


def predict_churn(events: DataFrame, backtest: Backtest) -> DataFrame:
    """Predict the probability of no events within the horizon for each user active in the last twelve weeks."""
    profiles = build_activity_profiles(events, backtest)
    labels = profiles.select(
        "user_id",
        (col("view") + 1).alias("view"),
        (col("idle_days") > backtest.horizon_days).alias("label"),
    )
    active_day_rate = col("active_days") / (col("tenure_days") - col("idle_days") + 14)
    features = {
        "idle": log("idle_days"),
        "tenure": log("tenure_days"),
        "last_week": log1p("days_7"),
        "last_month": log1p("days_28"),
        "last_quarter": log1p(f"days_{RECENT_DAYS}"),
        "pace": log(active_day_rate),
        "events_per_day": log(col("events") / col("active_days")),
        # Expected number of active days during the current idle period, at the user's usual rate.
        "missed_days": log1p(active_day_rate * col("idle_days")),
    }
    examples = profiles.filter(col("idle_days") <= RECENT_DAYS).join(
        labels, ["user_id", "view"], "left"
    )
    return score_present(examples, ["user_id", "last_time"], features)


def with_churn_labels(
    scores: DataFrame, holdout_events: DataFrame, backtest: Backtest
) -> DataFrame:
    """Add ``churned``: whether the user has no holdout events within the horizon."""
    retained_users = (
        get_valid_user_events(holdout_events)
        .filter(backtest.in_horizon("event_time"))
        .groupBy("user_id")
        .count()
    )
    return scores.join(retained_users, "user_id", "left").select(
        *scores.columns, col("count").isNull().alias("churned")
    )
