"""Next-city prediction for each user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    log,
    log1p,
    nullif,
    row_number,
    struct,
)

from waymark.marts.enrichment import MESSAGE_ORDER
from waymark.marts.users import get_latest_messages
from waymark.models.learning import Backtest, score_present
from waymark.operators.ranking import first_per_key
from waymark.operators.skew import salted_join
from waymark.operators.timeline import with_previous
from waymark.sources.scratch import stage, stage_concurrently

_USER = ["user_id", "view"]
_ORIGIN = ["view", "current_city_id"]


def predict_next_city(
    messages: DataFrame, cities: DataFrame, backtest: Backtest
) -> DataFrame:
    """Return each user's ``current_city_id`` and the other city they are most likely to send a message from next.

    A regression trained on the moves that followed earlier views combines per-user and global route features. The
    candidates are every city the user has visited and every city that any user has moved to from the current one.
    """
    transitions = stage(_count_transitions(messages, backtest))
    moves = transitions.filter("from_city_id != city_id")
    user_city_features, route_shares = stage_concurrently(
        _compute_user_city_features(backtest.in_views(transitions, "last.event_time")),
        _compute_route_shares(backtest.in_views(moves, "last.event_time")),
    )
    current_cities = user_city_features.filter("city_id = current_city_id").select(
        *_USER, "current_city_id"
    )
    next_moves = moves.groupBy("user_id", (col("period") + 1).alias("view")).agg(
        F.min("first")["city_id"].alias("next_city_id")
    )
    examples = (
        salted_join(current_cities, route_shares.select(*_ORIGIN, "city_id"), _ORIGIN)
        .join(
            user_city_features.filter("city_id != current_city_id"),
            ["user_id", *_ORIGIN, "city_id"],
            "full",
        )
        .join(route_shares, [*_ORIGIN, "city_id"], "left")
        .join(next_moves, _USER, "left")
        .filter("view = 0 OR next_city_id IS NOT NULL")
        .withColumn("label", col("city_id") == col("next_city_id"))
        .fillna(0)
    )
    features = {
        "been_there": col("visits") > 0,
        "visits": log1p("visits"),
        "same_moves": log1p("same_moves"),
        "message_share": col("message_share"),
        "recency": col("recency"),
        "route_share": log(col("route_share") + 0.01),
    }
    scored = score_present(examples, ["user_id", "city_id"], features)
    top_predictions = first_per_key(scored, ["user_id"], [desc("score"), "city_id"])
    # If no user has ever left the current city, fall back to the lowest other city id.
    fallback_cities = (
        cities.select("city_id")
        .filter("city_id IS NOT NULL")
        .distinct()
        .orderBy("city_id")
        .limit(2)
        .collect()
    )
    fallback_ids = [
        nullif(lit(city.city_id), col("current_city_id")) for city in fallback_cities
    ]
    return (
        current_cities.filter("view = 0")
        .join(top_predictions, "user_id", "left")
        .select(
            "user_id",
            "current_city_id",
            coalesce("city_id", *fallback_ids).alias("predicted_city_id"),
        )
    )


def _count_transitions(messages: DataFrame, backtest: Backtest) -> DataFrame:
    """Count messages per user, period, city and previous message's city. Rows where the cities differ are moves."""
    city_history = messages.filter("city_id IS NOT NULL").select(
        "user_id", *MESSAGE_ORDER, "city_id"
    )
    message = struct(*MESSAGE_ORDER, "city_id")
    period = backtest.earliest_view("event_time").alias("period")
    return (
        with_previous(city_history, "user_id", MESSAGE_ORDER, ["city_id"])
        .groupBy(
            "user_id", period, col("previous.city_id").alias("from_city_id"), "city_id"
        )
        .agg(
            count("*").alias("messages"),
            F.min(message).alias("first"),
            F.max(message).alias("last"),
        )
    )


def _compute_user_city_features(transitions: DataFrame) -> DataFrame:
    """Compute visits, message share, recency and moves from the current city per user, view and visited city."""
    user_window = Window.partitionBy(*_USER)
    return (
        transitions.withColumn(
            "current_city_id", F.max("last").over(user_window)["city_id"]
        )
        .groupBy(*_USER, "current_city_id", "city_id")
        .agg(
            F.sum("messages").alias("messages"),
            expr("sum(IF(from_city_id <=> city_id, 0, messages)) AS visits"),
            expr("sum(IF(from_city_id = current_city_id, messages, 0)) AS same_moves"),
            F.max("last").alias("last"),
        )
        .withColumn("recency", 1 / row_number().over(user_window.orderBy(desc("last"))))
        .withColumn(
            "message_share", col("messages") / F.sum("messages").over(user_window)
        )
        .drop("last", "messages")
    )


def _compute_route_shares(moves: DataFrame) -> DataFrame:
    """Compute each destination's share of departing travellers per view and origin city."""
    return (
        moves.groupBy("view", col("from_city_id").alias("current_city_id"), "city_id")
        .agg(count_distinct("user_id").alias("travellers"))
        .withColumn(
            "route_share",
            col("travellers")
            / (F.sum("travellers").over(Window.partitionBy(*_ORIGIN)) + 1),
        )
    )


def with_actual_city(
    predictions: DataFrame, messages: DataFrame, holdout_messages: DataFrame
) -> DataFrame:
    """Add ``actual_city_id``: the first different city the user sent a message from after their last known message."""
    last_seen = get_latest_messages(messages.filter("city_id IS NOT NULL")).selectExpr(
        "user_id", "event_time AS last_time", "city_id AS last_city_id"
    )
    joined = salted_join(
        holdout_messages.select("user_id", *MESSAGE_ORDER, "city_id"),
        last_seen,
        ["user_id"],
    )
    first_moves = first_per_key(
        joined.filter("event_time > last_time AND city_id != last_city_id"),
        ["user_id"],
        MESSAGE_ORDER,
    )
    return predictions.join(
        first_moves.selectExpr("user_id", "city_id AS actual_city_id"),
        "user_id",
        "left",
    )
