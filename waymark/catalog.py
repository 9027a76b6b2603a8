"""Registry of named queries and live tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waymark.analytics import queries as analytics
from waymark.marts import queries as marts
from waymark.models import queries as models
from waymark.plans import incremental
from waymark.plans import queries as plans
from waymark.plans.live import LiveTable
from waymark.streaming import ingest, traffic, users
from waymark.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, marts, analytics, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

LIVE_TABLES: dict[str, type[LiveTable]] = {
    "accepted_events": ingest.AcceptedEvents,
    "quarantined_events": ingest.QuarantinedEvents,
    "enriched_messages": incremental.EnrichedMessages,
    "user_mart": incremental.UserMart,
    "zone_mart": incremental.ZoneMart,
    "friend_recommendations": incremental.FriendRecommendations,
    "user_positions": users.UserPositions,
    "city_changes": users.CityChanges,
    "user_sessions": users.UserSessions,
    "zone_hours": traffic.ZoneHours,
    "channel_trends": traffic.ChannelTrends,
    "message_replies": traffic.MessageReplies,
}


def open_live_table(
    spark: SparkSession, name: str, folder: str, cities: DataFrame | None
) -> LiveTable:
    """Open the named live table under ``folder``. Tables that geocode events require the city dimension."""
    table_cls = LIVE_TABLES[name]
    if "cities" not in inspect.signature(table_cls).parameters:
        return table_cls(spark, folder)
    if cities is None:
        raise ValueError(f"{name} needs the city list")
    return table_cls(spark, folder, cities)
