"""The zone mart: weekly and monthly activity per zone, where a zone is the id of the nearest city.

Messages are attributed to the zone they were sent from. A user's first message also counts as their registration.
Reactions and subscriptions use the zone of the user's latest message overall, so they are reattributed when the
user moves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    month,
    to_date,
    weekofyear,
    when,
    year,
)

from waymark.marts.enrichment import MESSAGE_ORDER
from waymark.marts.users import get_latest_zones
from waymark.operators.ranking import first_per_key
from waymark.operators.skew import salted_join
from waymark.sources.events import (
    MESSAGE,
    REACTION,
    SUBSCRIPTION,
    get_valid_user_events,
)

REGISTRATION = "registration"
# Maps each counter in the mart to its event type. The user counters count new users, not active users.
COUNTERS = {
    "message": MESSAGE,
    "reaction": REACTION,
    "subscription": SUBSCRIPTION,
    "user": REGISTRATION,
}
WEEK_COUNTERS = tuple(f"week_{name}" for name in COUNTERS)


def to_message_activity(messages: DataFrame, kind: str = MESSAGE) -> DataFrame:
    return messages.select(
        "user_id",
        "event_time",
        lit(kind).alias("event_type"),
        col("city_id").alias("zone_id"),
    )


def derive_registrations(messages: DataFrame) -> DataFrame:
    return to_message_activity(
        first_per_key(messages, ["user_id"], MESSAGE_ORDER), REGISTRATION
    )


def responses(events: DataFrame) -> DataFrame:
    """Return reactions and subscriptions with a user and timestamp. Duplicates are kept and no channel is required."""
    return get_valid_user_events(events, REACTION, SUBSCRIPTION).select(
        "user_id", "event_time", "event_type"
    )


def assign_zones_to_responses(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Join reactions and subscriptions to the user's latest zone, dropping those of users without a zone."""
    return salted_join(responses(events), get_latest_zones(messages), ["user_id"])


def activity_log(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Return the mart's detail rows: one per message, registration, reaction and subscription, with its zone."""
    message_activity = to_message_activity(messages).unionByName(
        derive_registrations(messages)
    )
    return message_activity.unionByName(assign_zones_to_responses(messages, events))


def daily_responses(rows: DataFrame) -> DataFrame:
    return rows.groupBy(
        "user_id", to_date("event_time").alias("day"), "event_type"
    ).agg(count("*").alias("events"))


def daily_activity(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Return the activity log by ``day``, with an ``events`` count on each row for reports to sum.

    Reactions and subscriptions are pre-aggregated per user and day before the zone join, which reduces the join
    input and avoids hot keys.
    """
    message_activity = to_message_activity(messages).unionByName(
        derive_registrations(messages)
    )
    return message_activity.selectExpr(
        "user_id", "to_date(event_time) AS day", "event_type", "zone_id", "1L AS events"
    ).unionByName(
        daily_responses(responses(events)).join(get_latest_zones(messages), "user_id")
    )


def sum_activity(kind: str) -> Column:
    """Return an aggregate expression that sums the daily activity counts of one event type."""
    return F.sum(col("events") * (col("event_type") == kind).cast("long"))


def aggregate_weekly_activity(daily: DataFrame, by_year: bool = False) -> DataFrame:
    """Aggregate the four counters by month, ISO week and zone. A week spanning two months produces two rows.

    Years are combined unless ``by_year`` adds the calendar year and ISO week-numbering year to the grouping key.
    """
    periods = {"month": month("day"), "week": weekofyear("day")}
    if by_year:
        week_year = expr("extract(YEAROFWEEK FROM day)")
        periods = {
            "year": year("day"),
            "month": periods["month"],
            "week_year": week_year,
            "week": periods["week"],
        }
    return daily.groupBy(
        *(column.alias(name) for name, column in periods.items()), "zone_id"
    ).agg(
        *(
            sum_activity(event_type).alias(f"week_{name}")
            for name, event_type in COUNTERS.items()
        )
    )


def aggregate_monthly_activity(daily: DataFrame) -> DataFrame:
    """Aggregate the four counters by month and zone, combining all years."""
    return daily.groupBy(month("day").alias("month"), "zone_id").agg(
        *(
            sum_activity(event_type).alias(f"month_{name}")
            for name, event_type in COUNTERS.items()
        )
    )


def with_month_totals(weekly: DataFrame) -> DataFrame:
    """Add monthly totals to each weekly row by summing the month's weekly rows. Totals are null for a null zone."""
    month_window = Window.partitionBy(
        *(name for name in ("year", "month", "zone_id") if name in weekly.columns)
    )
    has_zone = col("zone_id").isNotNull()
    return weekly.withColumns(
        {
            f"month_{name}": when(has_zone, F.sum(f"week_{name}").over(month_window))
            for name in COUNTERS
        }
    )


def zone_mart(
    messages: DataFrame, events: DataFrame, by_year: bool = False
) -> DataFrame:
    return with_month_totals(
        aggregate_weekly_activity(daily_activity(messages, events), by_year)
    )
