"""Zone-level reports. ``daily_activity`` arguments take the output of ``marts.zones.daily_activity``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    hour,
    inline,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    to_date,
    unix_date,
    weekday,
    when,
)

from waymark.functions.clock import local_time, month_start
from waymark.marts.enrichment import MESSAGE_ORDER
from waymark.marts.users import infer_home_city, get_latest_zones
from waymark.marts.zones import REGISTRATION, responses
from waymark.operators.ranking import first_per_key, top_per_key
from waymark.operators.skew import salted_join
from waymark.operators.timeline import as_of_join
from waymark.sources.scratch import stage


def filter_zoned_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null ``city_id`` and rename that column to ``zone_id``."""
    return messages.filter("city_id IS NOT NULL").withColumnRenamed(
        "city_id", "zone_id"
    )


def _with_zone_as_of(df: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the ``zone_id`` of the last message that ``user_id`` sent at or before ``event_time``, if any."""
    location_history = messages.select("user_id", *MESSAGE_ORDER, "city_id")
    return (
        as_of_join(df, location_history, "user_id", MESSAGE_ORDER)
        .withColumn("zone_id", col("fact.city_id"))
        .drop("fact")
    )


def zone_activity_as_of(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Count monthly reactions and subscriptions by the user's zone at event time.

    ``elsewhere_now`` counts the events that the zone mart attributes to a different zone, the user's latest.
    """
    group_keys = ["month_start", "event_type", "zone_id"]
    # Pre-aggregate duplicate events because the as-of join cannot split them across partitions.
    event_counts = (
        responses(events).groupBy("user_id", "event_time", "event_type").count()
    )
    user_counts = (
        _with_zone_as_of(event_counts, messages)
        .withColumn("month_start", month_start("event_time"))
        .groupBy(*group_keys, "user_id")
        .agg(F.sum("count").alias("count"))
    )
    return (
        user_counts.join(
            get_latest_zones(messages).toDF("user_id", "zone_now"), "user_id", "left"
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("events"),
            expr("sum(IF(zone_id != zone_now, count, 0))").alias("elsewhere_now"),
        )
    )


def zone_message_flows(messages: DataFrame) -> DataFrame:
    """Aggregate direct messages by the sender's and recipient's zones at send time."""
    direct_messages = messages.filter("message_to != user_id").selectExpr(
        "message_to AS user_id",
        "event_time",
        "message_id",
        "user_id AS sender",
        "city_id AS from_zone_id",
    )
    return (
        _with_zone_as_of(direct_messages, messages)
        .groupBy("from_zone_id", col("zone_id").alias("to_zone_id"))
        .agg(
            count("*").alias("messages"),
            count_distinct("sender").alias("senders"),
            count_distinct("user_id").alias("recipients"),
        )
    )


def zone_active_users(
    daily_activity: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute exact daily and trailing ``window_days`` active user counts per zone, for each day with activity.

    To avoid exploding users into every window, each active day becomes an interval that ends when it leaves the window
    or at the user's next active day. A running sum of interval starts minus ends counts each user once.
    """
    next_day = lead("day").over(Window.partitionBy("zone_id", "user_id").orderBy("day"))
    active_days = (
        daily_activity.filter("zone_id IS NOT NULL")
        .select("zone_id", "user_id", "day")
        .distinct()
    )
    boundaries = [struct(col("day"), lit(0).alias("ends"))]
    boundaries += [
        struct(
            least(date_add("day", days), "next_day").alias("day"),
            lit(days).alias("ends"),
        )
        for days in window_days
    ]
    daily_counts = (
        active_days.withColumn("next_day", next_day)
        .select("zone_id", inline(array(*boundaries)))
        .groupBy("zone_id", "day")
        .agg(
            count_if(col("ends") == 0).alias("users_1d"),
            *(
                count_if(col("ends") == days).alias(f"ended_{days}")
                for days in window_days
            ),
        )
    )
    cumulative_window = Window.partitionBy("zone_id").orderBy("day")
    rolling_counts = [
        F.sum(col("users_1d") - col(f"ended_{days}"))
        .over(cumulative_window)
        .alias(f"users_{days}d")
        for days in window_days
    ]
    return daily_counts.select("zone_id", "day", "users_1d", *rolling_counts).filter(
        "users_1d > 0"
    )


def zone_local_hours(messages: DataFrame) -> DataFrame:
    """Count messages and users per zone, local weekday (1 is Monday) and hour, with the share of the zone's messages."""
    return (
        filter_zoned_messages(messages)
        .withColumn("clock", local_time("event_time", "timezone"))
        .groupBy(
            "zone_id",
            (weekday("clock") + 1).alias("weekday"),
            hour("clock").alias("hour"),
        )
        .agg(count("*").alias("messages"), count_distinct("user_id").alias("users"))
        .withColumn(
            "share",
            col("messages") / F.sum("messages").over(Window.partitionBy("zone_id")),
        )
    )


def zone_visitors(messages: DataFrame) -> DataFrame:
    """Count each zone's monthly senders as residents, visitors or without a home city, with the top visitor origin."""
    senders = filter_zoned_messages(messages).select(
        "zone_id", month_start("event_time").alias("month_start"), "user_id"
    )
    return (
        senders.distinct()
        .join(infer_home_city(messages), "user_id", "left")
        .groupBy("zone_id", "month_start", "home_city_id")
        .count()
        .groupBy("zone_id", "month_start")
        .agg(
            expr("sum(IF(home_city_id = zone_id, count, 0))").alias("residents"),
            expr("sum(IF(home_city_id != zone_id, count, 0))").alias("visitors"),
            expr("sum(IF(home_city_id IS NULL, count, 0))").alias("without_home"),
            expr(
                "min_by(home_city_id, struct(-count, home_city_id)) FILTER (WHERE home_city_id != zone_id)"
            ).alias("top_origin_id"),
        )
    )


def zone_daily_population(messages: DataFrame) -> DataFrame:
    """Count users by their last known zone at the end of each day, with arrivals and departures.

    Only zone changes are counted. Days without activity are forward-filled per zone, never per user.
    """
    last_daily_messages = first_per_key(
        filter_zoned_messages(messages).withColumn("day", to_date("event_time")),
        ["user_id", "day"],
        [desc(name) for name in MESSAGE_ORDER],
    )
    changes = (
        last_daily_messages.withColumn(
            "came_from",
            lag("zone_id").over(Window.partitionBy("user_id").orderBy("day")),
        )
        .withColumn("moved", expr("int(zone_id IS DISTINCT FROM came_from)"))
        .selectExpr(
            "day",
            "stack(2, zone_id, moved, 0, came_from, 0, moved) AS (zone_id, arrivals, departures)",
        )
        .filter("zone_id IS NOT NULL")
        .groupBy("zone_id", "day")
        .agg(
            F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
        )
    )
    zone_window = Window.partitionBy("zone_id").orderBy("day")
    last_day = (
        filter_zoned_messages(messages).agg(to_date(F.max("event_time"))).scalar()
    )
    return (
        changes.withColumns(
            {
                "users": F.sum(col("arrivals") - col("departures")).over(zone_window),
                "until": date_sub(lead("day").over(zone_window), 1),
            }
        )
        .withColumn("until", coalesce("until", last_day))
        .withColumn("days_on", explode(sequence(lit(0), datediff("until", "day"))))
        .selectExpr(
            "zone_id",
            "date_add(day, days_on) AS day",
            "users",
            "IF(days_on = 0, arrivals, 0) AS arrivals",
            "IF(days_on = 0, departures, 0) AS departures",
        )
        .filter("users > 0 OR departures > 0")
    )


def zone_activity_spikes(
    daily_activity: DataFrame,
    lookback_days: int = 28,
    factor: int = 3,
    min_events: int = 5,
) -> DataFrame:
    """Detect days when a zone's count for an event type is at least ``factor`` times its trailing daily mean.

    Days with fewer than ``min_events`` events or an incomplete lookback window are excluded.
    """
    daily_counts = stage(
        daily_activity.groupBy("zone_id", "event_type", "day").agg(
            F.sum("events").alias("events")
        )
    )
    lookback_window = (
        Window.partitionBy("zone_id", "event_type")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    first_day = lit(daily_counts.agg(F.min("day")).first()[0])
    return (
        daily_counts.filter("zone_id IS NOT NULL")
        .withColumn(
            "previous_events", coalesce(F.sum("events").over(lookback_window), lit(0))
        )
        .filter(col("events") >= min_events)
        .filter(col("events") * lookback_days >= col("previous_events") * factor)
        .filter(datediff("day", first_day) >= lookback_days)
    )


def registration_cohorts(daily_activity: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the zone and month of each user's first message."""
    cohort = when(
        col("event_type") == REGISTRATION,
        struct(col("zone_id"), col("month").alias("cohort_month")),
    )
    months_since = months_between("month", "cohort.cohort_month").cast("int")
    return (
        daily_activity.select(
            "user_id", "event_type", "zone_id", month_start("day").alias("month")
        )
        .groupBy("user_id", "month")
        .agg(F.max(cohort).alias("cohort"))
        .withColumn("cohort", F.max("cohort").over(Window.partitionBy("user_id")))
        .select("cohort.*", months_since.alias("months_since"))
        .filter("months_since >= 0")
        .groupBy("zone_id", "cohort_month", "months_since")
        .agg(count("*").alias("active_users"))
        # Every user is active in their registration month, so the maximum active count is the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("zone_id", "cohort_month")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def zone_top_channels(
    messages: DataFrame, memberships: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each zone's top channels by member count, with the zone's share of each channel's geolocated members."""
    member_counts = (
        salted_join(memberships, get_latest_zones(messages), ["user_id"])
        .groupBy("zone_id", "channel_id")
        .agg(count("*").alias("members"))
        .withColumn(
            "local_share",
            col("members") / F.sum("members").over(Window.partitionBy("channel_id")),
        )
    )
    top_channels = top_per_key(
        member_counts, ["zone_id"], [desc("members"), "channel_id"], top_n
    )
    return top_channels.select(
        "zone_id", "rank", "channel_id", "members", "local_share"
    )
