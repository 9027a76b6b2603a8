"""The user mart: where each user is now, where they have been and where they live.

A single account may send a third of all messages, so messages are never partitioned by user alone. They are first
reduced per hour, day or month, which leaves each user a number of rows that the calendar bounds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    flatten,
    get,
    inline,
    lag,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from waymark.functions.clock import local_time, month_start
from waymark.marts.enrichment import MESSAGE_ORDER
from waymark.operators.ranking import first_per_key
from waymark.operators.timeline import (
    assign_month_slices,
    summarise_runs,
    with_previous,
)
from waymark.sources.schemas import USER_MART, conform_to_schema
from waymark.sources.scratch import stage

# Active days in one city that make it a home.
MIN_HOME_DAYS = 27
STAY_KEYS = ("user_id", "run_no", "city_id", "city_name")


def get_latest_messages(messages: DataFrame) -> DataFrame:
    return first_per_key(messages, ["user_id"], [desc(name) for name in MESSAGE_ORDER])


def get_latest_positions(messages: DataFrame) -> DataFrame:
    """Each user's last known coordinates, zone and time, all taken from their last message."""
    return get_latest_messages(messages).selectExpr(
        "user_id",
        "message_id",
        "event_time",
        "lat_msg AS lat",
        "lon_msg AS lon",
        "city_id AS zone_id",
        "timezone",
    )


def get_latest_zones(messages: DataFrame) -> DataFrame:
    """``user_id`` and ``zone_id`` of the users whose last message lies in a city with an id."""
    return (
        get_latest_positions(messages)
        .select("user_id", "zone_id")
        .filter(col("zone_id").isNotNull())
    )


def get_current_city(messages: DataFrame) -> DataFrame:
    """The city of each user's last message, and the local time at which it was sent."""
    return get_latest_messages(messages).select(
        "user_id",
        col("city_id").alias("act_city"),
        col("city_name").alias("act_city_name"),
        local_time("event_time", "timezone").alias("local_time"),
    )


def is_visit_start(previous_name: Column, name: Column) -> Column:
    """Visits go by city name. A nameless city extends the visit before it, and whatever follows opens a new one."""
    return previous_name.isNull() | coalesce(previous_name != name, lit(False))


def city_visits(messages: DataFrame) -> DataFrame:
    """Each user's travel history as numbered, dated visits: A, A, B, A makes three."""
    visits = summarise_runs(
        messages.select("user_id", *MESSAGE_ORDER, "city_id", "city_name"),
        "user_id",
        MESSAGE_ORDER,
        ["city_id", "city_name"],
        lambda previous, current: is_visit_start(
            previous["city_name"], current["city_name"]
        ),
    )
    return visits.selectExpr(
        *("user_id", "run_no AS visit_no", "first.city_id", "first.city_name"),
        *(
            "first.event_time AS started_at",
            "last.event_time AS ended_at",
            "size AS messages",
        ),
    )


def find_visit_starts(messages: DataFrame) -> DataFrame:
    """The messages that open a visit, with ``departed_at``, the time of the last message of the visit before."""
    trail = messages.select("user_id", *MESSAGE_ORDER, "city_id", "city_name")
    return (
        with_previous(trail, "user_id", MESSAGE_ORDER, ["event_time", "city_name"])
        .filter(is_visit_start(col("previous.city_name"), col("city_name")))
        .select(*trail.columns, col("previous.event_time").alias("departed_at"))
    )


def build_monthly_segments(messages: DataFrame) -> DataFrame:
    """All that the user mart needs of the messages, from one shuffle: a row per user, ``month`` and ``leg``.

    A month is one leg unless it holds a burst, and depends on no other month. ``last`` is the leg's last message,
    ``names`` are its visits as if nothing came before, and ``days`` has each day's last time in every city.
    """
    message = [
        *MESSAGE_ORDER,
        "city_id",
        "city_name",
        *(["timezone"] if "timezone" in messages.columns else []),
    ]
    in_leg = Window.partitionBy("user_id", "leg").orderBy(*MESSAGE_ORDER)
    on_day = Window.partitionBy(
        "user_id", "leg", to_date("event_time"), "city_id", "city_name"
    )
    opens = is_visit_start(lag("city_name").over(in_leg), col("city_name"))
    visits = collect_list(when(col("opens"), struct("step", "city_name")))
    return (
        assign_month_slices(
            messages.select("user_id", *message), "user_id", MESSAGE_ORDER, "leg"
        )
        .withColumns({"step": row_number().over(in_leg), "opens": opens})
        .withColumn("ends_day", row_number().over(on_day.orderBy(desc("step"))) == 1)
        .filter("opens OR ends_day")
        .groupBy("user_id", month_start("event_time").alias("month"), "leg")
        .agg(
            max_by(struct(*message), "step").alias("last"),
            sort_array(visits)["city_name"].alias("names"),
            collect_list(
                when(col("ends_day"), struct("event_time", "city_id", "city_name"))
            ).alias("days"),
        )
    )


def travel_history(messages: DataFrame) -> DataFrame:
    """Per user, the number of visits and the names of the cities visited, in order."""
    return build_travel_history_from_segments(build_monthly_segments(messages))


def build_travel_history_from_segments(legs: DataFrame) -> DataFrame:
    """Only the finished lists of names meet in the user's row. A leg's first visit may continue the one before."""
    came_from = lag("last.city_name").over(
        Window.partitionBy("user_id").orderBy("month", "leg")
    )
    names = when(is_visit_start(came_from, get("names", 0)), col("names"))
    return (
        legs.withColumn("names", names.otherwise(F.slice("names", 2, size("names"))))
        .groupBy("user_id")
        .agg(
            flatten(
                sort_array(collect_list(struct("month", "leg", "names")))["names"]
            ).alias("names")
        )
        .selectExpr(
            "user_id",
            "bigint(size(names)) AS travel_count",
            "array_compact(names) AS travel_array",
        )
    )


def aggregate_daily_presence(messages: DataFrame) -> DataFrame:
    """The cities each user wrote from on each UTC day, with the number of messages and the time of the last."""
    return messages.groupBy(
        "user_id", to_date("event_time").alias("day"), "city_id", "city_name"
    ).agg(count("*").alias("messages"), F.max("event_time").alias("last_time"))


def assign_stay_runs(messages: DataFrame) -> DataFrame:
    """Daily presence with ``run_no``: the user's changes of city up to the end of that day.

    All rows of a day share the number, so a day with a change never extends the stay before it.
    """
    user = Window.partitionBy("user_id")
    came_from = lag("city_id").over(
        user.orderBy("day", "last_time", "city_id", "city_name")
    )
    through_day = user.orderBy("day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        aggregate_daily_presence(messages)
        .withColumn("came_from", came_from)
        .withColumn(
            "run_no", count_if(col("came_from") != col("city_id")).over(through_day)
        )
        .select(*STAY_KEYS, "day")
    )


def city_stays(messages: DataFrame, max_gap_days: int | None = None) -> DataFrame:
    """Every run of a user's active days in one city.

    Silent days don't end a stay, unless ``max_gap_days`` is given: stays are then cut wherever two active days lie
    farther apart than that.
    """
    days, piece = assign_stay_runs(messages), lit(0)
    if max_gap_days is not None:
        in_stay = Window.partitionBy(*STAY_KEYS).orderBy("day")
        days = days.withColumn("gap", datediff("day", lag("day").over(in_stay)))
        piece = count_if(col("gap") > max_gap_days).over(in_stay)
    return (
        days.withColumn("piece", piece)
        .groupBy(*STAY_KEYS, "piece")
        .agg(
            count("*").alias("active_days"),
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
        )
        .drop("piece")
    )


def infer_home_city(
    messages: DataFrame, min_days: int = MIN_HOME_DAYS, max_gap_days: int | None = None
) -> DataFrame:
    """Each user's most recent stay of at least ``min_days`` active days. Users without one get no row."""
    long_stays = city_stays(messages, max_gap_days).filter(
        col("active_days") >= min_days
    )
    return first_per_key(
        long_stays, ["user_id"], [desc("end_day"), "city_id", "city_name"]
    ).selectExpr(
        "user_id",
        "city_id AS home_city_id",
        "city_name AS home_city_name",
        "start_day",
        "end_day",
        "active_days AS days",
    )


def user_mart(
    messages: DataFrame, min_days: int = MIN_HOME_DAYS, max_gap_days: int | None = None
) -> DataFrame:
    """One row per user: current city, local time of the last message, travel history and home city, if any."""
    return build_user_mart_from_segments(
        stage(build_monthly_segments(messages)), min_days, max_gap_days
    )


def build_user_mart_from_segments(
    legs: DataFrame, min_days: int = MIN_HOME_DAYS, max_gap_days: int | None = None
) -> DataFrame:
    """The user mart from stored ``monthly_legs``. Days are unpacked only once they are with their user."""
    days = (
        legs.select("user_id", "days")
        .repartition("user_id")
        .select("user_id", inline("days"))
    )
    profile = get_current_city(legs.select("user_id", "last.*")).join(
        build_travel_history_from_segments(legs), "user_id"
    )
    return conform_to_schema(
        profile.join(infer_home_city(days, min_days, max_gap_days), "user_id", "left"),
        USER_MART,
    )
