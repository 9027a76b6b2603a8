"""User mobility analytics derived from time-ordered enriched messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lead,
    row_number,
    size,
    sqrt,
    var_pop,
    when,
)

from waymark.functions.clock import month_start, seconds_between
from waymark.functions.columns import sum_of
from waymark.functions.geo import cartesian_km, haversine_km, is_finite
from waymark.marts.enrichment import MESSAGE_ORDER
from waymark.marts.users import (
    MIN_HOME_DAYS,
    STAY_KEYS,
    find_visit_starts,
    infer_home_city,
    assign_stay_runs,
)
from waymark.operators.ranking import cumulative_histogram, percentile_of
from waymark.operators.skew import salted_join
from waymark.operators.timeline import number_runs, with_previous
from waymark.sources.scratch import stage

# A jump is flagged as impossible travel when it exceeds both the distance and speed thresholds.
MIN_JUMP_KM = 100.0
MAX_SPEED_KMH = 1000.0


def home_city_history(messages: DataFrame, min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Build an SCD Type 2 history of each user's home city.

    Each record is valid from the day its stay reaches ``min_days`` until the next home city takes effect.
    """
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    return (
        assign_stay_runs(messages)
        .withColumn(
            "day_no", row_number().over(Window.partitionBy(*STAY_KEYS).orderBy("day"))
        )
        .filter((col("day_no") == min_days) & col("city_id").isNotNull())
        .groupBy("user_id", col("day").alias("valid_from"))
        .agg(F.min("city_id").alias("home_city_id"))
        .withColumn("former_home", lag("home_city_id").over(user_window))
        .filter("home_city_id IS DISTINCT FROM former_home")
        .select(
            "user_id",
            "valid_from",
            lead("valid_from").over(user_window).alias("valid_to"),
            "home_city_id",
        )
    )


def city_flows(messages: DataFrame) -> DataFrame:
    """Build a monthly origin-destination matrix with move counts, distinct users and the exact median time gap."""
    flow_keys = ["month_start", "from_city_id", "to_city_id"]
    moves = stage(
        with_previous(
            stage(find_visit_starts(messages)), "user_id", MESSAGE_ORDER, ["city_id"]
        )
        .filter("previous.city_id != city_id")
        .select(
            month_start("event_time").alias("month_start"),
            col("previous.city_id").alias("from_city_id"),
            col("city_id").alias("to_city_id"),
            "user_id",
            seconds_between("departed_at", "event_time").alias("gap"),
        )
    )
    counts = moves.groupBy(*flow_keys).agg(
        count("gap").alias("moves"), count_distinct("user_id").alias("users")
    )
    gaps = cumulative_histogram(moves, flow_keys, "gap").groupBy(*flow_keys)
    return counts.join(
        gaps.agg(percentile_of("gap", 50).alias("median_gap_seconds")), flow_keys
    )


def travel_routes(messages: DataFrame, max_stops: int = 4) -> DataFrame:
    """Count occurrences and distinct users for each sequence of two to ``max_stops`` consecutively visited cities."""
    stops = (
        find_visit_starts(messages)
        .filter("city_name IS NOT NULL")
        .select("user_id", *MESSAGE_ORDER, "city_name")
    )
    lag_columns = [
        *(f"previous_{offset}" for offset in range(max_stops - 1, 1, -1)),
        "previous",
    ]
    city_columns = [*(f"{column}.city_name" for column in lag_columns), "city_name"]
    route_suffixes = array(
        *(array(*city_columns[-length:]) for length in range(2, max_stops + 1))
    )
    return (
        with_previous(
            stops, "user_id", MESSAGE_ORDER, ["city_name"], depth=max_stops - 1
        )
        .select("user_id", explode(route_suffixes).alias("route"))
        .filter("route[0] IS NOT NULL")
        .groupBy("route")
        .agg(
            size("route").alias("stops"),
            count("*").alias("occurrences"),
            count_distinct("user_id").alias("users"),
        )
    )


def user_trips(messages: DataFrame) -> DataFrame:
    """Return one row per trip: a run of consecutive messages sent from outside a user's known home city."""
    home_cities = (
        infer_home_city(messages)
        .select("user_id", "home_city_id")
        .filter("home_city_id IS NOT NULL")
    )
    geocoded = messages.filter("city_id IS NOT NULL").select(
        "user_id", *MESSAGE_ORDER, "city_id"
    )
    trajectories = salted_join(geocoded, home_cities, ["user_id"]).withColumn(
        "away", col("city_id") != col("home_city_id")
    )
    # Each run covers one trip and the subsequent period at home.
    runs = number_runs(
        trajectories,
        "user_id",
        MESSAGE_ORDER,
        ["event_time", "away"],
        lambda previous, current: current["away"] & ~previous["away"].eqNullSafe(True),
    )
    return (
        runs.filter("run_no > 0")
        .groupBy("user_id", col("run_no").alias("trip_no"), "home_city_id")
        .agg(
            expr("max(previous.event_time) FILTER (WHERE opens_run)").alias("left_at"),
            F.min("event_time").alias("started_at"),
            expr("max(event_time) FILTER (WHERE away)").alias("ended_at"),
            expr("min(event_time) FILTER (WHERE NOT away)").alias("returned_at"),
            count_if("away").alias("messages"),
            count_distinct(when(col("away"), col("city_id"))).alias("cities"),
        )
    )


def hops(messages: DataFrame) -> DataFrame:
    """Keep messages with finite coordinates and add ``distance_km`` and ``seconds`` since the user's previous one."""
    points = messages.filter(is_finite("lat_msg", "lon_msg"))
    return with_previous(
        points, "user_id", MESSAGE_ORDER, [*MESSAGE_ORDER, "lat_msg", "lon_msg"]
    ).withColumns(
        {
            "distance_km": haversine_km(
                "previous.lat_msg", "previous.lon_msg", "lat_msg", "lon_msg"
            ),
            "seconds": seconds_between("previous.event_time", "event_time"),
        }
    )


def user_mobility(messages: DataFrame) -> DataFrame:
    """Compute each user's path length, longest hop and radius of gyration around their 3D centroid."""
    gyration_radius = sqrt(
        sum_of(var_pop(axis) for axis in cartesian_km("lat_msg", "lon_msg").values())
    )
    is_stationary = (F.min("lat_msg") == F.max("lat_msg")) & (
        F.min("lon_msg") == F.max("lon_msg")
    )
    return (
        hops(messages)
        .fillna({"distance_km": 0.0})
        .groupBy("user_id")
        .agg(
            count("*").alias("points"),
            count_distinct("city_id").alias("cities"),
            F.sum("distance_km").alias("path_km"),
            F.max("distance_km").alias("max_hop_km"),
            when(is_stationary, 0.0).otherwise(gyration_radius).alias("gyration_km"),
        )
    )


def is_impossible_travel(
    min_km: float = MIN_JUMP_KM, max_kmh: float = MAX_SPEED_KMH
) -> Column:
    return (col("distance_km") > min_km) & (
        col("distance_km") * 3600 > col("seconds") * max_kmh
    )


def impossible_travel(
    messages: DataFrame, min_km: float = MIN_JUMP_KM, max_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return messages whose distance and implied speed from the user's previous message exceed the thresholds.

    A single outlier produces two rows: the outbound jump and the return jump.
    """
    return (
        hops(messages)
        .filter(is_impossible_travel(min_km, max_kmh))
        .selectExpr(
            "user_id",
            "message_id",
            "previous.message_id AS previous_message_id",
            "event_time",
            "distance_km",
            "seconds",
        )
    )
