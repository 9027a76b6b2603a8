"""Spatial analytics at a finer granularity than zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    timestamp_seconds,
    to_date,
    xxhash64,
)

from waymark.functions.columns import add_side_suffix, ordered_pair
from waymark.functions.geo import is_finite, is_valid_coordinate
from waymark.marts.friends import RADIUS_KM
from waymark.operators import proximity
from waymark.operators.density import density_clusters
from waymark.operators.nearest import find_nearest_sites
from waymark.operators.skew import block_join
from waymark.sources.cities import clean_places
from waymark.sources.scratch import stage


def find_nearest_locality(messages: DataFrame, raw_localities: DataFrame) -> DataFrame:
    """Return the nearest locality and its distance for each message.

    Both are null if there are no valid localities or the message has no finite coordinates.
    """
    localities = clean_places(raw_localities, "locality", "bigint").withColumnRenamed(
        "lng", "lon"
    )
    points = messages.selectExpr(
        "message_id", "user_id", "lat_msg AS lat", "lon_msg AS lon"
    )
    matched = find_nearest_sites(points, localities, ["message_id"]).select(
        "message_id", "user_id", "site.*", "distance_km"
    )
    has_finite_coords = is_finite("lat", "lon")
    unmatched = (
        points
        if localities.filter(has_finite_coords).isEmpty()
        else points.filter(~has_finite_coords)
    )
    return matched.unionByName(unmatched.drop("lat", "lon"), allowMissingColumns=True)


def find_nearest_users(positions: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's ``k`` nearest other users with no distance limit, breaking ties by lowest id."""
    points = positions.select("user_id", "lat", "lon")
    neighbours = find_nearest_sites(points, points, ["user_id"], k + 1).filter(
        "site.user_id != user_id"
    )
    return (
        neighbours.withColumn(
            "rank", row_number().over(Window.partitionBy("user_id").orderBy("rank"))
        )
        .filter(col("rank") <= k)
        .selectExpr("user_id", "rank", "site.user_id AS neighbour_id", "distance_km")
    )


def user_encounters(
    messages: DataFrame, radius_km: float = RADIUS_KM, max_seconds: int = 600
) -> DataFrame:
    """Return encounter counts and times for user pairs with messages within ``radius_km`` and ``max_seconds``.

    Each message is first joined to summaries per user, grid cell and time bucket to find other users nearby in the
    following time window, and then to those users' messages. This avoids self-joining a high-volume user's messages.
    """
    chord_km = proximity.max_chord_km(radius_km)
    # Cells and time buckets are several times the search range to limit replication to two or three rows per message.
    cell_km = 6 * chord_km
    bucket_seconds = 3 * max(max_seconds, 1)
    points = messages.selectExpr(
        "user_id AS user",
        "unix_seconds(event_time) AS second",
        "lat_msg AS lat",
        "lon_msg AS lon",
    )
    point_counts = proximity.with_cartesian_coordinates(
        stage(points.groupBy(*points.columns).count())
    )

    def explode_to_time_buckets(df: DataFrame, lookahead_seconds: int) -> DataFrame:
        first, last = (
            floor((col("second") + offset) / bucket_seconds)
            for offset in (0, lookahead_seconds)
        )
        bucketed = df.withColumn("slot", explode(sequence(first, last)))
        return bucketed.withColumn("cell", xxhash64("cell", "slot")).drop("slot")

    earlier = explode_to_time_buckets(
        proximity.explode_to_neighbouring_cells(point_counts, cell_km, chord_km),
        max_seconds,
    )
    later = explode_to_time_buckets(proximity.with_grid_cell(point_counts, cell_km), 0)
    user_bounds = later.groupBy("cell", col("user").alias("user_right")).agg(
        F.min("second").alias("arrived"),
        F.max("second").alias("gone"),
        *proximity.bounding_box(),
    )
    candidates = (
        block_join(user_bounds, add_side_suffix(earlier, "left", ["cell"]), ["cell"])
        .filter(
            f"gone >= second_left AND arrived <= second_left + {max_seconds} AND user_left != user_right"
        )
        .filter(proximity.box_distances("left")[0] <= chord_km)
    )
    met_at = timestamp_seconds("second_left")
    return (
        candidates.join(
            add_side_suffix(later, "right", ["cell"]).hint("merge"),
            ["cell", "user_right"],
        )
        .filter(
            f"second_right - second_left BETWEEN IF(user_left < user_right, 0, 1) AND {max_seconds}"
        )
        .filter(proximity.pair_is_within(radius_km))
        .select(
            *ordered_pair("user_left", "user_right"),
            met_at.alias("met_at"),
            "count_left",
            "count_right",
        )
        .groupBy("user_left", "user_right")
        .agg(
            F.sum(col("count_left") * col("count_right")).alias("encounters"),
            count_distinct(to_date("met_at")).alias("days"),
            F.min("met_at").alias("first_time"),
            F.max("met_at").alias("last_time"),
        )
    )


def density_tiles(
    messages: DataFrame, cells_per_degree: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Return exact message and distinct user counts per non-empty map tile at each resolution."""
    return (
        messages.filter(is_valid_coordinate("lat_msg", "lon_msg"))
        .withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .groupBy(
            "cells_per_degree",
            expr("int(floor(lat_msg * cells_per_degree)) AS lat_cell"),
            expr("int(floor(lon_msg * cells_per_degree)) AS lon_cell"),
        )
        .agg(count("*").alias("messages"), count_distinct("user_id").alias("users"))
    )


def detect_user_hotspots(
    positions: DataFrame, radius_km: float = RADIUS_KM, min_neighbours: int = 4
) -> DataFrame:
    """Detect arbitrarily shaped user hotspots with density-based clustering, ignoring city boundaries."""
    clusters = density_clusters(positions, "user_id", radius_km, min_neighbours)
    return clusters.withColumnRenamed("cluster_id", "hotspot_id")
