"""Publish k-anonymous message counts by location and time period."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_trunc,
    floor,
    lit,
    to_date,
    when,
)

from waymark.functions.geo import is_valid_coordinate
from waymark.operators.skew import salted_join
from waymark.sources.scratch import stage
from waymark.sources.snapshots import read_enriched, write_snapshot

MIN_USERS = 5
# (cells per degree, period), from finest to coarsest. Each resolution must evenly divide the previous one.
GENERALISATION_LEVELS = ((64, "day"), (64, "month"), (8, "month"), (1, "month"))
GROUP_KEYS = ["period_start", "lat_cell", "lon_cell"]


def build_k_anonymous_groups(
    messages: DataFrame, min_users: int = MIN_USERS
) -> DataFrame:
    """Return message and user counts per released group, plus one ``level`` 0 row for all suppressed messages.

    Each level groups the messages not released at a finer level and releases groups with enough distinct users.
    Messages are pre-aggregated to one row per user and group, and each level rolls up the remainder further.
    """
    resolution = GENERALISATION_LEVELS[0][0]
    has_valid_coords = is_valid_coordinate("lat_msg", "lon_msg")
    cell_cols = (
        when(has_valid_coords, floor(col(f"{axis}_msg") * resolution)).alias(
            f"{axis}_cell"
        )
        for axis in ("lat", "lon")
    )
    remaining = messages.select(
        col("event_time").alias("period_start"),
        *cell_cols,
        "user_id",
        lit(1).alias("messages"),
    )
    total = coalesce(F.sum("messages"), lit(0)).alias("messages")
    released = []
    for level, (level_resolution, period) in enumerate(GENERALISATION_LEVELS, 1):
        cell_cols = (
            floor(col(name) / (resolution // level_resolution)).cast("int").alias(name)
            for name in GROUP_KEYS[1:]
        )
        period_start = to_date(date_trunc(period, "period_start")).alias("period_start")
        per_user = stage(
            remaining.groupBy(period_start, *cell_cols, "user_id").agg(total)
        )
        groups = (
            per_user.filter("lat_cell IS NOT NULL")
            .groupBy(*GROUP_KEYS)
            .agg(total, count("*").alias("users"))
        )
        released.append(
            stage(
                groups.filter(col("users") >= min_users).select(
                    lit(level).alias("level"), "*"
                )
            )
        )
        remaining, resolution = (
            salted_join(
                per_user, released[-1].select(*GROUP_KEYS), GROUP_KEYS, "left_anti"
            ),
            level_resolution,
        )
    suppressed = remaining.agg(
        lit(0).alias("level"), total, count_distinct("user_id").alias("users")
    )
    return reduce(DataFrame.union, released).unionByName(
        suppressed, allowMissingColumns=True
    )


def release_locations(
    spark: SparkSession,
    enriched_path: str,
    output_path: str,
    min_users: int = MIN_USERS,
) -> DataFrame:
    """Publish message counts by grid cell and period, without IDs, text or exact coordinates.

    Overwrites any previous release. The returned report also includes the row of suppressed totals.
    """
    groups = build_k_anonymous_groups(read_enriched(spark, enriched_path), min_users)
    return write_snapshot(groups.filter("level > 0"), output_path).union(
        groups.filter("level = 0")
    )
