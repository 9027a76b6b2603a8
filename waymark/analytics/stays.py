"""Stay point detection on user trajectories built from geotagged messages.

Where a group of messages ends depends on its first point, so a trajectory cannot be split arbitrarily. However, a long
time gap or a step of more than twice the radius always ends a group, and these boundaries split trajectories into
independent segments. Most segments are either too short for a stay or remain within the radius of their first point
and form a single group, regardless of message count. Only segments that may exceed the radius are scanned
sequentially, as a sorted stream.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number, struct
from pyspark.sql.types import LongType, StructField, StructType

from waymark.functions.clock import seconds_between
from waymark.functions.geo import cartesian_km, chord_km, haversine_km, is_finite
from waymark.marts.enrichment import MESSAGE_ORDER
from waymark.operators.kdtree import coordinates
from waymark.operators.proximity import (
    MARGIN_KM,
    bounding_box,
    box_distances,
    with_cartesian_coordinates,
)
from waymark.operators.skew import salted_join
from waymark.operators.timeline import number_runs
from waymark.sources.scratch import stage

_RUN_KEYS = ["user_id", "run_no"]


def detect_stay_points(
    messages: DataFrame,
    radius_km: float = 0.2,
    min_seconds: int = 1200,
    max_gap_seconds: int = 86_400,
) -> DataFrame:
    """Return each user's numbered stays with anchor position and city, start and end times, and message count.

    A message joins the current group if it is within ``radius_km`` of the group's first message (the anchor) and
    within ``max_gap_seconds`` of the previous message. Otherwise it starts a new group. A group lasting at least
    ``min_seconds`` is a stay. Messages without finite coordinates are ignored.
    """
    if radius_km < 0 or min_seconds <= 0:
        raise ValueError(
            "a stay needs a radius of zero or more and a positive duration"
        )

    def is_segment_start(previous: Column, current: Column) -> Column:
        step_km = haversine_km(
            previous["lat"], previous["lon"], current["lat"], current["lon"]
        )
        gap_seconds = seconds_between(previous["event_time"], current["event_time"])
        return (
            previous.isNull()
            | (gap_seconds > max_gap_seconds)
            | (step_km > 2 * radius_km + MARGIN_KM)
        )

    points = messages.selectExpr(
        "user_id", *MESSAGE_ORDER, "lat_msg AS lat", "lon_msg AS lon", "city_id"
    )
    points = points.filter(is_finite("lat", "lon"))
    segmented_points = number_runs(
        points, "user_id", MESSAGE_ORDER, ["event_time", "lat", "lon"], is_segment_start
    )
    trajectories = with_cartesian_coordinates(stage(segmented_points.drop("previous")))
    agg_exprs = [
        F.min(struct(*MESSAGE_ORDER, "lat", "lon", "city_id")).alias("anchor"),
        F.max("event_time").alias("ended_at"),
        count("*").alias("messages"),
    ]
    meets_min_duration = seconds_between("anchor.event_time", "ended_at") >= min_seconds
    segments = stage(
        trajectories.groupBy(*_RUN_KEYS)
        .agg(*agg_exprs, *bounding_box())
        .filter(meets_min_duration)
        .withColumns(
            {
                f"{axis}_anchor": value
                for axis, value in cartesian_km("anchor.lat", "anchor.lon").items()
            }
        )
        .withColumn("wanders", box_distances("anchor")[1] > chord_km(radius_km))
        .select(*_RUN_KEYS, "anchor", "ended_at", "messages", "wanders")
    )
    points_to_scan = salted_join(
        trajectories,
        segments.filter("wanders").select(*_RUN_KEYS),
        _RUN_KEYS,
        "left_semi",
    )
    groups = (
        _assign_group_numbers(points_to_scan, radius_km)
        .groupBy(*_RUN_KEYS, "group_no")
        .agg(*agg_exprs)
        .filter(meets_min_duration)
    )
    # Stays have a minimum duration and never overlap, so the data's time range bounds each user's window partition.
    stay_no = row_number().over(
        Window.partitionBy("user_id").orderBy("anchor.event_time")
    )
    stays = (
        segments.filter("NOT wanders")
        .drop("wanders")
        .unionByName(groups.drop("group_no"))
    )
    return stays.withColumn("stay_no", stay_no.cast("long")).selectExpr(
        *("user_id", "stay_no", "anchor.lat", "anchor.lon", "anchor.city_id"),
        *("anchor.event_time AS started_at", "ended_at", "messages"),
    )


def _assign_group_numbers(trajectories: DataFrame, radius_km: float) -> DataFrame:
    """Add ``group_no``, numbered within each segment. A task keeps only one batch and the current anchor in memory."""
    max_chord_km = chord_km(radius_km)

    def scan_partition(batches):
        anchor, group_no = None, 0
        for batch in batches:
            group_numbers = []
            for is_segment_start, point in zip(
                batch["opens_run"].to_pylist(), coordinates(batch).tolist()
            ):
                if is_segment_start or math.dist(anchor, point) > max_chord_km:
                    anchor = point
                    group_no = 0 if is_segment_start else group_no + 1
                group_numbers.append(group_no)
            yield batch.append_column("group_no", pa.array(group_numbers, pa.int64()))

    sorted_points = trajectories.repartition(*_RUN_KEYS).sortWithinPartitions(
        *_RUN_KEYS, *MESSAGE_ORDER
    )
    return sorted_points.mapInArrow(
        scan_partition,
        StructType([*trajectories.schema, StructField("group_no", LongType())]),
    )
