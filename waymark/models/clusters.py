"""K-means clustering for zone centres and user segments."""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    expr,
    lit,
    log1p,
    stddev_pop,
)

from waymark.functions.columns import sum_of
from waymark.functions.geo import cartesian_km
from waymark.marts.zones import sum_activity
from waymark.models.learning import fit_k_means
from waymark.operators.geocoding import with_nearest_city
from waymark.sources.events import TYPE_COUNTERS
from waymark.sources.scratch import stage


def learned_zone_centres(
    positions: DataFrame, cities: DataFrame, k: int = 60, max_km: float = 500.0
) -> DataFrame:
    """Fit up to ``k`` centres to user positions, returning each with its user count and sum of squared distances.

    Users farther than ``max_km`` from every city are excluded, so that outliers don't form their own clusters.
    """
    geocoded = with_nearest_city(positions.select("user_id", "lat", "lon"), cities)
    points = (
        stage(geocoded)
        .where(F.col("distance_km") <= max_km)
        .select("user_id", "lat", "lon")
    )
    # Round to six decimals (about 0.1 m) to remove floating-point noise from the summation order across tasks.
    centre_coords = sorted(
        (
            round(math.degrees(math.atan2(z, math.hypot(x, y))), 6),
            round(math.degrees(math.atan2(y, x)), 6),
        )
        for x, y, z in fit_k_means(
            points, "user_id", list(cartesian_km("lat", "lon").values()), k
        )
    )
    centres_pdf = pd.DataFrame(
        [(centre_id, *centre) for centre_id, centre in enumerate(centre_coords, 1)],
        columns=["id", "lat", "lng"],
    )
    centres = positions.sparkSession.createDataFrame(
        centres_pdf, "city_id int, lat double, lng double"
    )
    centres_as_cities = centres.selectExpr(
        "*", "string(NULL) AS city_name", "string(NULL) AS timezone"
    )
    return (
        with_nearest_city(points, centres_as_cities)
        .groupBy("city_id")
        .agg(
            count("*").alias("users"),
            expr("sum(CAST(pow(distance_km, 2) AS decimal(28, 15))) AS squared_km"),
        )
        .join(centres, "city_id")
        .selectExpr(
            "city_id AS centre_id",
            "lat",
            "lng AS lon",
            "users",
            "double(squared_km) AS squared_km",
        )
    )


def user_segments(daily: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's activity counts and one of ``k`` segments, numbered from least to most active.

    The features are the standardised logarithms of the counts.
    """
    counts = stage(
        daily.groupBy("user_id").agg(
            *(
                sum_activity(event_type).alias(name)
                for name, event_type in TYPE_COUNTERS.items()
            ),
            count_distinct("day").alias("active_days"),
            count_distinct("zone_id").alias("zones"),
        )
    )
    log_counts = [log1p(name) for name in counts.columns[1:]]
    moments = counts.agg(
        *(
            array(F.round(avg(col), 9), F.round(stddev_pop(col), 9))
            for col in log_counts
        )
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_counts, moments)
    ]
    centres = sorted(fit_k_means(counts, "user_id", scaled, k), key=sum)
    distances = array(
        *(
            sum_of(F.pow(x - mean, 2.0) for x, mean in zip(scaled, centre))
            for centre in centres
        )
    )
    nearest_segment = expr(
        "int(array_position(distances, array_min(distances))) - 1 AS segment"
    )
    return counts.withColumn("distances", distances.cast("array<double>")).select(
        *counts.columns, nearest_segment
    )
