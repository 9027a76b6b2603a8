"""Count nearby point pairs without enumerating every pair in dense regions.

Points are grouped into micro-clusters (the ``clump`` column) by grid cell and label. When all pairs between two
micro-clusters fall in the same distance band, their count is derived from the micro-cluster sizes. Individual points
are compared only when the distance range crosses a band boundary or the labels differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, sqrt, struct, when

from waymark.functions.columns import add_side_suffix, sum_of
from waymark.functions.geo import AXES
from waymark.operators.proximity import (
    MARGIN_KM,
    grid_cell_indices,
    distance_join,
    with_cartesian_coordinates,
    pair_distance_km,
)
from waymark.operators.skew import block_join
from waymark.sources.scratch import stage

CELLS_PER_RADIUS = 8


def smallest_radius(distance_km: Column, radii_m: Sequence[int]) -> Column:
    """Return the smallest radius in ``radii_m`` that covers ``distance_km``, or null if none does."""
    return coalesce(
        *(when(distance_km <= radius / 1000, radius) for radius in sorted(radii_m))
    )


def count_close_pairs(
    points: DataFrame, radii_m: Sequence[int], on: Sequence[str] = ()
) -> DataFrame:
    """Return exact ``pairs`` counts grouped by the ``on`` columns, ``label`` and smallest covering radius ``from_m``.

    ``points`` needs ``id``, ``label``, ``lat`` and ``lon``. Only points with matching ``on`` values are paired, and
    each pair takes the label of the point with the smaller id.
    """
    cell_size_km = max(min(radii_m), 1) / 1000 / CELLS_PER_RADIUS
    points = stage(
        with_cartesian_coordinates(points).withColumn(
            "clump",
            struct("label", array(*grid_cell_indices(cell_size_km)).alias("cube")),
        )
    )
    # Upper bound on a point's distance to its micro-cluster's anchor. The factor allows for chord-to-arc conversion.
    extent = (
        sqrt(sum_of(F.pow(F.max(axis) - F.min(axis), 2.0) for axis in AXES)) * 1.1
        + MARGIN_KM
    )
    micro_clusters = stage(
        points.groupBy(*on, "clump")
        .agg(
            F.min(struct("lat", "lon")).alias("anchor"),
            extent.alias("extent"),
            count("*").alias("size"),
        )
        .select(*on, "clump", "anchor.*", "extent", "size")
    )
    distance = col("distance_km")
    max_error = col("extent_left") + col("extent_right")
    min_band = smallest_radius(distance - max_error, radii_m)
    max_band = smallest_radius(distance + max_error, radii_m)
    is_ambiguous = ~(
        min_band.eqNullSafe(max_band) & expr("clump_left.label <=> clump_right.label")
    )
    pair_count = expr(
        "IF(clump_left = clump_right, size_left * (size_left - 1) DIV 2, size_left * size_right)"
    )
    coarse_counts = stage(
        distance_join(
            micro_clusters, micro_clusters, max(radii_m) / 1000 + 4 * cell_size_km, on
        )
        .filter((col("clump_left") <= col("clump_right")) & min_band.isNotNull())
        .withColumns(
            {
                "from_m": min_band,
                "cut": when(is_ambiguous, struct("clump_left", "clump_right")),
            }
        )
        .groupBy(*on, "clump_left.label", "from_m", "cut")
        .agg(F.sum(pair_count).alias("pairs"))
    )

    members = points.drop(*AXES)
    ambiguous_pairs = coarse_counts.filter("cut IS NOT NULL").select(*on, "cut.*")
    left_members = block_join(
        add_side_suffix(members, "left", on), ambiguous_pairs, [*on, "clump_left"]
    )
    point_pairs = (
        block_join(
            add_side_suffix(members, "right", on), left_members, [*on, "clump_right"]
        )
        .filter("clump_left != clump_right OR id_left < id_right")
        .withColumn("from_m", smallest_radius(pair_distance_km(), radii_m))
        .filter("from_m IS NOT NULL")
        .selectExpr(
            *on,
            "IF(id_left < id_right, label_left, label_right) AS label",
            "from_m",
            "1L AS pairs"
        )
    )
    resolved_counts = coarse_counts.filter("cut IS NULL").drop("cut")
    return (
        resolved_counts.unionByName(point_pairs)
        .groupBy(*on, "label", "from_m")
        .agg(F.sum("pairs").alias("pairs"))
    )
