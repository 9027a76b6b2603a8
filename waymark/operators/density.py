"""Exact density-based clustering (DBSCAN) that avoids pairwise comparisons in dense regions.

Points are grouped into micro-clusters (the ``clump`` column): either a grid cell small and dense enough that all its
points are core points of one cluster, or a single position. A micro-cluster fully within a point's radius is counted
in aggregate; individual points are compared only on partial overlap. Clusters are then computed as connected
components of micro-clusters rather than of points.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from waymark.functions.columns import add_side_suffix
from waymark.functions.geo import chord_km, is_finite
from waymark.operators.graphs import connected_components
from waymark.operators.proximity import (
    MARGIN_KM,
    bounding_box,
    box_distances,
    grid_cell_indices,
    with_grid_cell,
    explode_to_neighbouring_cells,
    with_cartesian_coordinates,
    pair_is_within,
    max_chord_km,
)
from waymark.operators.skew import block_join, salted_join
from waymark.sources.scratch import stage


def density_clusters(
    points: DataFrame, key: str, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Return ``key``, ``role``, ``cluster_id`` and ``neighbours`` for every point with finite ``lat`` and ``lon``.

    A 'core' point has at least ``min_neighbours`` other points within the radius. Connected core points form a
    cluster, identified by their smallest key. A 'border' point takes the lowest cluster id among its core neighbours.
    All other points are 'noise'.
    """
    if not radius_km > 0:
        raise ValueError(f"the radius must be above zero, not {radius_km}")
    points = stage(points.filter(is_finite("lat", "lon")).select(key, "lat", "lon"))
    cell_size_km = chord_km(radius_km) / 2
    positions = stage(_build_micro_clusters(points, key, cell_size_km, min_neighbours))
    neighbours = stage(
        _find_neighbouring_micro_clusters(positions, radius_km, 4 * cell_size_km)
    )

    neighbour_counts = neighbours.groupBy("lat", "lon", "clump").agg(
        (F.sum("points") - 1).alias("neighbours")
    )
    cores = stage(
        neighbour_counts.filter(col("neighbours") >= min_neighbours)
        .select("clump")
        .distinct()
    )
    edges = neighbours.selectExpr("clump AS src", "other_clump AS dst").distinct()
    edges = edges.join(cores.toDF("src"), "src").join(cores.toDF("dst"), "dst")
    clusters = connected_components(edges).selectExpr("node AS other_clump", "group_id")

    assignments = (
        salted_join(neighbours, clusters, ["other_clump"], "left")
        .groupBy("lat", "lon")
        .agg(
            F.min("group_id").alias("cluster_id"),
            (F.sum("points") - 1).alias("neighbours"),
        )
    )
    role = when(col("neighbours") >= min_neighbours, "core").when(
        col("cluster_id").isNotNull(), "border"
    )
    return salted_join(points, assignments, ["lat", "lon"]).select(
        key, role.otherwise("noise").alias("role"), "cluster_id", "neighbours"
    )


def _build_micro_clusters(
    points: DataFrame, key: str, cell_size_km: float, min_neighbours: int
) -> DataFrame:
    """Return distinct positions with their ``points`` count and ``clump``, the smallest key in their micro-cluster."""
    positions = points.groupBy("lat", "lon").agg(
        count("*").alias("points"), F.min(key).alias("clump")
    )
    positions = with_cartesian_coordinates(positions).withColumn(
        "cell", struct(*grid_cell_indices(cell_size_km))
    )
    dense_cells = (
        positions.groupBy("cell")
        .agg(F.sum("points").alias("in_cell"), F.min("clump").alias("cell_clump"))
        .filter(col("in_cell") > min_neighbours)
    )
    return (
        salted_join(positions, dense_cells, ["cell"], "left")
        .withColumn("clump", coalesce("cell_clump", "clump"))
        .drop("cell", "in_cell", "cell_clump")
    )


def _find_neighbouring_micro_clusters(
    positions: DataFrame, radius_km: float, cell_size_km: float
) -> DataFrame:
    """Count the ``points`` within the radius of each position per micro-cluster (``other_clump``), including its own.

    ``cell_size_km`` must be the micro-cluster cell size times a power of two, so that no micro-cluster spans two
    search cells.
    """
    max_chord = max_chord_km(radius_km)
    micro_clusters = (
        with_grid_cell(positions, cell_size_km)
        .groupBy("cell", col("clump").alias("clump_right"))
        .agg(F.sum("points").alias("points"), *bounding_box())
    )
    min_distance, max_distance = box_distances("left")
    replicated = add_side_suffix(
        explode_to_neighbouring_cells(positions, cell_size_km, max_chord),
        "left",
        ["cell"],
    )
    candidates = salted_join(replicated, micro_clusters, ["cell"]).filter(
        min_distance <= max_chord
    )
    is_contained = max_distance < max_chord - 2 * MARGIN_KM
    group_columns = ["lat_left", "lon_left", "clump_left", "clump_right"]
    partial_overlaps = (
        block_join(
            add_side_suffix(positions, "right"),
            candidates.filter(~is_contained),
            ["clump_right"],
        )
        .filter(pair_is_within(radius_km))
        .groupBy(*group_columns)
        .agg(F.sum("points_right"))
    )
    full_overlaps = candidates.filter(is_contained).select(*group_columns, "points")
    return full_overlaps.union(partial_overlaps).toDF(
        "lat", "lon", "clump", "other_clump", "points"
    )
