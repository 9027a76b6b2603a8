"""Distance joins implemented as equi-joins on grid cells.

Space is partitioned into an Earth-centred 3D grid. One side of the join is keyed by its own cell and the other is
replicated to every cell in range, so each nearby pair matches exactly once, including at the poles and the date line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, sqrt, xxhash64

from waymark.functions.columns import add_side_suffix, sum_of
from waymark.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    cartesian_km,
    chord_km,
    haversine_km,
    is_finite,
)
from waymark.operators.skew import block_join

# Well above the floating-point error of a chord. Pairs within this margin of the radius are checked with haversine.
MARGIN_KM = 1e-6


def with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Filter to points with finite ``lat`` and ``lon``, and add ``x``, ``y`` and ``z``."""
    return points.filter(is_finite("lat", "lon")).withColumns(
        cartesian_km("lat", "lon")
    )


def max_chord_km(radius_km: float) -> float:
    """Return an upper bound on the chord length between points within a great-circle distance of ``radius_km``."""
    if not radius_km >= 0:
        raise ValueError(f"the radius must be zero or more, not {radius_km}")
    return chord_km(radius_km) + MARGIN_KM


def grid_cell_indices(cell_size_km: float) -> list[Column]:
    return [floor(col(axis) / cell_size_km) for axis in AXES]


def with_grid_cell(points: DataFrame, cell_size_km: float) -> DataFrame:
    """Add ``cell``, a hash of the grid indices. A single numeric key sorts fast, and collisions only add candidates."""
    return points.withColumn("cell", xxhash64(*grid_cell_indices(cell_size_km)))


def explode_to_neighbouring_cells(
    points: DataFrame, cell_size_km: float, max_chord: float
) -> DataFrame:
    """Replicate each point to every ``cell`` that may contain a surface point within ``max_chord`` km."""
    exploded = points
    for axis in AXES:
        # The offset along each axis is bounded by the local slope of the surface plus a curvature term.
        slope = f"sqrt(abs(1 - pow({axis} / {EARTH_RADIUS_KM}D, 2)))"
        offset = f"({max_chord}D * {slope} + {max_chord**2 / (2 * EARTH_RADIUS_KM) + MARGIN_KM}D)"
        cells = f"sequence(floor(({axis} - {offset}) / {cell_size_km}D), floor(({axis} + {offset}) / {cell_size_km}D))"
        exploded = exploded.selectExpr("*", f"explode({cells}) AS _cube_{axis}")
    return exploded.select(
        *points.columns, xxhash64(*(f"_cube_{axis}" for axis in AXES)).alias("cell")
    )


def pair_distance_km() -> Column:
    return haversine_km("lat_left", "lon_left", "lat_right", "lon_right")


def pair_is_within(radius_km: float) -> Column:
    """Check ``pair_distance_km() <= radius_km``, evaluating haversine only for pairs near the threshold."""
    deltas = [col(f"{axis}_left") - col(f"{axis}_right") for axis in AXES]
    chord = sqrt(sum_of(delta * delta for delta in deltas))
    limit = chord_km(radius_km)
    return (chord <= limit + MARGIN_KM) & (
        (chord < limit - MARGIN_KM) | (pair_distance_km() <= radius_km)
    )


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points, aliased ``low_x`` to ``high_z``."""
    return [
        agg(axis).alias(f"{name}_{axis}")
        for name, agg in (("low", F.min), ("high", F.max))
        for axis in AXES
    ]


def box_distances(side: str) -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distance from the point on ``side`` to a bounding box."""
    offsets = [
        (
            col(f"low_{axis}") - col(f"{axis}_{side}"),
            col(f"{axis}_{side}") - col(f"high_{axis}"),
        )
        for axis in AXES
    ]
    min_squared = sum_of(
        F.pow(greatest(below, above, lit(0.0)), 2.0) for below, above in offsets
    )
    max_squared = sum_of(F.pow(least(below, above), 2.0) for below, above in offsets)
    return sqrt(min_squared), sqrt(max_squared)


def distance_join(
    left: DataFrame, right: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join left and right rows that are at most ``radius_km`` apart and match on the ``on`` columns.

    Both sides need ``lat`` and ``lon``. The result has their columns, suffixed by side, and ``distance_km``.
    ``on`` is part of the join key, so rows with different values are never compared.
    """
    max_chord = max_chord_km(radius_km)
    cell_size_km = 2 * max_chord
    join_keys = ["cell", *on]
    right_cells = add_side_suffix(
        with_grid_cell(with_cartesian_coordinates(right), cell_size_km),
        "right",
        join_keys,
    )
    left_cells = add_side_suffix(
        explode_to_neighbouring_cells(
            with_cartesian_coordinates(left), cell_size_km, max_chord
        ),
        "left",
        join_keys,
    )
    return (
        block_join(right_cells, left_cells, join_keys)
        .filter(pair_is_within(radius_km))
        .withColumn("distance_km", pair_distance_km())
        .drop(
            "cell", *(f"{axis}_{side}" for axis in AXES for side in ("left", "right"))
        )
    )
