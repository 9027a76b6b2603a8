"""Geometry on a spherical Earth. Coordinates are in degrees and distances are in kilometers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, nanvl, radians, sin, sqrt

from waymark.functions.columns import ColumnOrName, all_of, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the great-circle distance. Return null for a null coordinate and NaN for a non-finite one."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))

    def hav(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) * 0.5), 2.0)

    h = hav(lat2 - lat1) + cos(radians(lat1)) * cos(radians(lat2)) * hav(lon2 - lon1)
    # Floating-point error can push h just below 0, or just above 1 for antipodes. Rounding then clamps it.
    return nanvl(asin(sqrt(h)), asin(F.round(h))) * (2 * EARTH_RADIUS_KM)


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return all_of(F.abs(value) < math.inf for value in values)


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    return as_column(lat).between(-90.0, 90.0) & as_column(lon).between(-180.0, 180.0)


def cartesian_km(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centered ``x``, ``y`` and ``z``, which avoids edge cases at the poles and the date line."""
    phi, lam = radians(lat), radians(lon)
    xy_radius = cos(phi) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * cos(lam),
        "y": xy_radius * sin(lam),
        "z": sin(phi) * EARTH_RADIUS_KM,
    }


def chord_km(arc_km: float) -> float:
    """Return the chord length of a great-circle arc."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
