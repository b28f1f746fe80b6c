"""Coordinate and distance calculations on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are within their valid ranges."""
    return F.expr(
        "latitude >= -90 AND latitude <= 90 AND longitude >= -180 AND longitude <= 180"
    )


def cartesian_coordinates() -> dict[str, Column]:
    """Return Earth-centred x, y and z in km. A grid on these has no discontinuity at the poles or antimeridian."""
    axis_distance_sql = f"{EARTH_RADIUS_KM} * cos(radians(latitude))"
    return {
        "x": F.expr(f"{axis_distance_sql} * cos(radians(longitude))"),
        "y": F.expr(f"{axis_distance_sql} * sin(radians(longitude))"),
        "z": F.expr(f"{EARTH_RADIUS_KM} * sin(radians(latitude))"),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def distance_km(*coordinates: Column | str) -> Column:
    """Return the great-circle distance between two latitude/longitude pairs using the haversine formula."""
    lat1, lon1, lat2, lon2 = (
        F.expr(c) if isinstance(c, str) else c for c in coordinates
    )
    lat_term = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    lon_term = F.sin(F.radians(lon2 - lon1) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
