"""Coordinate and distance functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(max_latitude: int = 90) -> Column:
    """Check whether latitude and longitude are in range. Null and NaN are never valid."""
    return expr(f"abs(latitude) <= {max_latitude} AND abs(longitude) <= 180")


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine great-circle distance between two points, given their coordinate column names."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return expr(f"{2 * EARTH_RADIUS_KM}d * asin(sqrt(least({haversine}, 1)))")


def to_ecef(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Convert coordinates to an Earth-centred, Earth-fixed (ECEF) struct of x, y and z, in km.

    A grid over these coordinates needs no special case at the poles or at the antimeridian.
    """
    axis_distance = f"{EARTH_RADIUS_KM}d * cos(radians({latitude}))"
    return expr(f"""named_struct(
        'x', {axis_distance} * cos(radians({longitude})),
        'y', {axis_distance} * sin(radians({longitude})),
        'z', {EARTH_RADIUS_KM}d * sin(radians({latitude})))""")


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length, in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
