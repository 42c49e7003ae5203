"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def haversine_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km between points in degrees; null if any input is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    half_angle = f"atan2(sqrt({haversine}), sqrt(abs(1 - ({haversine}))))"
    return expr(f"{2 * EARTH_RADIUS_KM} * {half_angle}")


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert a point to x, y and z on the unit sphere, avoiding pole and date line edge cases."""
    return {
        "x": expr(f"cos(radians({lat})) * cos(radians({lng}))"),
        "y": expr(f"cos(radians({lat})) * sin(radians({lng}))"),
        "z": expr(f"sin(radians({lat}))"),
    }
