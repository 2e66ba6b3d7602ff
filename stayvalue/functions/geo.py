"""Coordinates and distances on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayvalue.functions.parsing import as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lon: Column | str = "lon", lat: Column | str = "lat") -> Column:
    """Check that longitude and latitude are in range. Never true for null or NaN."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def distance_km(
    lon_a: Column | str, lat_a: Column | str, lon_b: Column | str, lat_b: Column | str
) -> Column:
    """Return the great-circle distance using the haversine formula, which stays accurate for nearby points."""

    def haversine(start: Column | str, end: Column | str) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    hav_angle = haversine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * haversine(lon_a, lon_b)
    return F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle))) * (
        2 * EARTH_RADIUS_KM
    )


def cartesian_km(
    lon: Column | str = "lon", lat: Column | str = "lat"
) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``. A grid on these is continuous at the poles and the antimeridian."""
    axis_distance = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": F.sin(F.radians(lat)) * EARTH_RADIUS_KM,
    }
