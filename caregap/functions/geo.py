"""Web Mercator projection and great-circle distances. Angles are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    atan2,
    coalesce,
    cos,
    degrees,
    greatest,
    lit,
    log,
    radians,
    sin,
    sinh,
    sqrt,
    tan,
)

MERCATOR_RADIUS_M = 6_378_137.0
EARTH_RADIUS_KM = 6_371.0


def mercator_x(lon: Column) -> Column:
    """Project longitude to Web Mercator x, in meters east of the prime meridian."""
    return radians(lon) * MERCATOR_RADIUS_M


def mercator_y(lat: Column) -> Column:
    """Project latitude to Web Mercator y, in meters north of the equator."""
    return log(tan(radians(lat) / 2 + math.pi / 4)) * MERCATOR_RADIUS_M


def longitude(x: Column) -> Column:
    """Convert Web Mercator x to longitude; the inverse of :func:`mercator_x`."""
    return degrees(x / MERCATOR_RADIUS_M)


def latitude(y: Column) -> Column:
    """Convert Web Mercator y to latitude; the inverse of :func:`mercator_y`."""
    return degrees(atan(sinh(y / MERCATOR_RADIUS_M)))


def is_valid_location(lon: Column, lat: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the sentinel for unknown. Never null."""
    in_range = lon.between(-180, 180) & lat.between(-90, 90)
    return coalesce(in_range & ((lon != 0) | (lat != 0)), lit(False))


def to_unit_vector(lon: Column, lat: Column) -> dict[str, Column]:
    """Convert coordinates to ``x``, ``y`` and ``z`` on the unit sphere.

    This avoids discontinuities at the antimeridian and the poles.
    """
    lon, lat = radians(lon), radians(lat)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def haversine_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Return the haversine distance between two points, in kilometers."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    half_angle = atan2(sqrt(haversine), sqrt(greatest(1 - haversine, lit(0.0))))
    return half_angle * (2 * EARTH_RADIUS_KM)
