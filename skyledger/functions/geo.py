"""Geometry on a spherical Earth. A coordinate is a column name or a number, in degrees."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.settings import Box

# The Earth's mean radius.
EARTH_RADIUS_KM = 6371.0

Degrees = str | float


def _coordinate_sql(coordinate: Degrees) -> str:
    return coordinate if isinstance(coordinate, str) else f"({float(coordinate)}d)"


def _finite_sql(*coordinates: str) -> str:
    return f"abs({' + '.join(coordinates)}) < double('inf')"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build the ``haversine_km`` SQL. Rounding can push the half-chord past 1, so it is clamped."""
    return f"""
        CASE WHEN {_finite_sql(lat1, lon1, lat2, lon2)} THEN
            {2 * EARTH_RADIUS_KM}d * asin(sqrt(least(1d, abs(
                pow(sin(radians({lat2} - {lat1}) / 2), 2)
                + cos(radians({lat1})) * cos(radians({lat2}))
                * pow(sin(radians({lon2} - {lon1}) / 2), 2)
            ))))
        END
    """


HAVERSINE_FUNCTION_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION
        haversine_km(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
    RETURNS DOUBLE
    RETURN {haversine_sql("lat1", "lon1", "lat2", "lon2")}
"""


def haversine_km(lat1: Degrees, lon1: Degrees, lat2: Degrees, lon2: Degrees) -> Column:
    """Return the great-circle distance, or null unless all four coordinates are finite."""
    return F.expr(haversine_sql(*map(_coordinate_sql, (lat1, lon1, lat2, lon2))))


def has_position(latitude: str, longitude: str) -> Column:
    """Return true if both coordinates are finite numbers, and false or null otherwise."""
    return F.expr(_finite_sql(latitude, longitude))


def unit_vector(latitude: str, longitude: str) -> tuple[Column, Column, Column]:
    """Convert a point to (x, y, z) on the unit sphere to avoid pole and antimeridian edge cases."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to the Euclidean distance between unit vectors."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def in_box(latitude: str, longitude: str, box: Box) -> Column:
    """Return true inside or on the bounding box. Plain comparisons allow predicate pushdown."""
    in_latitude_range = F.col(latitude).between(box.south, box.north)
    return in_latitude_range & F.col(longitude).between(box.west, box.east)


def in_any_circle(
    latitude: str,
    longitude: str,
    centres: Iterable[tuple[float, float]],
    radius_km: float,
) -> Column:
    """Return true if the point is within ``radius_km`` of any of a few literal centres.

    For a table of centres use ``operators.spatial.radius_join``.
    """
    predicates = (
        haversine_km(latitude, longitude, *centre) <= radius_km for centre in centres
    )
    return reduce(or_, predicates, F.lit(False))
