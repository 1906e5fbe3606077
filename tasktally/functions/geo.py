"""Geospatial expressions for coordinates on a sphere.

Distances are computed from 3D Cartesian coordinates, so the antimeridian and the poles need no
special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def parse_degrees(text_col: str, limit: int) -> Column:
    """Parse a string as degrees; null unless it is a plain decimal in ``[-limit, limit]``."""
    raw = F.col(text_col)
    degrees = F.when(raw.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), raw.try_cast("double"))
    # Check the string too: a value just above the limit can round down to it as a double.
    exceeds_limit = raw.rlike(rf"\A-?0*{limit}\.0*[1-9]")
    return F.when((F.abs(degrees) <= limit) & ~exceeds_limit, degrees)


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert to a unit vector: ``x`` (towards lat/lng 0), ``y`` (longitude 90), ``z`` (north).

    Equivalent coordinates, such as longitudes 180 and -180, produce identical values.
    """
    lat_rad = F.radians(lat)
    lng_rad = F.radians(
        F.when(F.abs(lat) == 90, 0).when(F.abs(lng) == 180, 180).otherwise(F.col(lng))
    )
    return {
        "x": F.cos(lat_rad) * F.cos(lng_rad),
        "y": F.cos(lat_rad) * F.sin(lng_rad),
        "z": F.sin(lat_rad),
    }


def squared_length(offsets: Sequence[Column]) -> Column:
    """Return the squared Euclidean norm of a vector."""
    first, *rest = (offset * offset for offset in offsets)
    return sum(rest, first)


def chord_to_great_circle_km(chord_length: Column) -> Column:
    """Convert the chord length between two unit vectors to great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord_length / 2, F.lit(1.0)))
