"""Parse and validate users' geographic coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktally.functions.arrays import evaluate_once
from tasktally.functions.geo import parse_degrees, unit_vector


def with_coordinates(users: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lng`` in degrees. Both are null if either is missing or invalid."""
    coords = F.struct(
        parse_degrees("geo_lat", 90).alias("lat"),
        parse_degrees("geo_lng", 180).alias("lng"),
    )
    lat = F.col("_place.lat")
    lng = F.col("_place.lng")
    validated = {
        "lat": F.when(lng.isNotNull(), lat),
        "lng": F.when(lat.isNotNull(), lng),
    }
    return (
        users.withColumn("_place", evaluate_once(coords))
        .withColumns(validated)
        .drop("_place")
    )


def get_geolocated_users(users: DataFrame) -> DataFrame:
    """Return users with valid coordinates, adding their unit-sphere position ``x``, ``y``, ``z``."""
    geolocated = with_coordinates(users).filter(F.col("lat").isNotNull())
    return geolocated.withColumns(unit_vector("lat", "lng"))
