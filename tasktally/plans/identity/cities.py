"""Impute missing user cities from coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.geo import AXES
from tasktally.operators.joins import salted_join
from tasktally.operators.locations import get_geolocated_users
from tasktally.operators.neighbours import nearest_neighbours
from tasktally.sources.tables import read_users

NEIGHBOURHOOD_KM = 50.0


def fill_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the city of the nearest user within 50 km for null-city users, whom city reports omit."""
    geolocated = get_geolocated_users(read_users(spark, data_dir))
    users_without_city = geolocated.filter(F.col("city").isNull()).select(
        "user_id", *AXES
    )
    # Pack the city into the id struct to avoid a potentially skewed join on the neighbour id.
    candidates = geolocated.filter(F.col("city") != "").withColumn(
        "id", F.struct("user_id", "city")
    )
    nearest = nearest_neighbours(users_without_city, candidates, NEIGHBOURHOOD_KM)
    return salted_join(users_without_city, nearest, AXES, ["user_id"]).select(
        "user_id",
        F.col("neighbour_id.user_id").alias("neighbour_id"),
        "neighbour_id.city",
        "distance_km",
    )
