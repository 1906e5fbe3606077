"""Completion metrics by user location and company."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasktally.functions.rates import completion_rate, sums
from tasktally.operators.activity import count_todos_by_owner
from tasktally.operators.locations import with_coordinates
from tasktally.sources.tables import read_activity, read_todos, read_users

TOP_USERS = 3


def completion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate owners, todos and completion rate by city, by company, by both, and overall."""
    by_city = F.grouping("city") == 0
    by_company = F.grouping("company_name") == 0
    has_null_key = (by_city & F.col("city").isNull()) | (
        by_company & F.col("company_name").isNull()
    )
    grain = (
        F.when(has_null_key, None)
        .when(by_city & by_company, "city_company")
        .when(by_city, "city")
        .when(by_company, "company")
        .otherwise("all")
    )
    count_columns = ("total_todos", "completed_todos")
    return (
        read_activity(spark, data_dir)
        .cube("city", "company_name")
        .agg(
            grain.alias("grain"),
            F.count("user_id").alias("total_users"),
            *sums(*count_columns),
        )
        .filter(F.col("grain").isNotNull())
        .select("grain", "city", "company_name", "total_users", *count_columns)
        .withColumn("completion_rate", completion_rate())
    )


def top_users_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three users by todo count in each city, with their share of its todos.

    Spark applies the rank limit before the shuffle, so a large city shuffles three rows per task.
    """
    activity = read_activity(spark, data_dir).withColumnRenamed(
        "total_todos", "todo_count"
    )
    activity = activity.filter(F.col("city").isNotNull() & (F.col("todo_count") > 0))
    rank_window = Window.partitionBy("city").orderBy(F.desc("todo_count"), "user_id")
    city_totals = activity.groupBy("city").agg(F.sum("todo_count").alias("city_todos"))
    city_share = (F.col("todo_count") / F.col("city_todos")).alias("city_share")
    return (
        activity.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= TOP_USERS)
        .join(city_totals, "city")
        .select("city", "place", "user_id", "user_name", "todo_count", city_share)
    )


def completion_by_geo_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate owners, todos and completion rate per one-degree grid cell.

    Users without coordinates are grouped into a single null cell.
    """
    cell_columns = [
        F.floor(axis).cast("int").alias(f"{axis}_cell") for axis in ("lat", "lng")
    ]
    return (
        count_todos_by_owner(read_todos(spark, data_dir))
        .join(with_coordinates(read_users(spark, data_dir)), "user_id")
        .groupBy(*cell_columns)
        .agg(F.count("*").alias("total_users"), *sums("total_todos", "completed_todos"))
        .withColumn("completion_rate", F.try_divide("completed_todos", "total_todos"))
    )
