"""Approximate latency percentiles and completion rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasktally.operators.activity import aggregate_owner_activity
from tasktally.operators.joins import salted_join
from tasktally.session import materialize
from tasktally.sources.tables import read_table, read_todos, read_users

LATENCY_PERCENTILES = (50, 95, 99)
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

CITY_SAMPLE_ROWS = 1_000
# Oversample by 2x on average. The probability of too few candidates is below exp(-250).
_EXPECTED_SAMPLE_CANDIDATES = 2 * CITY_SAMPLE_ROWS


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's median and tail latency using a bounded-size sketch per site."""
    quantiles = [percent / 100 for percent in LATENCY_PERCENTILES]
    percentile_columns = {
        f"p{percent}_ms": F.col("ms")[i]
        for i, percent in enumerate(LATENCY_PERCENTILES)
    }
    return (
        read_table(spark, data_dir, "todo_responses")
        .filter(F.col("elapsed_ms").isNotNull())
        .select("request_id", "run_id", "attempt", "site_id", "elapsed_ms")
        .distinct()
        .groupBy("site_id")
        .agg(
            F.count("*").alias("timed_attempts"),
            F.percentile_approx("elapsed_ms", quantiles, _RANK_ACCURACY).alias("ms"),
        )
        .withColumns(percentile_columns)
        .drop("ms")
    )


def sampled_completion_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's completion rate from a fixed-size uniform sample of its todos.

    The sample takes the todos with the lowest request id hashes in each city, so it doesn't depend
    on partitioning. Hashes too high to be sampled are filtered out before ranking, which keeps
    large cities from skewing the window partitions.
    """
    todos = read_todos(spark, data_dir)
    user_cities = (
        read_users(spark, data_dir).select("user_id", "city").filter("city is not null")
    )
    cities = (
        aggregate_owner_activity(todos, user_cities)
        .filter("city is not null")
        .groupBy("city")
    )
    cities = materialize(cities.agg(F.sum("todo_rows").alias("todo_rows")))
    owners = salted_join(user_cities, cities, ["city"], ["user_id"], "inner")
    sample_key = F.xxhash64("request_id") / 2.0**64 + 0.5
    sample_window = Window.partitionBy("city").orderBy("ticket", "request_id")
    return (
        salted_join(todos, owners, ["user_id"], ["request_id"], "inner")
        .withColumn("ticket", sample_key)
        .filter(F.col("ticket") * F.col("todo_rows") <= _EXPECTED_SAMPLE_CANDIDATES)
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= CITY_SAMPLE_ROWS)
        .groupBy("city", "todo_rows")
        .agg(
            F.count("*").alias("sample_rows"),
            (F.count_if("completed") / F.count("*")).alias("estimated_share"),
        )
    )
