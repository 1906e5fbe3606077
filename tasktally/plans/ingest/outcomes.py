"""Classify the outcome of each ingest run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.plans.ingest.fetch import get_saved_collections, get_saved_todos
from tasktally.plans.ingest.runs import parameter_error
from tasktally.sources.records import with_duplicate_id_flag
from tasktally.sources.tables import read_fetch_log


def classify_runs(
    runs: DataFrame, todo_responses: DataFrame, user_responses: DataFrame
) -> DataFrame:
    """Label each run with the first validation check it fails on its own data, or ``completed``."""
    todo_counts = (
        get_saved_todos(runs, todo_responses)
        .groupBy("run_id")
        .agg(F.count("*").alias("todos"))
    )
    user_collections = with_duplicate_id_flag(
        get_saved_collections(runs, user_responses)
    )
    data_outcome = (
        F.when(F.col("todos").isNull(), "no_todos")
        .when(F.col("ids_repeat").isNull(), "no_users")
        .when(F.col("ids_repeat"), "duplicate_users")
        .otherwise("completed")
    )
    return (
        runs.join(todo_counts, "run_id", "left")
        .join(user_collections.select("run_id", "ids_repeat"), "run_id", "left")
        .select(
            "run_id",
            "site_id",
            F.coalesce(parameter_error(), data_outcome).alias("outcome"),
        )
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's outcome: bad parameters, no todos or users, duplicate users, or success."""
    return classify_runs(*read_fetch_log(spark, data_dir))
