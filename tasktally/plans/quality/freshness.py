"""Data freshness of the records used in reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.rates import sums
from tasktally.operators.latest import FETCH_ORDER, get_latest_per_key
from tasktally.operators.stacking import union_by_name
from tasktally.sources.records import extract_todo_payloads
from tasktally.sources.tables import read_table, read_todos, read_users


def company_report_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's fetch time range and share of todos refreshed since the raw snapshot.

    Raw records never expire, so a rate can be based mostly on data that is months stale.
    A low ``refreshed_share`` indicates which company's ids to fetch next.
    """
    payloads = extract_todo_payloads(read_table(spark, data_dir, "todo_responses"))
    fetched_todos = payloads.withColumnRenamed("sent_at", "fetched_at")
    # Stored todos have a null run_id, so they sort as older than any fetched version.
    versions = union_by_name([fetched_todos, read_todos(spark, data_dir)])
    versions = versions.select("request_id", *FETCH_ORDER, "user_id", "fetched_at")
    per_owner = get_latest_per_key(versions, ["request_id"]).groupBy("user_id")
    company_users = read_users(spark, data_dir).filter(
        F.col("company_name").isNotNull()
    )
    return (
        per_owner.agg(
            F.count("*").alias("todo_rows"),
            F.count("run_id").alias("refreshed_rows"),
            F.min("fetched_at").alias("oldest"),
            F.max("fetched_at").alias("newest"),
        )
        .join(company_users, "user_id")
        .groupBy("company_name")
        .agg(
            *sums("todo_rows", "refreshed_rows"),
            (F.sum("refreshed_rows") / F.sum("todo_rows")).alias("refreshed_share"),
            F.min("oldest").alias("oldest_fetched_at"),
            F.max("newest").alias("newest_fetched_at"),
        )
    )
