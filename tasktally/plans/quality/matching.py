"""Checks for unmatched and duplicate join keys between todos and users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.operators.activity import aggregate_owner_activity, count_todos_by_owner
from tasktally.plans.reports.grouped import REPORTS, Report
from tasktally.sources.records import (
    unnest_users,
    extract_user_collections,
    with_duplicate_id_flag,
)
from tasktally.sources.tables import read_table, read_todos, read_users


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each tabular report's included and dropped todos with the summary total.

    A todo is dropped if its owner is null, is unknown, or has a null grouping key for the report.
    """
    users = read_users(spark, data_dir).withColumn("listed", F.lit(True))
    has_owner = F.col("user_id").isNotNull()
    is_known_user = F.col("listed").isNotNull()

    def count_todos_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("total_todos"))), F.lit(0))

    def reconcile(report: Report) -> Column:
        return F.struct(
            F.lit(report.name).alias("report"),
            count_todos_where(F.lit(True)).alias("total_todos"),
            count_todos_where(~has_owner).alias("no_owner_todos"),
            count_todos_where(has_owner & ~is_known_user).alias("unknown_owner_todos"),
            count_todos_where(is_known_user & ~report.has_keys()).alias(
                "null_key_todos"
            ),
            count_todos_where(is_known_user & report.has_keys()).alias(
                "reported_todos"
            ),
        )

    activity = aggregate_owner_activity(read_todos(spark, data_dir), users)
    return activity.agg(F.array(*map(reconcile, REPORTS)).alias("rows")).select(
        F.inline("rows")
    )


def unmatched_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owners without a user record (``no_user``) and users without todos (``no_todos``)."""
    todo_counts = count_todos_by_owner(read_todos(spark, data_dir))
    users = read_users(spark, data_dir).withColumn("listed", F.lit(True))
    mismatch = F.when(F.col("listed").isNull(), "no_user")
    mismatch = mismatch.when(F.col("todo_rows").isNull(), "no_todos")
    return (
        todo_counts.join(users, "user_id", "full")
        .select(
            "user_id",
            mismatch.alias("mismatch"),
            "user_name",
            "todo_rows",
            "completed_todos",
        )
        .filter(F.col("mismatch").isNotNull())
        .fillna(0, ["todo_rows", "completed_todos"])
    )


def duplicate_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, including null, within a fetched collection that would fail the join."""
    collections = extract_user_collections(
        read_table(spark, data_dir, "user_responses")
    )
    invalid_collections = with_duplicate_id_flag(collections).filter("ids_repeat")
    collection_key = ["run_id", "attempt", "site_id"]
    return (
        unnest_users(invalid_collections, *collection_key)
        .groupBy(*collection_key, "user_id")
        .agg(
            F.count_distinct("user_no").alias("occurrences"),
            F.min("user_no").alias("first_user_no"),
        )
        .filter(F.col("occurrences") > 1)
    )
