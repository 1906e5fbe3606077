"""Previews of a run's results that avoid sorting any table in full."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasktally.operators.activity import OWNER_LABEL_COLUMNS, aggregate_owner_activity
from tasktally.operators.cleaning import filter_if_any_exist
from tasktally.operators.stacking import union_by_name
from tasktally.plans.processed.tables import todo_order
from tasktally.plans.reports.grouped import COUNT_BY_USER, RATE_BY_USER, USER_SUMMARY
from tasktally.session import materialize
from tasktally.sources.tables import read_todos, read_users

PREVIEW_ROWS = 5


def preview(df: DataFrame, name: str, order: Sequence[Column | str]) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` rows by ``order``, labelled ``name`` and numbered from 1."""
    top_rows = df.orderBy(*order).limit(PREVIEW_ROWS).withColumn("preview", F.lit(name))
    # Spark warns about this unpartitioned window, but the limit above bounds its input.
    return top_rows.withColumn("row_no", F.row_number().over(Window.orderBy(*order)))


def report_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the merged table and of the three per-user reports."""
    todos = read_todos(spark, data_dir)
    users = read_users(spark, data_dir).select("user_id", *OWNER_LABEL_COLUMNS)
    activity = materialize(aggregate_owner_activity(todos, users))
    # The join keeps every todo exactly once, so the limit can be applied before joining users.
    todos_preview = preview(filter_if_any_exist(todos, users), "merged", todo_order())
    reports = [
        preview(report.build(activity), report.name, report.order()).withColumnRenamed(
            "todo_count", "total_todos"
        )
        for report in (COUNT_BY_USER, RATE_BY_USER, USER_SUMMARY)
    ]
    metric_columns = ("total_todos", "completed_todos", "completion_rate")
    previews = union_by_name([todos_preview.join(users, "user_id", "left"), *reports])
    return previews.select(
        "preview", "row_no", "user_id", "user_name", "todo_id", *metric_columns
    )
