"""Validate, clean and summarize multiple raw folders in one batch.

``folder_id`` is part of every join and grouping key, so there is no loop over folders, large
folders are partitioned like any other data, and invalid folders yield a row instead of raising.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.operators.activity import aggregate_owner_activity
from tasktally.operators.cleaning import (
    MERGED_COLUMNS,
    TODO_COLUMNS,
    USER_COLUMNS,
    enrich_todos,
)
from tasktally.operators.joins import lookup_join, salted_join
from tasktally.operators.skew import find_hot_keys
from tasktally.plans.processed.tables import MERGED_FOLDER, TODOS_FOLDER, USERS_FOLDER
from tasktally.plans.reports.summary import nest_leaders, summarize
from tasktally.session import run_in_parallel, materialize, resolve_output_root
from tasktally.sinks.buckets import publish_csv_groups, publish_json_groups
from tasktally.sources.folders import decode_files, is_todo_file, is_users_file
from tasktally.sources.records import unnest_users, with_duplicate_id_flag
from tasktally.sources.tables import read_table

FAILURES = ("malformed_file", "duplicate_users")


def validate_folders(decoded: DataFrame) -> DataFrame:
    """Return each folder's validation ``outcome`` and expected output row counts.

    A folder with no todos or no users has nothing to join, so the duplicate user id check is
    skipped and its other table is still written.
    """
    user_count = F.when(F.col("users").isNotNull(), F.size("users")).otherwise(0)
    by_folder = with_duplicate_id_flag(decoded).groupBy("folder_id")
    folder_stats = by_folder.agg(
        F.bool_or("malformed").alias("malformed"),
        F.bool_or("ids_repeat").alias("ids_repeat"),
        F.count_if(is_todo_file()).alias("todos"),
        F.sum(user_count).alias("users"),
    )
    outcome = (
        F.when(F.col("malformed"), "malformed_file")
        .when(F.col("todos") == 0, "no_todos")
        .when(F.col("users") == 0, "no_users")
        .when(F.col("ids_repeat"), "duplicate_users")
        .otherwise("merged")
    )
    return folder_stats.select(
        "folder_id",
        outcome.alias("outcome"),
        F.when(outcome.isin(*FAILURES), 0).otherwise(F.col("todos")).alias("todo_rows"),
        F.when(outcome.isin(*FAILURES), 0).otherwise(F.col("users")).alias("user_rows"),
        F.when(outcome == "merged", F.col("todos")).otherwise(0).alias("merged_rows"),
    )


def process_folders(files: DataFrame, root: str) -> DataFrame:
    """Publish the three processed tables for every valid folder and return the merged rows.

    If a folder fails validation or has no rows for a table, its existing rows are preserved.
    """
    decoded = materialize(decode_files(files))
    valid_folders = validate_folders(decoded).filter(~F.col("outcome").isin(*FAILURES))
    valid_folders = materialize(valid_folders.select("folder_id", "outcome"))
    hot_folders = find_hot_keys(files, ["folder_id"])
    users = materialize(_extract_folder_users(decoded, valid_folders))
    todos = decoded.filter(is_todo_file()).drop("malformed", "users")
    todos = salted_join(
        todos, valid_folders, ["folder_id"], ["file_path"], "inner", hot=hot_folders
    )
    join_keys = ["folder_id", "user_id"]
    enriched = salted_join(
        todos, users, join_keys, ["file_path"], hot=hot_folders, nulls_match=True
    )
    enriched = enrich_todos(materialize(enriched))
    merged = enriched.filter(F.col("outcome") == "merged")

    todo_order = ["folder_id", F.asc_nulls_last("todo_id"), "file_path"]
    outputs = [
        (enriched, TODOS_FOLDER, todo_order, TODO_COLUMNS),
        (
            users,
            USERS_FOLDER,
            ["folder_id", F.asc_nulls_last("user_id"), "user_no"],
            USER_COLUMNS,
        ),
        (merged, MERGED_FOLDER, todo_order, MERGED_COLUMNS),
    ]

    def publish(
        df: DataFrame, table_name: str, order_by: list, columns: Sequence[str]
    ) -> None:
        path = f"{root}/folders/{table_name}"
        publish_csv_groups(df, path, "folder_id", order_by, ["folder_id", *columns])

    run_in_parallel(
        files.sparkSession, *(partial(publish, *output) for output in outputs)
    )
    return merged.select("folder_id", *MERGED_COLUMNS)


def summarize_folders(files: DataFrame, root: str) -> DataFrame:
    """Publish a JSON summary for each mergeable folder and return the summaries as flat rows."""
    decoded = materialize(decode_files(files))
    mergeable = (
        validate_folders(decoded)
        .filter(F.col("outcome") == "merged")
        .select("folder_id")
    )
    users = _extract_folder_users(decoded, mergeable)
    activity = aggregate_owner_activity(
        decoded.filter(is_todo_file()), users, by=["folder_id"]
    )
    summaries = summarize(activity, by=["folder_id"]).join(
        mergeable, "folder_id", "left_semi"
    )
    summaries = materialize(summaries)
    path = f"{root}/folders/reports/summary_report"
    publish_json_groups(nest_leaders(summaries), path, "folder_id")
    return summaries


def folder_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw folder and report its outcome and expected row count per table."""
    return validate_folders(decode_files(read_table(spark, data_dir, "raw_files")))


def clean_and_merge_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert all raw folders from JSON to processed CSV, isolating failures per folder."""
    return process_folders(
        read_table(spark, data_dir, "raw_files"), resolve_output_root(spark, output_dir)
    )


def folder_summary_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the summary report for each raw folder from its JSON files."""
    files = read_table(spark, data_dir, "raw_files")
    return summarize_folders(files, resolve_output_root(spark, output_dir))


def _extract_folder_users(decoded: DataFrame, folders: DataFrame) -> DataFrame:
    documents = lookup_join(
        decoded.filter(is_users_file()), folders, ["folder_id"], "left_semi"
    )
    return unnest_users(documents, "folder_id")
