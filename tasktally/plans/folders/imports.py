"""Compact small JSON files into tables."""

from pyspark.sql import DataFrame, SparkSession

from tasktally.session import run_in_parallel, materialize, resolve_output_root
from tasktally.sinks.editions import publish_table
from tasktally.sources.folders import todo_files, users_files
from tasktally.sources.records import unnest_users
from tasktally.sources.tables import read_table


def import_todos(files: DataFrame, root: str) -> DataFrame:
    """Publish valid todos, quarantine malformed files, and return all with a ``malformed`` flag."""
    decoded = materialize(todo_files(files))
    _save_import(
        decoded.filter("not malformed").drop("malformed"), decoded, root, "todos"
    )
    return decoded


def import_users(files: DataFrame, root: str) -> DataFrame:
    """Publish and return one users table for all folders, quarantining malformed documents."""
    decoded = materialize(users_files(files))
    return _save_import(unnest_users(decoded, "folder_id"), decoded, root, "users")


def import_todo_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read single-record JSON files into one todo table, flagging malformed files."""
    return import_todos(
        read_table(spark, data_dir, "raw_files"), resolve_output_root(spark, output_dir)
    )


def import_user_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the users document of every folder into one table."""
    return import_users(
        read_table(spark, data_dir, "raw_files"), resolve_output_root(spark, output_dir)
    )


def _save_import(
    records: DataFrame, decoded: DataFrame, root: str, table_name: str
) -> DataFrame:
    malformed = decoded.filter("malformed").select("folder_id", "file_path")
    table, _ = run_in_parallel(
        records.sparkSession,
        lambda: publish_table(records, f"{root}/imported/{table_name}"),
        lambda: publish_table(malformed, f"{root}/quarantine/{table_name}_files"),
    )
    return table
