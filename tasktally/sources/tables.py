"""Input table readers. Each table is a file or directory ``NAME.parquet`` in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tasktally.operators.activity import aggregate_owner_activity
from tasktally.operators.cleaning import flatten_users
from tasktally.operators.stacking import union_by_name
from tasktally.schemas import TABLE_SCHEMAS
from tasktally.sinks.editions import current_version_path
from tasktally.sources.paths import glob_paths

BATCH_SIZE_SETTING = "spark.tasktally.streamBatchBytes"
DEFAULT_BATCH_BYTES = 256 * 2**30

_SOURCES = {"todos": "todo_responses", "users": "user_responses"}


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table with the given or declared schema. ``fetch_runs`` may be versioned."""
    path = f"{data_dir}/{name}.parquet"
    if name == "fetch_runs":
        path = current_version_path(spark, path) or path
    return spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, splitting any backlog into size-limited batches."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    if not any(glob_paths(spark, pattern)):
        raise FileNotFoundError(f"there is no {name}.parquet in {data_dir}")
    batch_bytes = spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)


def read_todos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored todos, renaming raw fields to their processed column names."""
    return read_table(spark, data_dir, "raw_todos").select(
        "request_id",
        F.col("id").alias("todo_id"),
        F.col("userid").alias("user_id"),
        "title",
        "completed",
        "fetched_at",
    )


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the users table."""
    return flatten_users(read_table(spark, data_dir, "raw_users"))


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per owner of stored todos, with todo counts and user attributes."""
    return aggregate_owner_activity(
        read_todos(spark, data_dir), read_users(spark, data_dir)
    )


def read_fetch_log(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the fetch runs, todo responses and user responses, in that order."""
    names = ("fetch_runs", "todo_responses", "user_responses")
    return [read_table(spark, data_dir, name) for name in names]


def read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both response logs, tagging rows with ``source_name``. Duplicates are preserved."""
    return union_by_name(
        read_table(spark, data_dir, table).withColumn("source_name", F.lit(source))
        for source, table in _SOURCES.items()
    )
