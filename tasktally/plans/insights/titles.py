"""Completion metrics by title length and title word."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.rates import sums
from tasktally.functions.text import distinct_words, title_length
from tasktally.operators.skew import partition_non_hot_keys
from tasktally.sources.tables import read_todos

LENGTH_BUCKET_WIDTH = 10
MAX_LENGTH_BUCKET = 100


def completion_by_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by completion status per title length bucket; null titles get their own bucket."""
    length = title_length()
    bucket = F.when(length >= MAX_LENGTH_BUCKET, MAX_LENGTH_BUCKET).otherwise(
        length - length % LENGTH_BUCKET_WIDTH
    )
    completed = F.col("completed")
    per_bucket = read_todos(spark, data_dir).groupBy(
        bucket.cast("int").alias("length_from")
    )
    return per_bucket.agg(
        F.count_if(completed).alias("done_rows"),
        F.count_if(~completed).alias("not_done_rows"),
        F.count_if(completed.isNull()).alias("unflagged_rows"),
        (F.count_if(completed) / F.count("*")).alias("done_share"),
    )


def completion_by_title_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, distinct owner count and completed share for each title word."""
    todos = read_todos(spark, data_dir)
    # (word, owner) pairs outnumber titles, so partition by owner before exploding; each task then
    # holds only its own owners' pairs. Hot keys are pre-aggregated in their input partitions.
    non_hot_todos, hot_todos = partition_non_hot_keys(todos, ["user_id"])
    # The two sides have disjoint owners, so even their distinct counts are additive.
    return (
        _count_words(non_hot_todos)
        .unionByName(_count_words(hot_todos))
        .groupBy("word")
        .agg(*sums("todo_rows", "done_rows", "total_users"))
        .withColumn("done_share", F.col("done_rows") / F.col("todo_rows"))
    )


def _count_words(todos: DataFrame) -> DataFrame:
    return (
        todos.select(
            "user_id", "completed", F.explode(distinct_words("title")).alias("word")
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("todo_rows"),
            F.count_if("completed").alias("done_rows"),
            F.count_distinct("user_id").alias("total_users"),
        )
    )
