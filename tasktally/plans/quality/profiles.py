"""Data profiling for the merged table's columns and the payloads' JSON fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tasktally.functions.json_fields import json_type
from tasktally.functions.rates import sums
from tasktally.operators.activity import aggregate_owner_activity
from tasktally.operators.cleaning import (
    TODO_COLUMNS,
    USER_COLUMNS,
    enrich_todos,
    filter_if_any_exist,
)
from tasktally.operators.latest import TODO_ATTEMPT_KEY
from tasktally.operators.stacking import union_by_name
from tasktally.schemas import TODO_SCHEMA
from tasktally.sources.records import extract_todo_payloads
from tasktally.sources.tables import read_table, read_todos, read_users


def merged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each merged column: row, null, exact distinct and empty counts, and maximum length.

    Avoids building the merged table by reading each user's values once and weighting them by the
    user's todo count.
    """
    users = read_users(spark, data_dir)
    todos = enrich_todos(filter_if_any_exist(read_todos(spark, data_dir), users))
    todo_only_columns = [name for name in TODO_COLUMNS if name not in USER_COLUMNS]
    unpivoted = _unpivot_columns(todos, todo_only_columns, F.lit(1))
    unpivoted = unpivoted.union(
        _unpivot_columns(
            aggregate_owner_activity(todos, users), USER_COLUMNS, F.col("todo_rows")
        )
    )
    value_counts = unpivoted.groupBy("column_name", "is_text", "number", "text").agg(
        *sums("weight")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    is_null = F.col("number").isNull() & F.col("text").isNull()
    profile = value_counts.groupBy("column_name", "is_text").agg(
        F.sum("weight").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.when(F.col("is_text"), count_rows_where(F.col("text") == "")).alias(
            "empty_count"
        ),
        F.max(F.length("text")).cast("long").alias("max_length"),
    )
    return profile.drop("is_text")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload count, site count and first/last seen per top-level todo field and JSON type.

    ``listed`` is false for fields outside the schema, which cleaning silently drops.
    """
    responses = read_table(spark, data_dir, "todo_responses")
    responses = responses.select(
        *TODO_ATTEMPT_KEY, "site_id", "sent_at", "status", "body"
    )
    fields = F.explode_outer(F.col("json").cast("map<string, variant>"))
    return (
        extract_todo_payloads(responses.distinct())
        .select("site_id", "sent_at", fields.alias("field_name", "value"))
        .groupBy("field_name", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("payloads"),
            F.count_distinct("site_id").alias("sites"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
        .withColumn("listed", F.col("field_name").isin(TODO_SCHEMA.names))
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], weight: Column
) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-weight null per column so empty input has rows."""

    def build_cell_struct(name: str) -> Column:
        is_text = df.schema[name].dataType == StringType()
        value, null_value = F.col(name), F.lit(None)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(is_text).alias("is_text"),
            (null_value if is_text else value).cast("long").alias("number"),
            (value if is_text else null_value).cast("string").alias("text"),
        )

    weighted = df.select(*columns, weight.cast("long").alias("weight"))
    padded = union_by_name(
        [weighted, df.sparkSession.range(0, 1, numPartitions=1).toDF("weight")]
    )
    return padded.select(F.inline(F.array(*map(build_cell_struct, columns))), "weight")
