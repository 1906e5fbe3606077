"""Checks for duplicate todo ids, spelling variants and duplicate titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.arrays import evaluate_once
from tasktally.functions.rates import sums
from tasktally.functions.text import normalize_text
from tasktally.operators.activity import count_todos_by_owner
from tasktally.operators.joins import salted_join
from tasktally.operators.stacking import union_by_name
from tasktally.session import materialize
from tasktally.sources.tables import read_todos, read_users


def todo_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored todos whose ``todo_id`` is null, differs from ``request_id``, or is duplicated.

    Request ids are unique, so duplicates can only come from rows with a mismatched id. Only those
    few rows are aggregated, then joined to the row whose request id matches, if there is one.
    """
    record = F.struct("user_id", "title", "completed").alias("record")
    todos = read_todos(spark, data_dir).select("request_id", "todo_id", record)
    mismatched_todos = todos.filter(F.col("todo_id") != F.col("request_id"))
    mismatch_stats = mismatched_todos.groupBy("todo_id").agg(
        F.count("*").alias("claims"),
        F.min("record").alias("low"),
        F.max("record").alias("high"),
    )
    id_stats = mismatch_stats.join(
        todos.filter(F.col("todo_id") == F.col("request_id")), "todo_id", "left"
    )
    id_stats = materialize(
        id_stats.select(
            "request_id",
            "todo_id",
            (F.col("claims") + F.col("request_id").isNotNull().cast("long")).alias(
                "holders"
            ),
            (F.least("low", "record") != F.greatest("high", "record")).alias(
                "conflicting"
            ),
        )
    )
    null_id_defaults = {"holders": F.lit(1), "conflicting": F.lit(False)}
    rows_by_state = {
        "own": id_stats.filter(F.col("request_id").isNotNull()),
        "foreign": salted_join(
            mismatched_todos, id_stats.drop("request_id"), ["todo_id"], ["request_id"]
        ),
        "missing": todos.filter(F.col("todo_id").isNull()).withColumns(
            null_id_defaults
        ),
    }
    audit = union_by_name(
        df.withColumn("id_state", F.lit(state)) for state, df in rows_by_state.items()
    )
    return audit.select("request_id", "todo_id", "id_state", "holders", "conflicting")


def group_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case and whitespace variants of city and company names to their most common spelling."""
    todo_counts = count_todos_by_owner(read_todos(spark, data_dir))
    spellings = (
        read_users(spark, data_dir)
        .join(
            todo_counts.withColumnRenamed("total_todos", "todo_count"),
            "user_id",
            "left",
        )
        .unpivot("todo_count", ["city", "company_name"], "field_name", "spelling")
        .filter(F.col("spelling").isNotNull())
        .groupBy("field_name", "spelling")
        .agg(F.count("*").alias("user_count"), *sums("todo_count"))
    )
    spellings = materialize(spellings.withColumn("form", normalize_text("spelling")))
    most_common_spelling = F.min_by(
        "spelling", F.struct(-F.col("user_count"), "spelling")
    )
    variant_groups = (
        spellings.groupBy("field_name", "form")
        .agg(
            most_common_spelling.alias("usual_spelling"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") > 1)
    )
    variants = salted_join(
        spellings, variant_groups, ["field_name", "form"], ["spelling"], "inner"
    )
    return variants.select(
        "field_name", "spelling", "usual_spelling", "user_count", "todo_count"
    )


def repeated_todo_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles duplicated across a user's todo ids, ignoring case and whitespace."""
    title_key = evaluate_once(normalize_text("title"))
    return (
        read_todos(spark, data_dir)
        .filter(F.col("user_id").isNotNull() & F.col("todo_id").isNotNull())
        .withColumn("title_key", title_key)
        .filter(F.col("title_key") != "")
        .groupBy("user_id", "title_key", "todo_id")
        .agg(F.count_if("completed").alias("done_rows"))
        .groupBy("user_id", "title_key")
        .agg(
            F.count("*").alias("distinct_todos"),
            F.min("todo_id").alias("first_todo_id"),
            F.count_if(F.col("done_rows") == 0).alias("open_todos"),
        )
        .filter(F.col("distinct_todos") > 1)
    )
