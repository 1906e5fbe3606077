"""Approximate counts, using sketches to avoid shuffling the counted values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.dates import utc_date
from tasktally.functions.sketches import distinct_estimate, distinct_sketch, merge_group
from tasktally.operators.cleaning import filter_if_any_exist
from tasktally.operators.stacking import union_by_name
from tasktally.session import resolve_output_root
from tasktally.sinks.editions import (
    current_version_path,
    publish_table,
    read_published_table,
)
from tasktally.sources.records import deduplicate_payloads
from tasktally.sources.tables import read_table, read_todos, read_users

WEEK_DAYS = 7

# Tracking this many owners bounds the count error at 0.04% of all todos. A 0.15% threshold
# therefore includes every owner with at least 0.2% and none with less than 0.1%.
_MAX_TRACKED_OWNERS = 10_000
HEAVY_HITTER_SHARE = 0.0015


def approx_summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count todos exactly and estimate distinct todo ids, owners, cities and companies."""
    users = read_users(spark, data_dir)
    todos = filter_if_any_exist(read_todos(spark, data_dir), users)
    owners = users.join(todos.select("user_id").distinct(), "user_id")
    todo_sketches = todos.groupBy(merge_group()).agg(
        F.count("todo_id").alias("total_todos"),
        distinct_sketch("todo_id").alias("todos"),
        distinct_sketch("user_id").alias("users"),
    )
    owner_sketches = owners.groupBy(merge_group()).agg(
        distinct_sketch("city").alias("cities"),
        distinct_sketch("company_name").alias("companies"),
    )
    sketch_columns = ("todos", "users", "cities", "companies")
    totals = union_by_name([todo_sketches, owner_sketches]).agg(
        F.sum("total_todos").alias("total_todos"),
        *[distinct_estimate(name).alias(f"approx_{name}") for name in sketch_columns],
    )
    return totals.filter(F.col("total_todos").isNotNull())


def build_daily_owner_sketches(responses: DataFrame) -> DataFrame:
    """Return the exact payload count and an HLL sketch of ``owners`` for each UTC day."""
    payloads = deduplicate_payloads(responses, "sent_at", "user_id")
    return payloads.groupBy(utc_date("sent_at").alias("sent_date")).agg(
        F.count("*").alias("payloads"), distinct_sketch("user_id").alias("owners")
    )


def estimate_distinct_owners(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct owners over an inclusive date range using only the stored sketches."""
    sketches_in_range = daily_sketches.filter(
        F.col("sent_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(distinct_estimate("owners")).first()[0]


def approx_rolling_owners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct owners of fetched todos per day and over a trailing 7-day window.

    Daily sketches accumulate across loads in ``sketches/daily_owners``, for use with
    ``estimate_distinct_owners``. When a day appears in several loads, its owner sketches are merged
    and the highest payload count is kept, so loads are idempotent.
    """
    path = f"{resolve_output_root(spark, output_dir)}/sketches/daily_owners"
    daily = build_daily_owner_sketches(read_table(spark, data_dir, "todo_responses"))
    if current_version_path(spark, path):
        by_day = daily.unionByName(read_published_table(spark, path)).groupBy(
            "sent_date"
        )
        daily = by_day.agg(F.max("payloads"), F.hll_union_agg("owners")).toDF(
            *daily.columns
        )
    daily = publish_table(daily, path)
    is_same_day = F.col("days_later") == 0
    return (
        daily.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS - 1)))
        )
        .groupBy(F.date_add("sent_date", "days_later").alias("sent_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("payloads"))).alias("payloads"),
            distinct_estimate(F.when(is_same_day, F.col("owners"))).alias("day_users"),
            distinct_estimate("owners").alias("week_users"),
        )
        .filter(F.col("payloads").isNotNull())
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who own at least 0.2% of all todos, in one pass with a frequent-items sketch."""
    max_heavy_hitters = int(1 / HEAVY_HITTER_SHARE) + 1
    accumulate_expr = f"approx_top_k_accumulate(user_id, {_MAX_TRACKED_OWNERS})"
    combine_expr = f"approx_top_k_combine(owners, {_MAX_TRACKED_OWNERS})"
    top_k_expr = f"approx_top_k_estimate({combine_expr}, {max_heavy_hitters})"
    return (
        read_todos(spark, data_dir)
        .filter(F.col("user_id").isNotNull() & F.col("todo_id").isNotNull())
        .groupBy(merge_group())
        .agg(F.count("*").alias("todos"), F.expr(accumulate_expr).alias("owners"))
        .groupBy(F.lit("all"))
        .agg(F.sum("todos").alias("todos"), F.expr(top_k_expr).alias("leaders"))
        .select("todos", F.inline("leaders").alias("user_id", "approx_todo_count"))
        .filter(F.col("approx_todo_count") >= F.col("todos") * HEAVY_HITTER_SHARE)
        .drop("todos")
    )
