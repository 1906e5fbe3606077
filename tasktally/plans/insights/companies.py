"""Compare users within each company.

Both jobs pre-aggregate user counts per company and value, which avoids a self-join on company and
a user-level sort of large companies.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasktally.functions.rates import sums
from tasktally.operators.activity import count_todos_by_owner
from tasktally.operators.joins import salted_join
from tasktally.operators.timeline import Timeline
from tasktally.session import materialize
from tasktally.sources.tables import read_activity, read_todos, read_users


def user_standing_in_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's completion rate, their peers' pooled rate, and their company rank."""
    total = F.col("total_todos")
    completed = F.col("completed_todos")
    user_rates = materialize(
        read_activity(spark, data_dir)
        .filter(F.col("company_name").isNotNull() & (total > 0))
        .select("user_id", "company_name", total, completed)
        .withColumn("completion_rate", completed / total)
    )
    group_keys = ["company_name", "completion_rate"]
    sort_columns = {"best_first": -F.col("completion_rate")}
    by_rate = Timeline.of(
        user_rates.withColumns(sort_columns), ["company_name"], list(sort_columns)
    )
    rate_groups = user_rates.groupBy(*group_keys).agg(
        F.count("*").alias("users"), *sums("total_todos", "completed_todos")
    )
    rate_groups = by_rate.with_group_sum(
        rate_groups.withColumns(sort_columns), pool=total, pool_done=completed
    )
    rate_groups = by_rate.with_running_sum(rate_groups, as_good=F.col("users"))
    rank = (F.col("as_good") - F.col("users") + 1).alias("company_rank")
    rate_groups = rate_groups.select(*group_keys, "pool", "pool_done", rank)
    peer_rate = F.try_divide(F.col("pool_done") - completed, F.col("pool") - total)
    ranked_users = salted_join(
        user_rates, rate_groups, group_keys, ["user_id"], "inner"
    )
    return ranked_users.select(
        *user_rates.columns, peer_rate.alias("peer_rate"), "company_rank"
    )


def company_workload_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top user's share and the Gini index of each company's open todos.

    ``n`` todos allow only about ``sqrt(2 n)`` distinct loads, which bounds window partition size.
    """
    open_rows = F.coalesce(F.col("todo_rows") - F.col("completed_todos"), F.lit(0))
    load_histogram = (
        read_users(spark, data_dir)
        .filter(F.col("company_name").isNotNull())
        .join(count_todos_by_owner(read_todos(spark, data_dir)), "user_id", "left")
        .groupBy("company_name", open_rows.alias("load"))
        .agg(F.count("*").alias("users"))
    )
    user_count, load = F.col("users"), F.col("load")
    cumulative_users = F.sum(user_count).over(
        Window.partitionBy("company_name").orderBy(load)
    )
    # In the sum of pairwise differences, a load is added once per user with a lower load and
    # subtracted once per user with a higher load.
    rank_weight = (user_count * load).cast("decimal(19,0)") * (
        2 * F.col("at_most") - user_count
    )
    company_totals = (
        load_histogram.withColumn("at_most", cumulative_users)
        .groupBy("company_name")
        .agg(
            F.sum(user_count).alias("user_count"),
            F.sum(F.when(load == 0, user_count).otherwise(0)).alias("idle_users"),
            F.sum(user_count * load).alias("open_todos"),
            F.max(load).alias("top_load"),
            F.sum(rank_weight).alias("ranked"),
        )
    )
    normalizer = F.col("user_count").cast("decimal(19,0)") * F.col("open_todos")
    metrics = {
        "top_user_share": F.try_divide("top_load", "open_todos"),
        "gini": F.try_divide(
            (F.col("ranked") - normalizer).cast("double"), normalizer.cast("double")
        ),
    }
    return company_totals.withColumns(metrics).drop("top_load", "ranked")
