"""Per-owner todo counts, the base aggregate for all reports.

Aggregating before the join shuffles one row per owner per task instead of one per todo, and makes
the join key unique on both sides, regardless of how many todos one user has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasktally.functions.rates import indicator, sums, todo_count_aggregates
from tasktally.operators.joins import lookup_join

OWNER_LABEL_COLUMNS = ("user_name", "city", "company_name")
COUNT_COLUMNS = ("todo_rows", "total_todos", "completed_todos")
TODO_STATE_TYPE = "struct<user_id: bigint, todo_id: bigint, completed: boolean>"


def count_todos_by_owner(todos: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``todo_rows``, ``total_todos`` and ``completed_todos`` per ``user_id``, including null."""
    return todos.groupBy(*by, "user_id").agg(
        F.count("*").alias("todo_rows"), *todo_count_aggregates()
    )


def aggregate_owner_activity(
    todos: DataFrame, users: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``count_todos_by_owner`` to ``users``. User columns are null for unknown owners.

    ``by`` lists additional grouping and join keys, which must exist in both tables.
    """
    return lookup_join(count_todos_by_owner(todos, by), users, [*by, "user_id"])


def aggregate_merged_activity(merged: DataFrame) -> DataFrame:
    """Compute per-owner counts from todos that are already joined to their owners."""
    return count_todos_by_owner(merged, OWNER_LABEL_COLUMNS)


def todo_state() -> Column:
    """Return a struct of the todo fields that affect the per-owner counts."""
    return F.struct("user_id", "todo_id", "completed")


def compute_count_deltas(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute deltas to ``count_todos_by_owner`` from each todo's ``before`` and ``after`` states.

    ``before`` is null for a new todo. A reassigned todo decrements the old owner's counts and
    increments the new owner's.
    """
    signed_states = F.array(
        F.struct(F.col("before").alias("state"), F.lit(-1).alias("sign")),
        F.struct(F.col("after").alias("state"), F.lit(1).alias("sign")),
    )
    sign = F.col("sign").cast("long")
    deltas = (
        changes.filter(~F.col("after").eqNullSafe(F.col("before")))
        .select(*by, F.inline(signed_states))
        .filter(F.col("state").isNotNull())
        .select(
            *by,
            "state.user_id",
            sign.alias("todo_rows"),
            (sign * indicator(F.col("state.todo_id").isNotNull())).alias("total_todos"),
            (sign * indicator(F.col("state.completed"))).alias("completed_todos"),
        )
    )
    return deltas.groupBy(*by, "user_id").agg(*sums(*COUNT_COLUMNS))
