"""Completion counts and rates.

Published rates have four decimal places. Grouped reports and the overall summary round ties
differently (1/160 is 0.0062 in one and 0.0063 in the other), and neither matches Spark's
``round`` or ``bround``, which operate on a double's decimal representation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 10_000.0


def todo_count_aggregates() -> list[Column]:
    """Build the aggregates ``total_todos`` (non-null ids) and ``completed_todos`` (true flags).

    A null flag is not completed. A true flag counts even with a null id, so a rate can exceed 1.
    """
    return [
        F.count("todo_id").alias("total_todos"),
        F.count_if("completed").alias("completed_todos"),
    ]


def sums(*col_names: str) -> list[Column]:
    """Build a sum aggregate for each column, keeping its name and returning 0 instead of null."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in col_names]


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("long")


def completion_rate() -> Column:
    """Compute a group's rate: scale the ratio by 10000 as a double, round half to even, unscale."""
    return F.rint(F.try_divide("completed_todos", "total_todos") * _SCALE) / _SCALE


def overall_completion_rate() -> Column:
    """Compute the summary rate, rounding its exact binary value half to even at four decimals."""
    ratio = F.try_divide("completed_todos", "total_todos")
    scaled = ratio * _SCALE
    # The ratio's high and low parts scale exactly, which recovers the product's rounding error.
    high = ratio.cast("float").cast("double")
    rounding_error = (high * _SCALE - scaled) + (ratio - high) * _SCALE
    tie_breaker = F.when(scaled % 1 == 0.5, F.signum(rounding_error) / 4).otherwise(0)
    return F.rint(scaled + tie_breaker) / _SCALE
