"""Exact quantiles computed from value counts.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here they remain
distributed as rows, and a quantile is the smallest value whose cumulative count reaches its rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasktally.operators.timeline import Timeline
from tasktally.session import materialize


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``count_so_far`` and ``group_count`` to a table with one row per group and value.

    Rows with a null value are kept but excluded from both counts.
    """
    histogram = materialize(histogram)
    timeline = Timeline.of(histogram, keys, [value_col])
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col(count_col)).otherwise(0)
    with_totals = timeline.with_group_sum(histogram, group_count=non_null_count)
    return timeline.with_running_sum(with_totals, count_so_far=non_null_count)


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile.

    This is the smallest value with at least ``percent`` percent of the group's values at or below it.
    """
    reaches_rank = F.col("count_so_far") * 100 >= F.col("group_count") * percent
    return F.min(F.when(reaches_rank, F.col(value_col)))


def median(value_col: str) -> Column:
    """Return an aggregate expression for the median, averaging the middle two for even counts."""
    upper_median = F.min(
        F.when(F.col("count_so_far") * 2 > F.col("group_count"), F.col(value_col))
    )
    return percentile(value_col, 50) / 2 + upper_median / 2
