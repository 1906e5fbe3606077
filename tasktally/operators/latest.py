"""Deduplicate fetched records by key. Partial aggregation reduces hot keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Responses to the same request are ordered by run, then by attempt; the highest is the latest.
FETCH_ORDER = ("run_id", "attempt")
# Todo log rows that match on these columns are duplicates of the same attempt.
TODO_ATTEMPT_KEY = ("request_id", *FETCH_ORDER)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by)


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def drop_copies(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows, comparing all columns."""
    return rows.distinct()


def filter_since_earliest_run(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Filter ``stored_df`` to runs at or after the earliest run in ``new_df``.

    Older files contain only older runs, so Parquet statistics let the scan skip most of the history.
    """
    return stored_df.filter(F.col("run_id") >= new_df.agg(F.min("run_id")).scalar())


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns]
    )
