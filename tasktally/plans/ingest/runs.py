"""Defaults and validation for ingest run parameters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasktally.operators.stacking import union_by_name

# Defaults for null run settings. max_retries includes the first attempt.
DEFAULT_CONCURRENCY = 5
DEFAULT_MAX_RETRIES = 3


def with_defaults(runs: DataFrame) -> DataFrame:
    """Fill null run settings with their defaults."""
    return runs.fillna(
        {"concurrency": DEFAULT_CONCURRENCY, "max_retries": DEFAULT_MAX_RETRIES}
    )


def parameter_error() -> Column:
    """Return the first validation error in a run's parameters, or null if they are valid."""
    return (
        F.when(F.col("start_id") > F.col("end_id"), "bad_range")
        .when(F.col("concurrency") < 1, "bad_concurrency")
        .when(F.col("max_retries") < 1, "bad_max_retries")
    )


def get_max_run_id(*tables: DataFrame) -> int:
    """Return the highest ``run_id`` in the tables, or 0. A new run must exceed it to be newer."""
    return (
        union_by_name(table.select("run_id") for table in tables)
        .agg(F.max("run_id"))
        .first()[0]
        or 0
    )


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """Apply default settings and return the runs with valid parameters."""
    return with_defaults(runs).filter(parameter_error().isNull())
