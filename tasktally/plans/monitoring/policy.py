"""Audit logged requests against the retry policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.answers import INITIAL_BACKOFF_SECONDS, calls_for_retry
from tasktally.functions.dates import MICROS_PER_MILLISECOND, MICROS_PER_SECOND
from tasktally.operators.joins import salted_join
from tasktally.operators.skew import find_hot_keys
from tasktally.operators.timeline import Timeline
from tasktally.plans.ingest.runs import filter_valid_runs
from tasktally.sources.tables import read_attempts, read_table

BREACHES = ("unasked", "over_limit", "after_end", "too_soon")

_REQUEST_KEY = ("run_id", "source_name", "request_id")


def flag_policy_breaches(runs: DataFrame, attempt_log: DataFrame) -> DataFrame:
    """Deduplicate logged attempts and label each with its first policy ``breach``, if any.

    - ``unasked``: the request has no valid run or is outside the run's id range.
    - ``over_limit``: the attempt number is not between 1 and the run's ``max_retries``.
    - ``after_end``: an earlier attempt received a non-retryable response.
    - ``too_soon``: it started before the previous attempt's exponential backoff had elapsed.
    """
    sent_micros = F.unix_micros("sent_at")
    response_micros = (
        sent_micros
        + F.coalesce("elapsed_ms", F.lit(0)).cast("long") * MICROS_PER_MILLISECOND
    )
    derived_columns = {
        "sent": sent_micros,
        "answered": response_micros,
        "is_final": ~calls_for_retry(),
    }
    attempts = (
        attempt_log.withColumns(derived_columns)
        .select(*_REQUEST_KEY, "attempt", *derived_columns)
        .distinct()
    )

    attempt = F.col("attempt")
    previous = F.col("previous")
    by_attempt = Timeline.of(attempt_log, _REQUEST_KEY, ["attempt"])
    attempts = by_attempt.with_previous(attempts, "answered")
    attempts = by_attempt.with_running_min(
        attempts, ended_by=F.when(F.col("is_final"), attempt)
    )

    out_of_range = ~F.col("request_id").between(F.col("start_id"), F.col("end_id"))
    backoff_micros = (
        INITIAL_BACKOFF_SECONDS
        * MICROS_PER_SECOND
        * F.pow(2.0, previous["attempt"] - 1)
    )
    violates_backoff = F.col("sent") - previous["answered"] < backoff_micros
    breach = (
        F.when(F.col("max_retries").isNull() | out_of_range, "unasked")
        .when(~attempt.between(1, F.col("max_retries")), "over_limit")
        .when(attempt > F.col("ended_by"), "after_end")
        .when((previous["attempt"] == attempt - 1) & violates_backoff, "too_soon")
    )
    hot_keys = find_hot_keys(attempt_log, ["run_id"])
    joined = salted_join(
        attempts, filter_valid_runs(runs), ["run_id"], ["request_id"], hot=hot_keys
    )
    return joined.select(*_REQUEST_KEY, "attempt", breach.alias("breach"))


def retry_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts and each type of retry policy breach per run."""
    runs = read_table(spark, data_dir, "fetch_runs")
    breach_counts = [
        F.count_if(F.col("breach") == name).alias(name) for name in BREACHES
    ]
    flagged_attempts = flag_policy_breaches(runs, read_attempts(spark, data_dir))
    return flagged_attempts.groupBy("run_id").agg(
        F.count("*").alias("attempts"), *breach_counts
    )
