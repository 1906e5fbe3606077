"""Apply the retry policy to each run's logged responses.

A request is retried until it gets a non-retryable response or exhausts its attempts; an unlogged
attempt counts as lost and is retried. The final response is therefore the earliest attempt that
is non-retryable or the last one allowed, and one aggregation finds it for all requests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.answers import INITIAL_BACKOFF_SECONDS, calls_for_retry
from tasktally.functions.json_fields import with_parsed_json
from tasktally.operators.latest import get_first_per_key
from tasktally.operators.ranges import expand_ranges
from tasktally.operators.skew import find_hot_keys
from tasktally.plans.ingest.runs import filter_valid_runs
from tasktally.session import resolve_output_root
from tasktally.sinks.editions import publish_table
from tasktally.sources.records import (
    is_payload,
    extract_todo_payloads,
    unnest_users,
    extract_user_collections,
)
from tasktally.sources.tables import read_table


def get_final_todo_responses(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the final response to each todo request in a valid run, if one was logged."""
    was_requested = F.col("request_id").between(F.col("start_id"), F.col("end_id"))
    return _get_final_responses(
        runs, responses, ["run_id", "request_id"], was_requested
    )


def get_saved_todos(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the todos saved by valid runs, one payload per run and request id."""
    return extract_todo_payloads(get_final_todo_responses(runs, responses))


def get_saved_collections(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the user collections saved by valid runs, at most one per run."""
    return extract_user_collections(
        _get_final_responses(runs, responses, ["run_id"], F.lit(True))
    )


def get_todo_request_results(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each request in a valid run as ``saved``, ``rejected`` or ``exhausted``."""
    final_responses = with_parsed_json(
        get_final_todo_responses(runs, responses), "body"
    )
    outcome = F.when(is_payload(), "saved").when(~calls_for_retry(), "rejected")
    classified = final_responses.withColumns(
        {"outcome": outcome, "body": F.when(is_payload(), F.col("body"))}
    )
    ranges = filter_valid_runs(runs).select(
        "run_id", "start_id", "end_id", "max_retries"
    )
    requests = expand_ranges(ranges, "start_id", "end_id", "request_id")
    attempts = F.coalesce("attempt", "max_retries")
    return requests.join(classified, ["run_id", "request_id"], "left").select(
        "run_id",
        "request_id",
        attempts.alias("attempts"),
        "status",
        (INITIAL_BACKOFF_SECONDS * (F.pow(2.0, attempts - 1) - 1)).alias(
            "backoff_seconds"
        ),
        F.coalesce("outcome", F.lit("exhausted")).alias("outcome"),
        "body",
    )


def fetch_todos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the attempt count, backoff time, outcome and body for each id in each run's range."""
    runs = read_table(spark, data_dir, "fetch_runs")
    results = get_todo_request_results(
        runs, read_table(spark, data_dir, "todo_responses")
    )
    return publish_table(
        results, f"{resolve_output_root(spark, output_dir)}/fetched/todo_requests"
    )


def fetch_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users saved by each run as flat rows, with the request's attempt count."""
    runs = read_table(spark, data_dir, "fetch_runs")
    collections = get_saved_collections(
        runs, read_table(spark, data_dir, "user_responses")
    )
    users = unnest_users(collections, "run_id", "site_id", "attempt")
    other_columns = users.drop("run_id", "user_no").columns
    return users.select("run_id", "user_no", *other_columns).withColumnRenamed(
        "attempt", "attempts"
    )


def _get_final_responses(
    runs: DataFrame,
    responses: DataFrame,
    request_key: Sequence[str],
    was_requested: Column,
) -> DataFrame:
    """Return each request's final response with its run's site id, shuffling each body once.

    Responses for non-skewed runs are joined to the run settings and reduced in the same task. For
    the few hot runs, the settings are broadcast and the responses are shuffled by request key.
    """
    runs = filter_valid_runs(runs)
    attempts = responses.drop("site_id", "sent_at", "logged_at", "elapsed_ms")
    attempt = F.col("attempt")
    max_attempts = F.col("max_retries")
    is_terminal = (
        was_requested
        & attempt.between(1, max_attempts)
        & (~calls_for_retry() | (attempt == max_attempts))
    )
    output_columns = [*request_key, "site_id", "attempt", "status", "failure", "body"]

    def select_final_attempts(df: DataFrame, run_settings: DataFrame) -> DataFrame:
        terminal_attempts = df.join(run_settings, "run_id").filter(is_terminal)
        return get_first_per_key(
            terminal_attempts.select(*output_columns), request_key, ["attempt"]
        )

    hot_runs = find_hot_keys(attempts, ["run_id"])
    if not hot_runs:
        return select_final_attempts(attempts, runs)
    is_hot = hot_runs.holds_row()
    hot_results = select_final_attempts(
        attempts.filter(is_hot), F.broadcast(runs.filter(is_hot))
    )
    return select_final_attempts(attempts.filter(~is_hot), runs).union(hot_results)
