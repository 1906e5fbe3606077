"""End-to-end pipeline: build the raw layer, processed tables and reports from runs and responses."""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.rates import sums
from tasktally.operators.activity import aggregate_owner_activity
from tasktally.operators.cleaning import USER_COLUMNS
from tasktally.operators.joins import require_unique_keys
from tasktally.operators.stacking import empty_dataframe
from tasktally.plans.ingest.live import (
    fetch_live,
    open_response_log,
    read_runs_to_fetch,
)
from tasktally.plans.ingest.raw_layer import RawLayer, ingest
from tasktally.plans.ingest.runs import (
    DEFAULT_CONCURRENCY,
    DEFAULT_MAX_RETRIES,
    get_max_run_id,
    parameter_error,
)
from tasktally.plans.processed.tables import write_processed
from tasktally.plans.reports.grouped import USER_SUMMARY
from tasktally.plans.reports.publish import PublishedReports, publish_all
from tasktally.schemas import TABLE_SCHEMAS
from tasktally.session import run_in_parallel, materialize, resolve_output_root
from tasktally.sources.folders import read_validated_folder
from tasktally.sources.service import Service
from tasktally.sources.tables import read_fetch_log

_log = logging.getLogger(__name__)

_USER_SUMMARY_SCHEMA = (
    "user_id bigint, user_name string, city string, company_name string, "
    "total_todos bigint, completed_todos bigint, completion_rate double"
)


@dataclass(frozen=True)
class JobResult:
    """A job's saved record counts per run and its published outputs.

    If the job exited early on empty input, ``stopped_at`` names the stage and the outputs are unset.
    """

    saved: DataFrame | None = None
    stopped_at: str | None = None
    merged: DataFrame | None = None
    reports: PublishedReports | None = None


def run_stages(
    runs: DataFrame, todo_responses: DataFrame, user_responses: DataFrame, root: str
) -> JobResult:
    """Ingest the valid runs, then clean and report on everything in the raw layer.

    The job exits early with ``no_valid_runs``, ``no_todos`` or ``no_users`` if this batch has none,
    even when older raw data exists. A duplicate user id raises ``DuplicateKeyError`` before any
    processed table or report is written. Every stage is idempotent, so an interrupted job can be
    resumed by repeating the call.
    """
    spark = runs.sparkSession
    raw_layer = RawLayer(spark, root)
    saved_counts = ingest(raw_layer, runs, todo_responses, user_responses)
    totals = saved_counts.agg(F.count("*"), *sums("todos_saved", "users_saved")).first()
    for stage, total in zip(("no_valid_runs", "no_todos", "no_users"), totals):
        if total == 0:
            return _stopped_result(stage, saved_counts)

    def load_validated_users() -> DataFrame:
        users = materialize(raw_layer.users().select(*USER_COLUMNS))
        require_unique_keys(users, ["user_id"])
        return users

    todos, users = run_in_parallel(
        spark, lambda: materialize(raw_layer.todos()), load_validated_users
    )
    merged, reports = run_in_parallel(
        spark,
        lambda: write_processed(todos, users, root),
        lambda: publish_all(aggregate_owner_activity(todos, users), root),
    )
    return JobResult(saved_counts, merged=merged, reports=reports)


def run_live(
    spark: SparkSession,
    service: Service,
    output_dir: str,
    start_id: int,
    end_id: int,
    concurrency: int = DEFAULT_CONCURRENCY,
    max_retries: int = DEFAULT_MAX_RETRIES,
    site_id: int = 0,
) -> JobResult:
    """Fetch one id range and the users as a new run, then refresh all outputs.

    Invalid parameters raise ``ValueError`` before any request is sent.
    """
    root = resolve_output_root(spark, output_dir)
    last_run_id = get_max_run_id(
        open_response_log(spark, root).read(), RawLayer(spark, root).run_ids()
    )
    started_at = datetime.now(timezone.utc)
    run_params = (
        last_run_id + 1,
        site_id,
        started_at,
        start_id,
        end_id,
        concurrency,
        max_retries,
    )
    run_df = spark.createDataFrame([run_params], TABLE_SCHEMAS["fetch_runs"])
    if error := run_df.select(parameter_error()).first()[0]:
        raise ValueError(f"the run was refused: {error}")
    return run_stages(run_df, *fetch_live(run_df, service, root), root)


def run_from_table(
    spark: SparkSession, service: Service, data_dir: str, output_dir: str
) -> JobResult:
    """Fetch the outstanding requests for the runs in ``data_dir``, then refresh all outputs.

    The output directory of ``resume_ranges`` is a valid ``data_dir``.
    """
    root = resolve_output_root(spark, output_dir)
    runs = read_runs_to_fetch(spark, data_dir, service)
    return run_stages(runs, *fetch_live(runs, service, root), root)


def run_folder(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Clean and report on a raw layer stored as a directory of JSON files.

    If there are no todos or no users, the other table is still written before the job exits early.
    """
    root = resolve_output_root(spark, output_dir)
    todos, users = read_validated_folder(spark, input_dir)
    # Todo files are named after their request, so the path replaces request_id as the tiebreaker.
    merged = write_processed(
        todos.withColumnRenamed("file_path", "request_id"), users, root
    )
    for stage, df in (("no_todos", todos), ("no_users", users)):
        if df.isEmpty():
            return _stopped_result(stage)
    return JobResult(
        merged=merged, reports=publish_all(aggregate_owner_activity(todos, users), root)
    )


def end_to_end_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all recorded runs, clean, join and publish; return the final user summary."""
    result = run_stages(
        *read_fetch_log(spark, data_dir), resolve_output_root(spark, output_dir)
    )
    if result.stopped_at:
        return empty_dataframe(spark, _USER_SUMMARY_SCHEMA)
    return result.reports.tables[USER_SUMMARY.name].drop("row_no")


def _stopped_result(stage: str, saved_counts: DataFrame | None = None) -> JobResult:
    _log.warning("The job stopped at %s and left the older reports as they were", stage)
    return JobResult(saved_counts, stopped_at=stage)
