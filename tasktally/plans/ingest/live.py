"""Fetch from the live service into a persistent response log.

The log matches the schemas of ``todo_responses`` and ``user_responses``, so downstream processing,
from the raw layer to the monitoring jobs, is the same for live and recorded responses.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasktally.operators.joins import lookup_join, salted_join
from tasktally.operators.latest import get_first_per_key, filter_since_earliest_run
from tasktally.operators.ranges import expand_ranges
from tasktally.operators.stacking import empty_dataframe, union_by_name
from tasktally.plans.ingest.raw_layer import RawLayer, ingest
from tasktally.plans.ingest.runs import filter_valid_runs
from tasktally.schemas import RESUMABLE_RUN_SCHEMA, TABLE_SCHEMAS
from tasktally.session import resolve_output_root, materialize_as_parquet
from tasktally.sinks.ledger import Ledger
from tasktally.sources.service import Service, fetch_lanes
from tasktally.sources.tables import read_table

IDS_PER_LANE = 10_000
WAVE_SECONDS = 300.0

_MAX_WORK_ITEMS_PER_LANE = 10_000


def fetch_live(
    runs: DataFrame,
    service: Service,
    root: str,
    ids_per_lane: int = IDS_PER_LANE,
    wave_seconds: float = WAVE_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """Send the unlogged requests of valid runs and return the todo and user response logs.

    Work is committed in batches, limited to ``wave_seconds`` or ``ids_per_lane`` ids per run in a
    lane (concurrency slot). Each lane resumes from its own last id, so an unresponsive site blocks
    no others, and a lost executor or stopped job repeats at most one batch of requests. Runs with
    the same ``resumes_run_id`` share that run's lanes and a single users request.
    """
    spark = runs.sparkSession
    if spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        raise ValueError(
            "turn spark.speculation off: duplicate tasks would exceed the run's limit"
        )
    log = open_response_log(spark, root)
    pending = _remaining_work_items(
        _build_work_items(filter_valid_runs(runs)),
        filter_since_earliest_run(log.read(), runs),
    )
    remaining_span = F.col("end_id") - F.col("first_id")
    max_span = F.col("step") * (ids_per_lane - 1)
    while not pending.isEmpty():
        batch = _group_into_lanes(
            pending.withColumn(
                "last_id", F.col("first_id") + F.least(remaining_span, max_span)
            )
        )
        pending = _remaining_work_items(
            pending, log.append(fetch_lanes(batch, service, wave_seconds))
        )
    responses = filter_since_earliest_run(log.read(), runs)
    is_user_response = F.col("request_id").isNull()
    return responses.filter(~is_user_response), responses.filter(is_user_response).drop(
        "request_id"
    )


def read_runs_to_fetch(
    spark: SparkSession, data_dir: str, service: Service
) -> DataFrame:
    """Read the runs in ``data_dir``, adding each site's URL unless the service has a base URL."""
    runs = read_table(spark, data_dir, "fetch_runs", RESUMABLE_RUN_SCHEMA)
    if service.base_url:
        return runs
    return salted_join(
        runs, read_table(spark, data_dir, "site_addresses"), ["site_id"], ["run_id"]
    )


def open_response_log(spark: SparkSession, root: str) -> Ledger:
    """Open the log of all attempts under ``root``. Users requests have a null ``request_id``."""
    return Ledger(spark, f"{root}/fetched/responses", TABLE_SCHEMAS["todo_responses"])


def live_service_ingest(
    spark: SparkSession, data_dir: str, service: Service, output_dir: str | None = None
) -> DataFrame:
    """Ingest every valid run from the live service into the raw layer and count saved records."""
    root = resolve_output_root(spark, output_dir)
    runs = read_runs_to_fetch(spark, data_dir, service)
    return ingest(RawLayer(spark, root), runs, *fetch_live(runs, service, root))


def _build_work_items(runs: DataFrame) -> DataFrame:
    """Build a work item per run and ``lane``: every ``step``-th id, or users for a null lane."""
    optional_columns = empty_dataframe(
        runs.sparkSession, "resumes_run_id bigint, base_url string"
    )
    runs = union_by_name([runs, optional_columns]).select(
        *("run_id", "site_id", "base_url", "max_retries", "start_id", "end_id"),
        F.coalesce("resumes_run_id", "run_id").alias("origin"),
        F.col("concurrency").cast("long").alias("step"),
    )
    max_start_offset = F.least(F.col("end_id") - F.col("start_id"), F.col("step") - 1)
    start_ranges = runs.withColumn("last_start", F.col("start_id") + max_start_offset)
    todo_work = expand_ranges(start_ranges, "start_id", "last_start", "first_id").drop(
        "last_start"
    )
    todo_work = todo_work.withColumn("lane", F.pmod("first_id", "step"))
    return union_by_name([todo_work, get_first_per_key(runs, ["origin"], ["run_id"])])


def _remaining_work_items(work_items: DataFrame, log: DataFrame) -> DataFrame:
    """Return the work items not completed in ``log``, each resuming after its last logged id."""
    run_steps = work_items.select("run_id", "step").distinct()
    progress = (
        salted_join(
            log.select("run_id", "request_id"),
            run_steps,
            ["run_id"],
            ["request_id"],
            "inner",
        )
        .groupBy("run_id", F.pmod("request_id", "step").alias("lane"))
        .agg(F.max("request_id").alias("reached"), F.count("*").alias("attempts"))
    )
    next_id = F.try_add("reached", "step")
    return materialize_as_parquet(
        lookup_join(work_items, progress, ["run_id", "lane"])
        .filter(F.col("attempts").isNull() | (next_id <= F.col("end_id")))
        .withColumn("first_id", F.coalesce(next_id, "first_id"))
        .select(*work_items.columns)
    )


def _group_into_lanes(work_items: DataFrame) -> DataFrame:
    """Group work items by lane, deferring any over the per-lane limit to a later batch."""
    queue_position = F.row_number().over(
        Window.partitionBy("origin", "lane").orderBy("run_id")
    )
    batch_items = work_items.select(queue_position.alias("turn"), "*").filter(
        F.col("turn") <= _MAX_WORK_ITEMS_PER_LANE
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("*"))).alias("stints")
    return batch_items.groupBy("origin", "lane").agg(sorted_items).select("stints")
