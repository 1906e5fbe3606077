"""Track fetch progress: which runs are ready for cleaning and how many files have landed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.json_fields import with_parsed_json
from tasktally.functions.rates import sums, todo_count_aggregates
from tasktally.operators.stacking import union_by_name
from tasktally.session import cached, resolve_output_root
from tasktally.sinks.ledger import Ledger
from tasktally.sources.folders import todo_files
from tasktally.sources.records import is_collection, is_payload
from tasktally.sources.tables import stream_table
from tasktally.streaming.runner import deduplicate_across_batches, run_stream

_READINESS_SCHEMA = "run_id bigint, todos_received bigint, first_todo_at timestamp, first_users_at timestamp"
_FILE_TOTALS_SCHEMA = (
    "folder_id bigint, todo_files bigint, malformed_files bigint, total_todos bigint, "
    "completed_todos bigint, batch_no bigint"
)


def stream_run_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each run's received todo count and when it first had todos, users, and both.

    The two streams are unioned and aggregated. Unlike a stream-stream join, this keeps no join
    state and can report a run that appears in only one stream.
    """
    root = f"{resolve_output_root(spark, output_dir)}/streams/run_readiness"
    todos = with_parsed_json(
        stream_table(spark, data_dir, "todo_responses"), "body"
    ).select(
        "run_id",
        "request_id",
        F.when(is_payload(), F.col("logged_at")).alias("first_todo_at"),
    )
    users = with_parsed_json(
        stream_table(spark, data_dir, "user_responses"), "body"
    ).select(
        "run_id", F.when(is_collection(), F.col("logged_at")).alias("first_users_at")
    )
    received = Ledger(spark, f"{root}/received", "run_id bigint, request_id bigint")
    runs = Ledger(spark, f"{root}/runs", _READINESS_SCHEMA, _aggregate_by_run)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        request_key = ["run_id", "request_id"]
        with cached(batch):
            successful = batch.filter(F.col("first_todo_at").isNotNull()).select(
                *request_key
            )
            new_rows = received.append(
                deduplicate_across_batches(successful, received, batch_id, request_key),
                batch_id,
            )
            entries = union_by_name(
                [batch, new_rows.withColumn("todos_received", F.lit(1))]
            )
            runs.append(_aggregate_by_run(entries), batch_id)

    run_stream(union_by_name([todos, users]), runs, write_batch)
    has_both = F.col("first_todo_at").isNotNull() & F.col("first_users_at").isNotNull()
    ready_at = F.when(has_both, F.greatest("first_todo_at", "first_users_at"))
    return runs.read().withColumn("ready_at", ready_at)


def stream_todo_file_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-folder running totals of todo files, malformed files, todos and completed todos.

    Spark keeps the totals as streaming state, and each batch writes only the updated folders.
    """
    by_folder = todo_files(stream_table(spark, data_dir, "raw_files")).groupBy(
        "folder_id"
    )
    totals = by_folder.agg(
        F.count("*").alias("todo_files"),
        F.count_if("malformed").alias("malformed_files"),
        *todo_count_aggregates(),
    )
    path = f"{resolve_output_root(spark, output_dir)}/streams/todo_file_totals"
    table = Ledger.keyed(spark, path, _FILE_TOTALS_SCHEMA, ["folder_id"], ["batch_no"])

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        table.append(updates.withColumn("batch_no", F.lit(batch_id)), batch_id)

    run_stream(totals, table, write_batch)
    return table.read().drop("batch_no")


def _aggregate_by_run(entries: DataFrame) -> DataFrame:
    min_timestamps = [
        F.min(name).alias(name) for name in ("first_todo_at", "first_users_at")
    ]
    return entries.groupBy("run_id").agg(*sums("todos_received"), *min_timestamps)
