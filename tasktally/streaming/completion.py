"""Streaming jobs for per-user completion rates and todo completed/reopened events.

Late rows can change previously published results, so each batch looks up the stored state of its
affected ids and writes only the changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.rates import sums
from tasktally.operators.activity import COUNT_COLUMNS, compute_count_deltas, todo_state
from tasktally.operators.joins import range_pruned_semi_join
from tasktally.operators.latest import (
    FETCH_ORDER,
    TODO_ATTEMPT_KEY,
    drop_copies,
    get_latest_per_key,
)
from tasktally.operators.stacking import union_by_name
from tasktally.operators.timeline import Timeline
from tasktally.plans.reports.grouped import RATE_BY_USER
from tasktally.session import cached, resolve_output_root
from tasktally.sinks.ledger import Ledger
from tasktally.sources.records import extract_todo_payloads
from tasktally.sources.tables import read_users, stream_table
from tasktally.streaming.runner import run_stream

_REPORT_SCHEMA = "user_id bigint, user_name string, " + ", ".join(
    f"{n} bigint" for n in COUNT_COLUMNS
)
_CHANGES_SCHEMA = (
    "request_id bigint, run_id bigint, attempt int, change_kind string, sent_at timestamp, "
    "user_id bigint, previous_run_id bigint, batch_no bigint"
)


def stream_completion_by_user(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each user's completion rate as todos are fetched, reopened and reassigned."""
    root = f"{resolve_output_root(spark, output_dir)}/streams/completion_by_user"
    user_names = (
        read_users(spark, data_dir)
        .filter(RATE_BY_USER.has_keys())
        .select(*RATE_BY_USER.keys)
    )
    payloads = extract_todo_payloads(stream_table(spark, data_dir, "todo_responses"))
    states = payloads.select(*TODO_ATTEMPT_KEY, todo_state().alias("after"))

    def aggregate_by_user(entries: DataFrame) -> DataFrame:
        return entries.groupBy(*RATE_BY_USER.keys).agg(*sums(*COUNT_COLUMNS))

    todos = Ledger.keyed(spark, f"{root}/todos", states.schema, ["request_id"])
    report = Ledger(spark, f"{root}/report", _REPORT_SCHEMA, aggregate_by_user)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fetch_order = F.struct(*FETCH_ORDER)
        incoming = todos.append(get_latest_per_key(batch, ["request_id"]), batch_id)
        existing = range_pruned_semi_join(
            todos.entries(before=batch_id), incoming, "request_id"
        )
        existing = get_latest_per_key(existing, ["request_id"])
        existing = existing.select(
            "request_id", fetch_order.alias("counted"), F.col("after").alias("before")
        )
        updates = incoming.join(existing, "request_id", "left")
        updates = updates.filter(
            F.col("counted").isNull() | (fetch_order > F.col("counted"))
        )
        report.append(
            compute_count_deltas(updates).join(user_names, "user_id"), batch_id
        )

    run_stream(states, report, write_batch)
    return RATE_BY_USER.build(report.read().filter(F.col("todo_rows") > 0))


def stream_completion_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the fetches where a todo changed to ``completed`` or ``reopened``."""
    root = f"{resolve_output_root(spark, output_dir)}/streams/completion_changes"
    payloads = extract_todo_payloads(stream_table(spark, data_dir, "todo_responses"))
    states = payloads.select(*TODO_ATTEMPT_KEY, "sent_at", "user_id", "completed")
    observations = Ledger(
        spark, f"{root}/sightings", states.schema, drop_copies, "request_id"
    )
    changes = Ledger.keyed(
        spark, f"{root}/changes", _CHANGES_SCHEMA, TODO_ATTEMPT_KEY, ["batch_no"]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = observations.append(batch.distinct(), batch_id)
        existing = range_pruned_semi_join(
            observations.entries(before=batch_id), incoming, "request_id"
        )
        with cached(existing):
            changes.append(
                _compute_change_updates(incoming, existing).withColumn(
                    "batch_no", F.lit(batch_id)
                ),
                batch_id,
            )

    run_stream(states.filter(F.col("completed").isNotNull()), changes, write_batch)
    return changes.read().filter(F.col("change_kind").isNotNull()).drop("batch_no")


def _compute_change_updates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Detect changes in new observations and re-evaluate existing ones that directly follow them.

    A null ``change_kind`` retracts a change that a late observation has invalidated.
    """
    history = union_by_name([incoming, existing.withColumn("known", F.lit(True))])
    timeline = Timeline.of(history, ["request_id"], FETCH_ORDER)
    history = history.groupBy(*incoming.columns).agg(
        (F.count("known") == 0).alias("is_new")
    )
    history = timeline.with_previous(history, "completed", "is_new")
    has_changed = F.col("completed") != F.col("previous.completed")
    change_columns = {
        "change_kind": F.when(has_changed & F.col("completed"), "completed").when(
            has_changed, "reopened"
        ),
        "previous_run_id": F.col("previous.run_id"),
    }
    should_emit = F.when(F.col("is_new"), has_changed).otherwise(
        F.col("previous.is_new")
    )
    return history.filter(should_emit).withColumns(change_columns)
