"""Monitor todo request failures: sliding-window error rates and bursts that indicate an outage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tasktally.functions.answers import calls_for_retry, is_success_status
from tasktally.functions.dates import MICROS_PER_HOUR, MICROS_PER_MINUTE
from tasktally.functions.rates import indicator, sums
from tasktally.operators.joins import salted_join, range_pruned_semi_join
from tasktally.operators.latest import TODO_ATTEMPT_KEY, drop_copies
from tasktally.operators.ranges import compute_covering_ranges, in_ranges
from tasktally.operators.stacking import union_by_name
from tasktally.schemas import TABLE_SCHEMAS
from tasktally.session import materialize, resolve_output_root
from tasktally.sinks.ledger import Ledger
from tasktally.sources.tables import stream_table
from tasktally.streaming.runner import deduplicate_across_batches, run_stream

LATE_AFTER_MICROS = MICROS_PER_HOUR
BURST_GAP_MICROS = MICROS_PER_MINUTE
MIN_BURST_FAILURES = 3

_WINDOW_SCHEMA = (
    "window_start timestamp, attempts bigint, failures bigint, failure_share double, "
    "max_elapsed_ms int"
)
# Times are stored as epoch microseconds because Spark writes timestamps without the statistics
# needed for data skipping.
_BURST_SCHEMA = (
    "site_id bigint, first_at bigint, last_at bigint, failures bigint, requests bigint"
)


def late_responses(spark: SparkSession, root: str) -> Ledger:
    """Return the ledger of late rows from ``stream_fetch_error_windows``, intact for replay."""
    return Ledger(
        spark, f"{root}/streams/late_responses", TABLE_SCHEMAS["todo_responses"]
    )


def stream_fetch_error_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate attempts, failures and max latency over one-hour windows sliding every 15 minutes.

    Rows logged over an hour after they were sent are routed to ``late_responses`` instead. Lateness
    depends only on the row, not on processing time, so a replay produces the same windows.
    """
    root = resolve_output_root(spark, output_dir)
    is_late = F.unix_micros("logged_at") - F.unix_micros("sent_at") > LATE_AFTER_MICROS
    responses = stream_table(spark, data_dir, "todo_responses")
    responses = responses.withColumn("body", F.when(is_late, F.col("body")))
    seen = Ledger(spark, f"{root}/streams/error_windows/seen", responses.schema)
    windows = Ledger(
        spark,
        f"{root}/streams/error_windows/totals",
        _WINDOW_SCHEMA,
        _aggregate_by_window,
    )
    late_ledger = late_responses(spark, root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = seen.append(
            deduplicate_across_batches(batch, seen, batch_id, TODO_ATTEMPT_KEY),
            batch_id,
        )
        late_ledger.append(new_rows.filter(is_late), batch_id)
        entries = new_rows.filter(~is_late).select(
            F.window("sent_at", "1 hour", "15 minutes")["start"].alias("window_start"),
            F.lit(1).alias("attempts"),
            indicator(~is_success_status()).alias("failures"),
            F.col("elapsed_ms").alias("max_elapsed_ms"),
        )
        windows.append(_aggregate_by_window(entries), batch_id)

    run_stream(responses, windows, write_batch)
    return windows.read()


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect per-site bursts of at least three retryable failures with gaps of at most a minute.

    Bursts of any size are stored, since a late failure can extend or merge them. Each batch reads
    only the affected time ranges and recounts only the bursts within them.
    """
    root = f"{resolve_output_root(spark, output_dir)}/streams/failure_bursts"
    responses = stream_table(spark, data_dir, "todo_responses")
    sent_at = F.unix_micros("sent_at").alias("sent_at")
    retryable = responses.filter(calls_for_retry()).select(
        "site_id", sent_at, *TODO_ATTEMPT_KEY
    )
    failures = Ledger(
        spark, f"{root}/failures", retryable.schema, drop_copies, "sent_at"
    )
    bursts = Ledger(
        spark, f"{root}/bursts", _BURST_SCHEMA, _drop_superseded_bursts, "last_at"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = failures.append(batch.distinct(), batch_id)
        affected_bursts = materialize(
            _find_affected_bursts(incoming, bursts.entries(before=batch_id))
        )
        time_ranges = compute_covering_ranges(affected_bursts, "first_at", "last_at")
        failures_in_range = failures.entries().filter(in_ranges("sent_at", time_ranges))
        bursts.append(
            _count_burst_failures(affected_bursts, failures_in_range), batch_id
        )

    run_stream(retryable, bursts, write_batch)
    timestamps = {name: F.timestamp_micros(name) for name in ("first_at", "last_at")}
    return (
        bursts.read()
        .filter(F.col("failures") >= MIN_BURST_FAILURES)
        .withColumns(timestamps)
    )


def _aggregate_by_window(entries: DataFrame) -> DataFrame:
    return entries.groupBy("window_start").agg(
        *sums("attempts", "failures"),
        (F.sum("failures") / F.sum("attempts")).alias("failure_share"),
        F.max("max_elapsed_ms").alias("max_elapsed_ms"),
    )


def _find_affected_bursts(incoming: DataFrame, stored_bursts: DataFrame) -> DataFrame:
    """Return the time range of each burst with a new failure, after merging with stored bursts.

    Failures in the same ``BURST_GAP_MICROS`` slot always share a burst, so they are pre-aggregated
    into one interval. This bounds a site's window partition by elapsed time, not failure count.
    """
    bounds = [F.min("sent_at").alias("first_at"), F.max("sent_at").alias("last_at")]
    new_intervals = incoming.groupBy(
        "site_id", _slot_start("sent_at").alias("new_slot")
    ).agg(*bounds)
    cutoff = incoming.agg(F.min("sent_at") - BURST_GAP_MICROS).first()[0]
    recent = stored_bursts.filter(F.col("last_at") >= F.lit(cutoff))
    intervals = union_by_name(
        [new_intervals, range_pruned_semi_join(recent, incoming, "site_id")]
    )
    starts_burst = indicator(
        F.col("first_at") - _max_preceding_end() > BURST_GAP_MICROS
    )
    return (
        intervals.withColumn("starts_burst", starts_burst)
        .withColumn("burst_no", F.sum("starts_burst").over(_widest_first_window()))
        .groupBy("site_id", "burst_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.count("new_slot").alias("new_slots"),
        )
        .filter(F.col("new_slots") > 0)
    )


def _count_burst_failures(bursts: DataFrame, failures: DataFrame) -> DataFrame:
    """Count failures per burst. A site's bursts never share a slot, so an equi-join suffices."""
    slot_starts = F.sequence(
        _slot_start("first_at"), _slot_start("last_at"), F.lit(BURST_GAP_MICROS)
    )
    burst_slots = bursts.withColumn("slot", F.explode(slot_starts))
    failures = failures.withColumn("slot", _slot_start("sent_at"))
    burst_key = ["site_id", "first_at", "last_at"]
    return (
        salted_join(
            failures, burst_slots, ["site_id", "slot"], TODO_ATTEMPT_KEY, "inner"
        )
        .select(*burst_key, *TODO_ATTEMPT_KEY)
        .distinct()
        .groupBy(*burst_key)
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("request_id").alias("requests"),
        )
    )


def _drop_superseded_bursts(bursts: DataFrame) -> DataFrame:
    """Drop bursts contained in another. Bursts only grow, so these are exactly the stale ones."""
    with_preceding_end = bursts.withColumn("reached", _max_preceding_end())
    is_current = F.col("reached").isNull() | (F.col("reached") < F.col("first_at"))
    return with_preceding_end.filter(is_current).drop("reached")


def _widest_first_window() -> WindowSpec:
    return Window.partitionBy("site_id").orderBy(
        "first_at", F.desc("last_at"), F.desc("failures")
    )


def _max_preceding_end() -> Column:
    """Return the latest end time among the site's preceding intervals."""
    return F.max("last_at").over(
        _widest_first_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def _slot_start(micros_col: str) -> Column:
    return F.col(micros_col) - F.pmod(micros_col, F.lit(BURST_GAP_MICROS))
