"""Fetch health metrics: failures, retries, latency and concurrency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.answers import has_status_class, is_success_status
from tasktally.functions.dates import MICROS_PER_MILLISECOND, utc_date
from tasktally.functions.rates import sums
from tasktally.operators.quantiles import percentile, with_cumulative_counts
from tasktally.operators.timeline import Timeline
from tasktally.plans.ingest.runs import with_defaults
from tasktally.sources.tables import read_attempts, read_table

_REQUEST_KEY = ("source_name", "run_id", "request_id")
_RESULT_COLUMNS = (
    "successes",
    "client_errors",
    "server_errors",
    "timeouts",
    "other_failures",
)


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempts by result, retries, runs and exact p50/p95 latency per source and UTC day."""
    result = (
        F.when(is_success_status(), "successes")
        .when(has_status_class(4), "client_errors")
        .when(has_status_class(5), "server_errors")
        .when(F.col("status").isNull() & (F.col("failure") == "timeout"), "timeouts")
        .otherwise("other_failures")
    )
    attempt_log = read_attempts(spark, data_dir).withColumn(
        "sent_date", utc_date("sent_at")
    )
    group_keys = ["source_name", "sent_date"]
    histogram = (
        attempt_log.select(
            *_REQUEST_KEY, "attempt", "sent_date", "elapsed_ms", result.alias("result")
        )
        .distinct()
        .groupBy(*group_keys, "elapsed_ms")
        .agg(
            F.count("*").alias("attempts"),
            *[
                F.count_if(F.col("result") == name).alias(name)
                for name in _RESULT_COLUMNS
            ],
            F.count_if(F.col("attempt") > 1).alias("retries"),
        )
    )
    count_columns = ("attempts", *_RESULT_COLUMNS, "retries")
    cumulative = with_cumulative_counts(histogram, group_keys, "elapsed_ms", "attempts")
    daily_metrics = cumulative.groupBy(*group_keys).agg(
        *sums(*count_columns),
        percentile("elapsed_ms", 50).alias("p50_ms"),
        percentile("elapsed_ms", 95).alias("p95_ms"),
    )
    run_counts = attempt_log.groupBy(*group_keys).agg(
        F.count_distinct("run_id").alias("runs")
    )
    return daily_metrics.join(run_counts, group_keys).select(
        *group_keys, *count_columns, "runs", "p50_ms", "p95_ms"
    )


def retry_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures, retries and recoveries per source, attempt number and failure cause."""
    cause = F.coalesce(F.col("status").cast("string"), "failure", F.lit("unknown"))
    attempt_log = read_attempts(spark, data_dir).select(
        *_REQUEST_KEY,
        "attempt",
        (-F.col("attempt").cast("long")).alias("latest_first"),
        F.when(~is_success_status(), cause).alias("cause"),
    )
    by_attempt_desc = Timeline.of(attempt_log, _REQUEST_KEY, ["latest_first"])
    attempts = by_attempt_desc.with_previous(attempt_log.distinct(), "attempt", "cause")
    attempts = by_attempt_desc.with_running_max(
        attempts, recovered=F.col("cause").isNull()
    )
    retry = F.col("previous")
    next_succeeded = (retry["attempt"] - 1 == F.col("attempt")) & retry[
        "cause"
    ].isNull()
    failures = attempts.filter(F.col("cause").isNotNull())
    return failures.groupBy("source_name", "attempt", "cause").agg(
        F.count("*").alias("failures"),
        F.count(retry).alias("retried"),
        F.count_if(next_succeeded).alias("next_succeeded"),
        F.count_if("recovered").alias("recovered"),
    )


def run_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's peak todo request concurrency, its time, and whether it exceeded the limit.

    Uses a sweep line to avoid pairwise comparisons: each attempt emits +1 at its start and -1 at
    its end, and the peak is the maximum of the running sum.
    """
    start = F.unix_micros("sent_at")
    end = start + F.col("elapsed_ms").cast("long") * MICROS_PER_MILLISECOND
    events = F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("instant", "step")
    attempts = read_table(spark, data_dir, "todo_responses").filter(
        F.col("elapsed_ms") > 0
    )
    by_time = Timeline.of(
        attempts.withColumn("instant", start), ["run_id"], ["instant"]
    )
    deltas = (
        attempts.select("run_id", "request_id", "attempt", "sent_at", "elapsed_ms")
        .distinct()
        .select("run_id", events)
        .groupBy("run_id", "instant")
        .agg(*sums("step"))
    )
    in_flight_counts = by_time.with_running_sum(deltas, in_flight=F.col("step"))
    first_peak_time = F.max_by("instant", F.struct("in_flight", -F.col("instant")))
    peaks = in_flight_counts.groupBy("run_id").agg(
        F.max("in_flight").alias("peak"),
        F.timestamp_micros(first_peak_time).alias("peak_at"),
    )
    peak = F.coalesce("peak", F.lit(0))
    runs = with_defaults(read_table(spark, data_dir, "fetch_runs"))
    return runs.join(peaks, "run_id", "left").select(
        "run_id",
        peak.alias("peak_in_flight"),
        "peak_at",
        F.col("concurrency").alias("allowed"),
        (peak > F.greatest("concurrency", F.lit(0))).alias("exceeded"),
    )
