"""Todo lifecycle: version history, time to completion and upstream deletions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.dates import MICROS_PER_HOUR
from tasktally.functions.rates import indicator
from tasktally.operators.joins import salted_join
from tasktally.operators.latest import FETCH_ORDER
from tasktally.operators.quantiles import median, with_cumulative_counts
from tasktally.operators.skew import find_hot_keys
from tasktally.operators.timeline import Timeline
from tasktally.schemas import TODO_FIELDS
from tasktally.session import materialize
from tasktally.sources.records import deduplicate_payloads, extract_todo_payloads
from tasktally.sources.tables import read_table, read_todos, read_users


def todo_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history per request id, with observation counts and validity intervals.

    A new version starts whenever a decoded field differs from the previous fetch. Reverting to
    earlier values therefore creates a version, while a change in JSON formatting does not.
    """
    responses = read_table(spark, data_dir, "todo_responses")
    timeline = Timeline.of(responses, ["request_id"], FETCH_ORDER)
    observations = deduplicate_payloads(
        responses, "sent_at", *TODO_FIELDS, along=timeline
    )
    observations = observations.withColumn("record", F.struct(*TODO_FIELDS)).drop(
        *TODO_FIELDS
    )
    is_last = F.col("is_last")
    observation_no = F.col("seen")
    version_no = F.col("version_no")
    flagged = timeline.with_next(observations, "record", "sent_at").select(
        *observations.columns,
        (~F.col("record").eqNullSafe(F.col("next.record"))).alias("is_last"),
        F.col("next.sent_at").alias("valid_to"),
    )
    numbered = timeline.with_running_sum(
        flagged, seen=F.lit(1), version_no=indicator(is_last)
    )
    # Represent each version by its last observation. It starts where the previous version ended, or
    # at the id's first observation. Unlike grouping by version, this preserves the sort order.
    boundaries = numbered.filter(is_last | (observation_no == 1))
    versions = timeline.with_previous(boundaries, "seen", "sent_at", "valid_to").filter(
        is_last
    )
    previous_observation_no = F.when(version_no > 1, F.col("previous.seen")).otherwise(
        0
    )
    valid_from = (
        F.when(version_no > 1, F.col("previous.valid_to"))
        .when(observation_no > 1, F.col("previous.sent_at"))
        .otherwise(F.col("sent_at"))
    )
    return versions.select(
        "request_id",
        version_no.cast("int"),
        "record.*",
        (observation_no - previous_observation_no).alias("sightings"),
        valid_from.alias("valid_from"),
        "valid_to",
    )


def compute_open_durations(responses: DataFrame) -> DataFrame:
    """Return each todo's owner when first seen open and the ``micros`` until seen completed."""
    observations = (
        extract_todo_payloads(responses)
        .filter(F.col("completed").isNotNull())
        .select("request_id", *FETCH_ORDER, "user_id", "completed", _sent_micros())
        .distinct()
    )
    order_by = ["sent", *FETCH_ORDER]
    timeline = Timeline.of(
        responses.select("*", _sent_micros()), ["request_id"], order_by
    )
    open_event = F.when(~F.col("completed"), F.struct(*order_by, "user_id"))
    micros_to_completion = F.when(
        F.col("completed"), F.col("sent") - F.col("opened.sent")
    )
    return (
        timeline.with_running_min(observations, opened=open_event)
        .filter(F.col("opened").isNotNull())
        .groupBy("request_id", F.col("opened.user_id").alias("user_id"))
        .agg(F.min(micros_to_completion).alias("micros"))
    )


def time_to_completion_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-company mean and exact median hours from first seen open to next seen completed."""
    open_durations = materialize(
        compute_open_durations(read_table(spark, data_dir, "todo_responses"))
    )
    employees = read_users(spark, data_dir).filter(F.col("company_name").isNotNull())
    duration_counts = (
        salted_join(open_durations, employees, ["user_id"], ["request_id"], "inner")
        .groupBy("company_name", "micros")
        .agg(F.count("*").alias("todos"))
    )
    closed_count = F.max("group_count")
    total_micros = F.sum(F.col("micros").cast("decimal(19,0)") * F.col("todos")).cast(
        "double"
    )
    cumulative = with_cumulative_counts(
        duration_counts, ["company_name"], "micros", "todos"
    )
    return cumulative.groupBy("company_name").agg(
        F.sum("todos").alias("opened_todos"),
        closed_count.alias("closed_todos"),
        (F.try_divide(total_micros, closed_count) / MICROS_PER_HOUR).alias(
            "mean_hours"
        ),
        (median("micros") / MICROS_PER_HOUR).alias("median_hours"),
    )


def deleted_upstream_todos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored todos whose latest definitive response was a 404. Reports still count them."""
    responses = read_table(spark, data_dir, "todo_responses")
    fetch_key = F.struct(*FETCH_ORDER)
    last_seen = (
        extract_todo_payloads(responses)
        .groupBy("request_id")
        .agg(F.max(fetch_key).alias("last_seen"))
    )
    not_found = responses.filter("status = 404").select(
        "request_id", *FETCH_ORDER, "sent_at"
    )
    hot_keys = find_hot_keys(not_found, ["request_id"])
    missing = (
        salted_join(
            not_found.distinct(), last_seen, ["request_id"], FETCH_ORDER, hot=hot_keys
        )
        .filter(F.col("last_seen").isNull() | (fetch_key > F.col("last_seen")))
        .groupBy("request_id")
        .agg(F.count("*").alias("misses"), F.min("sent_at").alias("missing_since"))
    )
    stored_todos = read_todos(spark, data_dir).select(
        "request_id", "todo_id", "user_id", "completed"
    )
    return stored_todos.join(missing, "request_id")


def _sent_micros() -> Column:
    return F.unix_micros("sent_at").alias("sent")
