"""Find the id ranges left to fetch after interrupted or partially failed runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.arrays import array_literal
from tasktally.operators.joins import salted_join
from tasktally.operators.numbering import number_rows
from tasktally.operators.skew import find_hot_keys
from tasktally.operators.timeline import Timeline
from tasktally.plans.ingest.runs import get_max_run_id, filter_valid_runs
from tasktally.schemas import RESUMABLE_RUN_SCHEMA
from tasktally.session import materialize, resolve_output_root
from tasktally.sinks.editions import publish_table
from tasktally.sources.paths import make_folder
from tasktally.sources.records import extract_todo_payloads
from tasktally.sources.tables import read_table

# The range join between runs and ids is binned into blocks of 2 ** bits consecutive ids. Longer
# ranges use coarser blocks, so that no range spans more than about 2 ** _BITS_PER_LEVEL blocks.
_FINEST_BITS = 7
_BITS_PER_LEVEL = 10


def find_unresolved_ranges(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ranges of unresolved ids for each valid run.

    An id is resolved by a todo or a 404 in the same run or a later one. The ranges are computed as
    the gaps between resolved ids, so ids without a response are never shuffled.
    """
    runs = filter_valid_runs(runs).drop("started_at")
    request_key = ["run_id", "request_id"]
    resolved_requests = extract_todo_payloads(responses).select(*request_key)
    resolved_requests = resolved_requests.union(
        responses.filter(F.col("status") == 404).select(*request_key)
    )
    resolved_ids = resolved_requests.groupBy("request_id").agg(
        F.max("run_id").alias("settled_in")
    )

    # Halve both bounds to avoid overflow on the widest range.
    size_bits = F.length(F.bin(F.shiftright("end_id", 1) - F.shiftright("start_id", 1)))
    level = F.greatest(F.floor((size_bits - _FINEST_BITS) / _BITS_PER_LEVEL), F.lit(0))
    run_ranges = runs.withColumn(
        "bits", (_FINEST_BITS + _BITS_PER_LEVEL * level).cast("int")
    )
    bit_widths = array_literal(
        [bits for (bits,) in run_ranges.select("bits").distinct().collect()], "int"
    )
    block_ids = F.explode(F.sequence(_block("start_id"), _block("end_id")))
    # Force a sort-merge join: Spark's size estimate ignores the explode and may cause a broadcast.
    run_blocks = run_ranges.withColumn("block", block_ids).hint("merge")

    def assign_blocks(df: DataFrame) -> DataFrame:
        return df.withColumn("bits", F.explode(bit_widths)).withColumn(
            "block", _block("request_id")
        )

    join_keys = ["bits", "block"]
    hot_keys = find_hot_keys(assign_blocks(responses), join_keys)
    # A gap ends before each of a run's resolved ids, and the last gap ends at the run's end_id.
    boundaries = materialize(
        salted_join(
            assign_blocks(resolved_ids),
            run_blocks,
            join_keys,
            ["request_id"],
            "inner",
            hot=hot_keys,
        )
        .filter(F.col("request_id").between(F.col("start_id"), F.col("end_id")))
        .filter(F.col("settled_in") >= F.col("run_id"))
        .select(*runs.columns, "request_id", F.lit(False).alias("is_end"))
        .union(runs.select("*", "end_id", F.lit(True)))
    )
    boundaries = Timeline.of(
        boundaries, ["run_id"], ["request_id", "is_end"]
    ).with_previous(boundaries)
    gap_start = F.try_add("previous.request_id", F.lit(1))
    gap_end = F.try_subtract("request_id", F.lit(1))
    gap_bounds = {
        "start_id": F.when(F.col("previous").isNull(), F.col("start_id")).otherwise(
            gap_start
        ),
        "end_id": F.when(F.col("is_end"), F.col("end_id")).otherwise(gap_end),
    }
    return (
        boundaries.withColumns(gap_bounds)
        .filter(F.col("start_id") <= F.col("end_id"))
        .select(*runs.columns)
    )


def as_new_runs(ranges: DataFrame, last_run_id: int) -> DataFrame:
    """Convert ranges to ``fetch_runs`` rows with new, higher run ids and the resumed run's id."""
    numbered = number_rows(ranges, ["run_id", "start_id"])
    new_run_columns = {
        "resumes_run_id": F.col("run_id"),
        "run_id": F.col("row_no") + last_run_id,
        "started_at": F.current_timestamp(),
    }
    return numbered.withColumns(new_run_columns).select(*RESUMABLE_RUN_SCHEMA.names)


def resume_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the id ranges that each run still has to fetch, and write them as new runs.

    The ``resume`` directory can then be used as a ``data_dir`` for the ingest jobs: it contains
    the new runs and two empty response logs.
    """
    runs = read_table(spark, data_dir, "fetch_runs")
    responses = read_table(spark, data_dir, "todo_responses")
    resume_dir = f"{resolve_output_root(spark, output_dir)}/resume"
    new_runs = publish_table(
        as_new_runs(
            find_unresolved_ranges(runs, responses), get_max_run_id(runs, responses)
        ),
        f"{resume_dir}/fetch_runs.parquet",
    )
    for table_name in ("todo_responses", "user_responses"):
        make_folder(spark, f"{resume_dir}/{table_name}.parquet")
    id_count = (F.col("end_id") - F.col("start_id") + 1).alias("id_count")
    resumed_run_id = F.col("resumes_run_id").alias("run_id")
    return new_runs.select(resumed_run_id, "site_id", "start_id", "end_id", id_count)


def _block(id_column: str) -> Column:
    return F.expr(f"shiftright({id_column}, bits)")
