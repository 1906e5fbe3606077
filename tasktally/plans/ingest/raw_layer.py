"""The raw layer: complete response bodies, accumulated across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.json_fields import get_variant_array, with_parsed_json
from tasktally.operators.latest import (
    FETCH_ORDER,
    get_latest_per_key,
    filter_since_earliest_run,
)
from tasktally.operators.stacking import union_by_name
from tasktally.plans.ingest.fetch import get_saved_collections, get_saved_todos
from tasktally.plans.ingest.runs import filter_valid_runs
from tasktally.session import run_in_parallel, materialize, resolve_output_root
from tasktally.sinks.ledger import Ledger
from tasktally.sources.records import (
    todo_columns,
    extract_todo_payloads,
    unnest_users,
    extract_user_collections,
)
from tasktally.sources.tables import read_fetch_log, read_table

# new_run flags the first body stored per request id and run, so summing it counts the runs.
_TODO_SCHEMA = (
    "request_id bigint, run_id bigint, attempt int, body string, new_run boolean"
)
_USERS_SCHEMA = "site_id bigint, run_id bigint, attempt int, document string"


class RawLayer:
    """Raw storage for todos keyed by request id and users keyed by site, in one output directory.

    Only successful fetches are upserted, so a failed fetch leaves the previous record in place.
    Loads are idempotent: records that are already stored are skipped.
    Compaction drops superseded bodies and retains only their keys.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._todos = Ledger(
            spark, f"{root}/raw/todos", _TODO_SCHEMA, _compact_entries, "run_id"
        )
        self._users = Ledger.keyed(
            spark, f"{root}/raw/users", _USERS_SCHEMA, ["site_id"]
        )

    def save_todos(self, payloads: DataFrame, runs: DataFrame) -> None:
        """Append todo bodies fetched by ``runs``, at most one per run and request id."""
        request_key = ["run_id", "request_id"]
        recent_entries = filter_since_earliest_run(self._todos.entries(), runs)
        stored_attempts = recent_entries.groupBy(*request_key).agg(
            F.max("attempt").alias("stored")
        )
        self._todos.append(
            payloads.join(stored_attempts, request_key, "left")
            .withColumn("new_run", F.col("stored").isNull())
            .filter(F.col("new_run") | (F.col("attempt") > F.col("stored")))
        )

    def save_users(self, collections: DataFrame) -> None:
        """Upsert each site's latest user collection if it is newer than the stored version."""
        version = F.struct(*FETCH_ORDER)
        stored_versions = self._users.read().select("site_id", version.alias("stored"))
        self._users.append(
            get_latest_per_key(
                collections.select("site_id", *FETCH_ORDER, "body"), ["site_id"]
            )
            .join(stored_versions, "site_id", "left")
            .filter(F.col("stored").isNull() | (version > F.col("stored")))
            .withColumn("document", F.concat(F.lit('{"users": '), "body", F.lit("}")))
        )

    def run_ids(self) -> DataFrame:
        """Return the ``run_id`` of every stored entry."""
        return (
            self._todos.entries()
            .select("run_id")
            .union(self._users.entries().select("run_id"))
        )

    def todo_bodies(self) -> DataFrame:
        """Return the latest body, first run and number of runs saved for each request id."""
        version = F.when(F.col("body").isNotNull(), F.struct(*FETCH_ORDER))
        latest_record = F.max_by(F.struct(*FETCH_ORDER, "body"), version)
        per_request = self._todos.entries().groupBy("request_id")
        return per_request.agg(
            latest_record.alias("newest"),
            F.min("run_id").alias("first_run_id"),
            F.count_if("new_run").alias("runs_saved"),
        ).select("request_id", "newest.*", "first_run_id", "runs_saved")

    def todos_saved_per_run(self, runs: DataFrame) -> DataFrame:
        """Count the todos saved per run, starting from the earliest run in ``runs``."""
        recent_entries = filter_since_earliest_run(self._todos.entries(), runs)
        return recent_entries.groupBy("run_id").agg(
            F.count_if("new_run").alias("todos_saved")
        )

    def todos(self) -> DataFrame:
        """Return the latest parsed todo for every id ever fetched."""
        fields = todo_columns()
        parsed = with_parsed_json(
            _latest_todos(self._todos.entries()), "body"
        ).withColumns(fields)
        return parsed.select("request_id", *fields)

    def user_documents(self) -> DataFrame:
        """Return each site's current JSON document, with its collection under the ``users`` key."""
        return self._users.read()

    def users(self) -> DataFrame:
        """Return the current users of all sites, flattened."""
        documents = with_parsed_json(self.user_documents(), "document")
        collections = documents.withColumn(
            "users", get_variant_array("json", "$.users")
        )
        return unnest_users(collections, "site_id", "run_id")


def ingest(
    layer: RawLayer,
    runs: DataFrame,
    todo_responses: DataFrame,
    user_responses: DataFrame,
) -> DataFrame:
    """Save the records fetched by valid runs and return the counts per run.

    The two sources are saved in parallel, and each runs to completion even if the other raises.
    """

    def ingest_todos() -> DataFrame:
        layer.save_todos(get_saved_todos(runs, todo_responses), runs)
        return layer.todos_saved_per_run(runs)

    def ingest_users() -> DataFrame:
        user_count = F.size("users").cast("long").alias("users_saved")
        collections = get_saved_collections(runs, user_responses)
        collections = materialize(
            collections.select("site_id", *FETCH_ORDER, "body", user_count)
        )
        layer.save_users(collections)
        return collections.select("run_id", "users_saved")

    todo_counts, user_counts = run_in_parallel(
        runs.sparkSession, ingest_todos, ingest_users
    )
    todos_requested = (F.col("end_id") - F.col("start_id") + 1).alias("todos_requested")
    return (
        filter_valid_runs(runs)
        .select("run_id", "site_id", todos_requested)
        .join(todo_counts, "run_id", "left")
        .join(user_counts, "run_id", "left")
        .fillna(0, ["todos_saved", "users_saved"])
    )


def ingest_raw_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest todos and users from valid runs into the raw layer and count saved records per run."""
    return ingest(
        RawLayer(spark, resolve_output_root(spark, output_dir)),
        *read_fetch_log(spark, data_dir),
    )


def raw_todo_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all logged todo bodies into the raw layer and return the latest per request id."""
    layer = RawLayer(spark, resolve_output_root(spark, output_dir))
    responses = read_table(spark, data_dir, "todo_responses")
    bodies = extract_todo_payloads(responses).select("request_id", *FETCH_ORDER, "body")
    layer.save_todos(
        get_latest_per_key(bodies, ["run_id", "request_id"]), runs=responses
    )
    return layer.todo_bodies()


def raw_user_snapshot_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each site's user snapshot with its latest logged, non-empty collection."""
    layer = RawLayer(spark, resolve_output_root(spark, output_dir))
    layer.save_users(
        extract_user_collections(read_table(spark, data_dir, "user_responses"))
    )
    columns = (
        "site_id",
        "user_no",
        "run_id",
        "user_id",
        "user_name",
        "city",
        "company_name",
    )
    return layer.users().select(*columns)


def _latest_todos(entries: DataFrame) -> DataFrame:
    return get_latest_per_key(
        entries.filter(F.col("body").isNotNull()).drop("new_run"), ["request_id"]
    )


def _compact_entries(entries: DataFrame) -> DataFrame:
    """Retain the latest body per id and, in separate files, the keys of all entries ever saved."""
    key_history = entries.groupBy("request_id", "run_id").agg(
        F.max("attempt").alias("attempt"), F.bool_or("new_run").alias("new_run")
    )
    return union_by_name([_latest_todos(entries), key_history])
