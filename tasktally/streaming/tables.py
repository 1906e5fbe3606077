"""Maintain the current todos, current users and enriched todos from the response streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.json_fields import get_variant_array, with_parsed_json
from tasktally.operators.activity import OWNER_LABEL_COLUMNS
from tasktally.operators.cleaning import enrich_todos
from tasktally.operators.joins import lookup_join, require_unique_keys, salted_join
from tasktally.operators.latest import FETCH_ORDER, TODO_ATTEMPT_KEY, get_latest_per_key
from tasktally.schemas import TODO_FIELDS
from tasktally.session import cached, materialize, resolve_output_root
from tasktally.sinks.ledger import Ledger
from tasktally.sources.records import (
    extract_todo_payloads,
    unnest_users,
    extract_user_collections,
    with_duplicate_id_flag,
)
from tasktally.sources.tables import read_users, stream_table
from tasktally.streaming.runner import deduplicate_across_batches, run_stream

_COLLECTION_SCHEMA = "site_id bigint, run_id bigint, attempt int, body string"


def stream_raw_todo_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest cleaned todo for each request id.

    The table itself resolves each key to its latest fetch, so the stream is stateless and the cost
    of a batch does not depend on the number of stored todos.
    """
    payloads = extract_todo_payloads(stream_table(spark, data_dir, "todo_responses"))
    todos = enrich_todos(payloads.select(*TODO_ATTEMPT_KEY, *TODO_FIELDS))
    path = f"{resolve_output_root(spark, output_dir)}/streams/current_todos"
    table = Ledger.keyed(spark, path, todos.schema, ["request_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(get_latest_per_key(batch, ["request_id"]), batch_id)

    run_stream(todos, table, write_batch)
    return table.read().drop("attempt")


def refused_collections(spark: SparkSession, root: str) -> Ledger:
    """Return the ledger of collections rejected by ``stream_user_snapshots`` for duplicate ids."""
    path = f"{root}/streams/refused_collections"
    return Ledger.keyed(spark, path, _COLLECTION_SCHEMA, FETCH_ORDER)


def stream_user_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each site's user snapshot from its latest collection without duplicate ids.

    A site's collection is stored as one row, so replacing it also removes deleted users.
    """
    root = resolve_output_root(spark, output_dir)
    current = Ledger.keyed(
        spark, f"{root}/streams/current_users", _COLLECTION_SCHEMA, ["site_id"]
    )
    rejected = refused_collections(spark, root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # In one pass, select each site's latest valid collection and deduplicate the rejected ones.
        rejection_key = F.when(F.col("ids_repeat"), F.struct(*FETCH_ORDER))
        latest = materialize(
            get_latest_per_key(
                batch.withColumn("refusal", rejection_key), ["site_id", "refusal"]
            )
        )
        current.append(latest.filter("not ids_repeat"), batch_id)
        rejected.append(latest.filter("ids_repeat"), batch_id)

    flagged = with_duplicate_id_flag(
        extract_user_collections(stream_table(spark, data_dir, "user_responses"))
    )
    run_stream(
        flagged.select("site_id", *FETCH_ORDER, "body", "ids_repeat"),
        current,
        write_batch,
    )
    collections = with_parsed_json(current.read(), "body").withColumn(
        "users", get_variant_array("json")
    )
    columns = (
        "site_id",
        "user_id",
        "run_id",
        "user_name",
        "email",
        "city",
        "company_name",
    )
    return unnest_users(collections, "site_id", "run_id").select(*columns)


def stream_enrich_todos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each fetched todo once, with its owner's name, city and company."""
    users = read_users(spark, data_dir).select("user_id", *OWNER_LABEL_COLUMNS)
    require_unique_keys(users, ["user_id"])
    payloads = extract_todo_payloads(stream_table(spark, data_dir, "todo_responses"))
    todos = payloads.select(*TODO_ATTEMPT_KEY, "sent_at", *TODO_FIELDS)
    schema = lookup_join(todos, users, ["user_id"]).schema
    table = Ledger(
        spark,
        f"{resolve_output_root(spark, output_dir)}/streams/enriched_todos",
        schema,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Join per batch rather than on the stream, so hot user ids can be detected and salted.
        with cached(
            deduplicate_across_batches(batch, table, batch_id, TODO_ATTEMPT_KEY)
        ) as new_rows:
            table.append(
                salted_join(new_rows, users, ["user_id"], TODO_ATTEMPT_KEY), batch_id
            )

    run_stream(todos, table, write_batch)
    return table.read()
