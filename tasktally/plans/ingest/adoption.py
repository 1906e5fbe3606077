"""Migrate a folder of raw JSON files into the raw layer without refetching its ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.json_fields import with_parsed_json
from tasktally.plans.ingest.raw_layer import RawLayer
from tasktally.session import materialize, resolve_output_root
from tasktally.sources.folders import is_users_file, read_folder
from tasktally.sources.records import extract_todo_payloads, extract_user_collections

# Each todo file is named after its request id.
_TODO_FILE_PATTERN = r"\Atodos/todo_(0|-?[1-9][0-9]*)\.json\z"


def import_raw_folder(
    spark: SparkSession, folder: str, output_dir: str, site_id: int = 0
) -> DataFrame:
    """Load a raw folder into the raw layer and return the paths of rejected files.

    The files are treated as responses from run 0, so any fetched data supersedes them.
    """
    metadata = {"run_id": 0, "attempt": 1, "site_id": site_id, "status": 200}
    responses = materialize(
        read_folder(spark, folder).select(
            "file_path",
            F.regexp_extract("file_path", _TODO_FILE_PATTERN, 1)
            .try_cast("long")
            .alias("request_id"),
            F.col("file_text").alias("body"),
            *[F.lit(value).alias(name) for name, value in metadata.items()],
        )
    )
    if responses.isEmpty():
        raise FileNotFoundError(f"there are no todo or users files in {folder}")
    todos = extract_todo_payloads(responses.filter(F.col("request_id").isNotNull()))
    users_array = F.to_json(F.try_variant_get("json", "$.users", "variant"))
    documents = with_parsed_json(responses.filter(is_users_file()), "body")
    collections = extract_user_collections(documents.withColumn("body", users_array))

    layer = RawLayer(spark, resolve_output_root(spark, output_dir))
    layer.save_todos(todos, runs=responses)
    layer.save_users(collections)
    imported_paths = todos.select("file_path").union(collections.select("file_path"))
    return responses.select("file_path").subtract(imported_paths)
