"""Parse todos and users from JSON in response bodies or files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasktally.functions import json_fields
from tasktally.functions.answers import is_success_status
from tasktally.functions.arrays import evaluate_once, has_duplicates
from tasktally.operators.latest import TODO_ATTEMPT_KEY
from tasktally.operators.timeline import Timeline
from tasktally.schemas import TODO_SCHEMA, TODO_FIELDS, USER_SCHEMA, USER_FIELDS


def todo_columns() -> dict[str, Column]:
    """Extract the four todo columns from the ``json`` variant; missing or mistyped ones are null."""
    return json_fields.decode("json", TODO_SCHEMA, TODO_FIELDS)


def is_payload() -> Column:
    """Check for a 2xx response with a non-empty JSON object. Requires the ``json`` column."""
    return (
        is_success_status()
        & F.col("json").isNotNull()
        & json_fields.is_nonempty_json_object("body")
    )


def is_collection() -> Column:
    """Check for a 2xx response with a non-empty JSON array. Requires the ``json`` column."""
    return (
        is_success_status()
        & F.col("json").isNotNull()
        & json_fields.is_nonempty_json_array("body")
    )


def extract_todo_payloads(responses: DataFrame) -> DataFrame:
    """Return responses containing a todo, with its fields as columns. Keeps duplicate log rows."""
    return (
        json_fields.with_parsed_json(responses, "body")
        .filter(is_payload())
        .withColumns(todo_columns())
    )


def deduplicate_payloads(
    responses: DataFrame, *columns: str, along: Timeline | None = None
) -> DataFrame:
    """Return the key and ``columns`` of each distinct payload, decoding bodies before the shuffle.

    If a timeline is passed as ``along``, its windows can then be applied without another shuffle.
    """
    payloads = extract_todo_payloads(responses).select(*TODO_ATTEMPT_KEY, *columns)
    return along.distinct(payloads) if along else payloads.distinct()


def extract_user_collections(responses: DataFrame) -> DataFrame:
    """Return responses containing users, parsed into a ``users`` array. Keeps duplicate log rows."""
    parsed = json_fields.with_parsed_json(responses, "body").filter(is_collection())
    return parsed.withColumn("users", json_fields.get_variant_array("json")).drop(
        "json"
    )


def with_duplicate_id_flag(collections: DataFrame) -> DataFrame:
    """Add ``ids_repeat``, which flags duplicate ids in ``users``. Missing ids compare as equal."""
    ids = F.transform("users", lambda user: json_fields.field(user, USER_SCHEMA, "id"))
    return (
        collections.withColumn("_ids", evaluate_once(ids))
        .withColumn("ids_repeat", F.coalesce(has_duplicates("_ids"), F.lit(False)))
        .drop("_ids")
    )


def unnest_users(collections: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``users`` into flat rows with ``keep_columns`` and a 1-based position ``user_no``."""
    # posexplode_outer stops the optimizer from decoding the array again to check if it is empty.
    exploded = collections.select(
        *keep_columns, F.posexplode_outer("users").alias("place", "member")
    )
    fields = json_fields.decode("member", USER_SCHEMA, USER_FIELDS)
    return exploded.filter(F.col("place").isNotNull()).select(
        *keep_columns,
        (F.col("place") + 1).alias("user_no"),
        *[value.alias(name) for name, value in fields.items()],
    )
