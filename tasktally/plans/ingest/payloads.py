"""Parse successful todo responses and quarantine invalid bodies."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions import json_fields
from tasktally.functions.answers import is_success_status
from tasktally.operators.latest import TODO_ATTEMPT_KEY
from tasktally.schemas import TODO_SCHEMA, TODO_FIELDS
from tasktally.session import materialize, resolve_output_root
from tasktally.sinks.editions import publish_table
from tasktally.sources.records import todo_columns
from tasktally.sources.tables import read_table


def classify_response_bodies(responses: DataFrame) -> DataFrame:
    """Return deduplicated 2xx responses with a ``verdict``, well-typed fields and any invalid body.

    The verdicts are ``malformed``, ``not_object``, ``empty``, ``mistyped`` and ``ok``.
    """
    is_mistyped = reduce(
        or_,
        [
            json_fields.has_type_mismatch("json", TODO_SCHEMA, name)
            for name in TODO_SCHEMA.names
        ],
    )
    validation_status = (
        F.when(F.col("json").isNull(), "malformed")
        .when(~json_fields.is_json_object("body"), "not_object")
        .when(~json_fields.is_nonempty_json_object("body"), "empty")
        .when(is_mistyped, "mistyped")
        .otherwise("ok")
    )
    return (
        json_fields.with_parsed_json(responses.filter(is_success_status()), "body")
        .withColumns({"verdict": validation_status, **todo_columns()})
        .withColumn("body", F.when(F.col("verdict") != "ok", F.col("body")))
        .select(*TODO_ATTEMPT_KEY, "verdict", *TODO_FIELDS, "body")
        .distinct()
    )


def parse_todo_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse successful todo responses, and quarantine empty, malformed and mistyped bodies."""
    classified = materialize(
        classify_response_bodies(read_table(spark, data_dir, "todo_responses"))
    )
    invalid_responses = classified.filter(F.col("verdict") != "ok").drop(*TODO_FIELDS)
    publish_table(
        invalid_responses,
        f"{resolve_output_root(spark, output_dir)}/quarantine/todo_bodies",
    )
    return classified.drop("body")
