"""Strict JSON decoding.

``from_json`` coerces numbers for string fields, accepts single quotes and ignores trailing
content after the first value. Variants preserve each value's JSON type, so a field with a type
mismatch can become null without affecting the other fields.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tasktally.functions.arrays import evaluate_once

# A variant is limited to 128 MiB and can be several times larger than its source text.
_SAFE_VARIANT_BYTES = 8 << 20


def with_parsed_json(df: DataFrame, text_col: str) -> DataFrame:
    """Add the variant column ``json``, null unless ``text_col`` is exactly one JSON value.

    Duplicate keys resolve to the last value. Spark supports this only through a session config,
    which this function enables. A well-formed array or object that is too large for Spark to
    decode fails the job instead of being treated as malformed.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after one value, so parse "[text,sentinel]" to detect trailing content.
    # The sentinel is a hash of the text so that the input cannot spoof it.
    sentinel = F.xxhash64(text_col)
    is_flat = _ends_at_first_brace(text_col)
    wrapped = F.concat(F.lit("["), text_col, F.lit(","), sentinel, F.lit("]"))
    parsed = F.try_parse_json(F.when(is_flat, F.col(text_col)).otherwise(wrapped))
    sentinel_matches = F.try_variant_get("_parsed", "$[1]", "bigint") == sentinel
    unwrapped = F.try_variant_get("_parsed", "$[0]", "variant")
    value = F.when(is_flat, F.col("_parsed")).when(sentinel_matches, unwrapped)
    is_too_large = (
        (F.octet_length(text_col) > _SAFE_VARIANT_BYTES)
        & F.col("_parsed").isNull()
        & F.json_array_length(wrapped).eqNullSafe(2)
    )
    error_message = F.format_string(
        "JSON of %d bytes is too large to decode", F.octet_length(text_col)
    )
    value = F.when(is_too_large, F.raise_error(error_message)).otherwise(value)
    return (
        df.withColumn("_parsed", evaluate_once(parsed))
        .withColumn("json", evaluate_once(value))
        .drop("_parsed")
    )


def is_json_object(text_col: str) -> Column:
    """Return whether the text is an object. Assumes valid JSON."""
    return F.col(text_col).rlike(r"^\s*\{")


def is_nonempty_json_object(text_col: str) -> Column:
    """Return whether the text is an object with at least one key. Assumes valid JSON."""
    return F.col(text_col).rlike(r'^\s*\{\s*"')


def is_nonempty_json_array(text_col: str) -> Column:
    """Return whether the text is an array with at least one element. Assumes valid JSON."""
    return F.col(text_col).rlike(r"^\s*\[\s*[^\s\]]")


def get_variant_array(variant: Column | str, path: str = "$") -> Column:
    """Extract the value at ``path`` as an array of variants; null if it is not an array."""
    return F.try_variant_get(variant, path, "array<variant>")


def field(variant: Column | str, schema: StructType, path: str) -> Column:
    """Extract the field at a dotted ``path``; null unless its type matches ``schema``."""
    expected_type = _declared_type(schema, path)
    if expected_type == "STRING":
        # Only JSON strings can be cast to binary, so no separate type check is needed.
        return F.try_variant_get(variant, f"$.{path}", "binary").cast("string")
    value = F.try_variant_get(variant, f"$.{path}", expected_type)
    return F.when(_actual_type(variant, path) == expected_type, value)


def decode(
    variant: Column | str, schema: StructType, fields: Mapping[str, str]
) -> dict[str, Column]:
    """Build flat columns for ``withColumns`` from a mapping of names to paths in ``schema``."""
    return {name: field(variant, schema, path) for name, path in fields.items()}


def has_type_mismatch(variant: Column | str, schema: StructType, path: str) -> Column:
    """Return whether the field is present, non-null and of a type that differs from ``schema``."""
    is_valid_type = _actual_type(variant, path).isin(
        "VOID", _declared_type(schema, path)
    )
    return F.coalesce(~is_valid_type, F.lit(False))


def json_type(variant: Column | str) -> Column:
    """Return a variant's JSON type name: null, boolean, string, array, object or number."""
    spark_type = F.substring_index(F.schema_of_variant(variant), "<", 1)
    type_names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = F.create_map(
        *[F.lit(name) for pair in type_names.items() for name in pair]
    )
    return F.coalesce(F.try_element_at(lookup, spark_type), F.lit("number"))


def _ends_at_first_brace(text_col: str) -> Column:
    """Detect the common case of a flat object with no trailing content."""
    prefix_bytes = F.octet_length(F.substring_index(text_col, "}", 1))
    return F.col(text_col).startswith("{") & (
        prefix_bytes == F.octet_length(text_col) - 1
    )


def _actual_type(variant: Column | str, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{path}", "variant"))


def _declared_type(schema: DataType, path: str) -> str:
    for name in path.split("."):
        schema = schema[name].dataType
    return schema.simpleString().upper()
