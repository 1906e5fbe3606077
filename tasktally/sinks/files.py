"""Readers and writers for spreadsheet-compatible CSV, JSON Lines and plain Parquet.

Each write creates a directory of part files. Sort order is preserved if they are read by name.
With ``split_by``, the output is partitioned by that column, which is omitted from the part files.
"""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

_log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Escape quotes by doubling, preserve whitespace, and write nulls and empty strings as empty fields.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def save_csv(rows: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write CSV in which every file starts with a byte order mark and the header."""
    first_column, *other_columns = rows.columns
    formatted = rows.select(*map(_cell, rows.schema)).toDF(
        BYTE_ORDER_MARK + first_column, *other_columns
    )
    _create_writer(formatted, split_by).options(**_CSV_DIALECT).csv(path)
    _log.info("Wrote %s", path)


def save_json(rows: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write one UTF-8 JSON record per line, including null fields."""
    _create_writer(rows, split_by).option("ignoreNullFields", False).json(path)
    _log.info("Wrote %s", path)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back to avoid recomputation."""
    _create_writer(rows).parquet(path)
    _log.info("Wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV written by ``save_csv``. Empty strings are read as null."""
    return spark.read.schema(schema).options(multiLine=True, **_CSV_DIALECT).csv(path)


def load_json(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read JSON written by ``save_json``."""
    return spark.read.schema(schema).json(path)


def csv_record(schema: StructType) -> Column:
    """Serialize a row of ``schema`` as ``save_csv`` would, without the line terminator."""
    return F.array_join(F.array(*map(_quote_csv_field, schema)), ",", "")


def _create_writer(rows: DataFrame, split_by: str | None = None) -> DataFrameWriter:
    """Create a writer for a new directory that emits ``_SUCCESS`` regardless of cluster defaults."""
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    writer = rows.write.option(success_marker_option, True)
    return writer.partitionBy(split_by) if split_by else writer


def _cell(field: StructField) -> Column:
    """Format a field as a string: booleans as True/False, doubles as unpadded plain decimals."""
    value = F.col(field.name)
    if field.dataType == BooleanType():
        return F.when(value, "True").when(~value, "False")
    if field.dataType == DoubleType():
        return F.regexp_replace(
            value.cast("decimal(24,4)").cast("string"), r"(\.\d+?)0+$", "$1"
        )
    return value.cast("string")


def _quote_csv_field(field: StructField) -> Column:
    value = _cell(field)
    if field.dataType != StringType():
        return value
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = reduce(or_, [value.contains(character) for character in ',"\r\n'])
    return F.when(needs_quotes, quoted).otherwise(value)
