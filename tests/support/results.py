"""Helpers for reading query results and output files and comparing them with expected values."""

import csv
import io
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tasktally.schemas import TABLE_SCHEMAS


def query(data_dir, sql):
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            source_path = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM '{source_path}'")
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(table, *columns):
    """Convert a DataFrame or Arrow table to sorted tuples with timestamps as epoch microseconds."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    values = [
        (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.select(columns or table.column_names)
    ]
    return sorted(
        zip(*values), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(actual_df, expected):
    assert actual_df.columns == expected.column_names
    actual_rows = to_sorted_rows(actual_df)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_same_value, *pair))
    ]
    assert not mismatches, mismatches[:3]


def parts(output_dir):
    """Return the text of an output's current part files in order, preserving line endings."""
    version_dirs = [
        marker.parent for marker in sorted(Path(output_dir).glob("*/_SUCCESS"))
    ]
    buckets = {
        bucket.name: bucket
        for version_dir in version_dirs
        for bucket in version_dir.glob("bucket=*")
    }
    current_dirs = [buckets[name] for name in sorted(buckets)] or [version_dirs[-1]]
    return [
        path.read_bytes().decode()
        for part_dir in current_dirs
        for path in sorted(part_dir.glob("part-*"))
    ]


def read_csv_text(output_dir):
    """Return the CSV header and records. Every part must start with a BOM and the same header."""
    headers, _, records = zip(*(text.partition("\n") for text in parts(output_dir)))
    (header,) = set(headers)
    assert header.startswith("\N{BYTE ORDER MARK}")
    return header[1:], "".join(records)


def read_csv_rows(output_dir):
    return list(csv.reader(io.StringIO(read_csv_text(output_dir)[1], newline="")))


def read_json_records(output_dir):
    return [
        json.loads(line)
        for text in parts(output_dir)
        for line in text.split("\n")
        if line
    ]


def _same_value(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-10)
    return type(found) is type(wanted) and found == wanted
