"""Incremental loads neither read nor rewrite unrelated historical data."""

import os
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from tasktally.catalog import discover_jobs
from tasktally.operators.ranges import compute_covering_ranges
from tasktally.plans.ingest.raw_layer import RawLayer, raw_todo_upsert
from tasktally.sinks import ledger
from tasktally.statements import load_statement
from tests.support.results import assert_same_rows, query, to_sorted_rows
from tests.support.tables import add_file, make_response, todo_body


@contextmanager
def unreadable(files):
    """Temporarily corrupt Parquet files, leaving only their footers intact."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        os.remove(file.with_name(f".{file.name}.crc"))
        file.write_bytes(footer.rjust(len(content), b"\xff"))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def stored_files(directory):
    return set(directory.rglob("part-*.parquet"))


@pytest.mark.parametrize(
    "name",
    [
        "stream_completion_by_user",
        "stream_completion_changes",
        "stream_failure_bursts",
    ],
)
def test_incremental_load_skips_unrelated_id_and_time_ranges(spark, tables, out, name):
    def make_responses(run_id, request_ids):
        failed = [
            make_response(run_id, n, "", 503, second=run_id * 10_000 + n)
            for n in request_ids
        ]
        return failed + [
            make_response(run_id, n, todo_body(n), attempt=2) for n in request_ids
        ]

    data_dir = tables(
        todo_responses=make_responses(1, range(1000, 3000)),
        raw_users=[{"id": 1, "name": "Noor"}],
    )
    discover_jobs()[name](spark, data_dir, out)
    existing_files = stored_files(out)
    batch = make_responses(2, [1, 2, 3, 5000])
    add_file(data_dir, "todo_responses", batch)
    with unreadable(existing_files):
        result_df = discover_jobs()[name](
            spark, data_dir if "stream" in name else tables(todo_responses=batch), out
        )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in stored_files(out) - existing_files
        )
        < 10
    )
    columns = result_df.drop("merge_action").columns
    assert to_sorted_rows(result_df, *columns) == to_sorted_rows(
        query(data_dir, load_statement(name)), *columns
    )


def test_raw_layer_compaction_drops_superseded_bodies(spark, tables, out, monkeypatch):
    monkeypatch.setattr(ledger, "FEWEST_DELTAS_TO_FOLD", 2)
    batches = [
        [make_response(run_id, n, todo_body(n, run_id)) for n in range(10)]
        for run_id in (2, 4, 3, 2, 1)
    ]
    for batch in batches:
        stored_df = raw_todo_upsert(spark, tables(todo_responses=batch), out)
    full_data_dir = tables(todo_responses=sum(batches, []))
    assert_same_rows(stored_df, query(full_data_dir, load_statement("raw_todo_upsert")))
    assert to_sorted_rows(RawLayer(spark, str(out)).todos(), "user_id") == [(4,)] * 10
    snapshot_df = spark.read.parquet(str(max(out.glob("raw/todos/*snapshot*"))))
    assert snapshot_df.filter("body is not null").count() == 10


def test_covering_ranges_include_all_values_and_exclude_largest_gaps(spark):
    values = [-(2**63), *range(0, 2**62, 2**55), 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in values], "n long")
    ranges = compute_covering_ranges(df, "n", "n")
    assert (
        len(ranges) == 32
        and ranges[0] == (-(2**63),) * 2
        and ranges[-1] == (2**63 - 1,) * 2
    )
    assert all(any(start <= value <= end for start, end in ranges) for value in values)
    assert compute_covering_ranges(df.limit(0), "n", "n") == []
