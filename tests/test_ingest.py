"""Tests for the retry policy, raw layer and end-to-end job, using synthetic response logs."""

import json
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from tasktally.operators.joins import DuplicateKeyError
from tasktally.plans.end_to_end import end_to_end_run, run_stages
from tasktally.plans.ingest.fetch import fetch_todos
from tasktally.plans.ingest.raw_layer import (
    RawLayer,
    ingest_raw_data,
    raw_todo_upsert,
    raw_user_snapshot_replace,
)
from tasktally.plans.ingest.resume import resume_ranges
from tasktally.plans.ingest.runs import filter_valid_runs
from tasktally.sinks.editions import read_published_table
from tasktally.sources.tables import read_fetch_log
from tasktally.statements import load_statement
from tests.support.awkward import make_edge_case_tables
from tests.support.results import assert_same_rows, parts, query, to_sorted_rows
from tests.support.tables import add_file, make_response, run, todo_body, user

FIRST_RUN = {
    "fetch_runs": [run(1, 1, 2)],
    "todo_responses": [
        make_response(1, request_id, todo_body(request_id, title="old"))
        for request_id in (1, 2)
    ],
    "user_responses": [make_response(1, None, [user(1), user(2)])],
}


def read_published_outputs(output_dir):
    paths = [*output_dir.glob("processed/*"), *output_dir.glob("reports/*")]
    return {path.name: "".join(parts(path)) for path in paths if path.is_dir()}


def test_retry_policy_determines_request_outcomes(spark, tables):
    responses = [
        make_response(1, 1, todo_body(1)),
        make_response(1, 2, "{}", 500),
        make_response(1, 2, todo_body(2), attempt=2),
        *[
            make_response(1, 3, None, None, attempt, failure="timeout")
            for attempt in (1, 2, 3)
        ],
        make_response(1, 3, todo_body(3), attempt=4),
        make_response(1, 4, "{}", 429),
        make_response(1, 4, todo_body(4), attempt=2),
        make_response(1, 5, "<html>"),
        make_response(1, 6, None, None, failure="protocol"),
        make_response(1, 7, "", 301, attempt=3),
    ]
    result_df = fetch_todos(
        spark, tables(fetch_runs=[run(1, 1, 8)], todo_responses=responses)
    )
    assert to_sorted_rows(
        result_df, "request_id", "attempts", "status", "backoff_seconds", "outcome"
    ) == [
        (1, 1, 200, 0, "saved"),
        (2, 2, 200, 1, "saved"),
        (3, 3, None, 3, "exhausted"),
        (4, 1, 429, 0, "rejected"),
        (5, 1, 200, 0, "rejected"),
        (6, 1, None, 0, "rejected"),
        (7, 3, 301, 3, "exhausted"),
        (8, 3, None, 3, "exhausted"),
    ]


def test_raw_layer_upserts_and_keeps_existing_records_on_fetch_failure(
    spark, tables, out
):
    ingest_raw_data(spark, tables(**FIRST_RUN), out)
    refetched = [
        make_response(2, request_id, todo_body(99, title="new"))
        for request_id in (2, 3)
    ]
    second_run_dir = tables(
        fetch_runs=[run(2, 1, 3)],
        todo_responses=[make_response(2, 1, "{}", 404), *refetched],
        user_responses=[make_response(2, None, [])],
    )
    for _ in range(2):
        assert to_sorted_rows(ingest_raw_data(spark, second_run_dir, out)) == [
            (2, 1, 3, 2, 0)
        ]
    raw_layer = RawLayer(spark, str(out))
    assert to_sorted_rows(raw_layer.todos(), "request_id", "title") == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]
    assert json.loads(raw_layer.user_documents().first().document) == {
        "users": [user(1), user(2)]
    }


@pytest.mark.parametrize(
    ("broken", "other"), [("save_todos", "users"), ("save_users", "todos")]
)
def test_one_source_failing_does_not_stop_the_other(spark, tables, out, broken, other):
    with patch.object(RawLayer, broken, side_effect=OSError), pytest.raises(OSError):
        ingest_raw_data(spark, tables(**FIRST_RUN), out)
    assert getattr(RawLayer(spark, str(out)), other)().count() == 2


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (raw_todo_upsert, "todo_responses"),
        (raw_user_snapshot_replace, "user_responses"),
    ],
)
def test_overlapping_out_of_order_batches_match_full_load(
    spark, tables, out, job, table
):
    responses = make_edge_case_tables(seed=5)[table]
    for batch in (responses[::2], responses[::3], responses[1::2], responses[::2]):
        stored_df = job(spark, tables(**{table: batch}), out)
    assert_same_rows(
        stored_df, query(tables(**{table: responses}), load_statement(job.__name__))
    )


def test_oversized_body_fails_load_unless_malformed(spark, tables, out):
    body = "[" + "1e1," * 11_000_000 + "{}]"
    truncated_data_dir = tables(
        user_responses=[make_response(1, None, body[:9_000_000])]
    )
    assert raw_user_snapshot_replace(spark, truncated_data_dir, out).isEmpty()
    with pytest.raises(PySparkException, match="too large to decode"):
        raw_user_snapshot_replace(
            spark, tables(user_responses=[make_response(1, None, body)]), out
        )


def test_large_ranges_resume_without_enumerating_ids(spark, tables, out):
    runs = [run(1, 1, 10**12), run(2, -(2**61), 2**61)]
    responses = [make_response(1, 7, todo_body(7)), make_response(2, 10**12, "{}", 404)]
    assert to_sorted_rows(
        resume_ranges(spark, tables(fetch_runs=runs, todo_responses=responses), out)
    ) == [
        (1, 1, 1, 6, 6),
        (1, 1, 8, 10**12 - 1, 10**12 - 8),
        (2, 1, -(2**61), 10**12 - 1, 2**61 + 10**12),
        (2, 1, 10**12 + 1, 2**61, 2**61 - 10**12),
    ]
    ingested_df = ingest_raw_data(spark, f"{out}/resume", out)
    assert to_sorted_rows(ingested_df, "run_id") == [(3,), (4,), (5,), (6,)]


def test_pending_ranges_become_valid_new_runs(spark, tables, out):
    max_long = 2**63 - 1
    runs = [run(5, 1, 1_000_000, max_retries=7), run(6, max_long - 1, max_long)]
    responses = [
        make_response(9, 3, "{}", 404),
        make_response(4, 9, todo_body(9)),
        make_response(6, max_long, todo_body(1)),
    ]
    resume_ranges(spark, tables(fetch_runs=runs, todo_responses=responses), out)
    resumed_df = filter_valid_runs(
        read_published_table(spark, f"{out}/resume/fetch_runs.parquet")
    )
    assert to_sorted_rows(
        resumed_df, "run_id", "start_id", "end_id", "max_retries"
    ) == [
        (10, 1, 2, 7),
        (11, 4, 1_000_000, 7),
        (12, max_long - 1, max_long - 1, 3),
    ]


def test_job_stops_at_empty_stage_despite_existing_data(spark, tables, out):
    end_to_end_run(spark, tables(**FIRST_RUN), out)
    initial_outputs = read_published_outputs(out)
    assert len(initial_outputs) == 9
    inputs_by_stop_reason = {
        "no_valid_runs": {"fetch_runs": [run(2, 2, 1), run(3, 1, 2, concurrency=0)]},
        "no_todos": {
            "fetch_runs": [run(4, 1, 2)],
            "user_responses": [make_response(4, None, [user(1)])],
        },
        "no_users": {
            "fetch_runs": [run(5, 1, 2)],
            "todo_responses": [make_response(5, 1, todo_body(1))],
        },
    }
    for stop_reason, rows_by_table in inputs_by_stop_reason.items():
        assert (
            run_stages(
                *read_fetch_log(spark, tables(**rows_by_table)), str(out)
            ).stopped_at
            == stop_reason
        )
    assert read_published_outputs(out) == initial_outputs


def test_duplicate_user_across_sites_fails_job_after_raw_layer(spark, tables, out):
    data_dir = tables(**FIRST_RUN)
    add_file(data_dir, "fetch_runs", [run(2, 3, 3, site_id=2)])
    add_file(data_dir, "user_responses", [make_response(2, None, [user(2)], site_id=2)])
    with pytest.raises(DuplicateKeyError):
        end_to_end_run(spark, data_dir, out)
    assert [path.name for path in out.iterdir()] == ["raw"]


def test_restart_after_failure_at_each_stage_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path
):
    end_to_end_run(spark, awkward_dir, tmp_path / "smooth")
    for stage in ("RawLayer.save_users", "write_processed", "publish_all"):
        with patch(f"tasktally.plans.end_to_end.{stage}", side_effect=OSError):
            with pytest.raises(OSError):
                end_to_end_run(spark, awkward_dir, tmp_path / "bumpy")
    end_to_end_run(spark, awkward_dir, tmp_path / "bumpy")
    assert read_published_outputs(tmp_path / "bumpy") == read_published_outputs(
        tmp_path / "smooth"
    )
