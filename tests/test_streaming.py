"""Test that streaming results are independent of row order, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tasktally.catalog import discover_jobs
from tasktally.operators.joins import DuplicateKeyError
from tasktally.sinks import ledger
from tasktally.sinks.ledger import Ledger
from tasktally.sources.tables import BATCH_SIZE_SETTING
from tasktally.statements import load_statement
from tasktally.streaming.completion import stream_completion_changes
from tasktally.streaming.failures import (
    late_responses,
    stream_failure_bursts,
    stream_fetch_error_windows,
)
from tasktally.streaming.runner import INTERVAL_SETTING
from tasktally.streaming.tables import (
    refused_collections,
    stream_enrich_todos,
    stream_raw_todo_upsert,
    stream_user_snapshots,
)
from tests.support.awkward import make_edge_case_tables
from tests.support.results import assert_same_rows, query, to_sorted_rows
from tests.support.tables import add_file, make_response, timestamp_at, todo_body, user

STREAMED_TABLES = ("todo_responses", "user_responses", "raw_files")


def test_out_of_order_batches_match_sql_after_restart(
    subtests, spark, tables, tmp_path, monkeypatch
):
    """Fail the second batch after its write but before its checkpoint commit, forcing a replay."""
    rows_by_table = make_edge_case_tables(seed=6)
    original_append = Ledger.append
    failed_jobs = set()

    def append_and_fail_once(table, batch_df, batch_id):
        result = original_append(table, batch_df, batch_id)
        job_name = Path(table.path).relative_to(tmp_path).parts[0]
        if (
            batch_id == 1
            and Path(table.path, "_progress").exists()
            and job_name not in failed_jobs
        ):
            failed_jobs.add(job_name)
            raise OSError("stopped for the test")
        return result

    def check_recovery(name, data_dir):
        session = spark.newSession()
        discover_jobs()[name](session, data_dir, tmp_path / name)
        session.conf.set(BATCH_SIZE_SETTING, "1")
        for table in STREAMED_TABLES:
            add_file(data_dir, table, rows_by_table[table][1::3])
            add_file(data_dir, table, rows_by_table[table][2::3])
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            discover_jobs()[name](session, data_dir, tmp_path / name)
        assert_same_rows(
            discover_jobs()[name](session, data_dir, tmp_path / name),
            query(data_dir, load_statement(name)),
        )

    monkeypatch.setattr(Ledger, "append", append_and_fail_once)
    monkeypatch.setattr(ledger, "FEWEST_DELTAS_TO_FOLD", 1)
    initial_rows = rows_by_table | {
        table: rows_by_table[table][::3] for table in STREAMED_TABLES
    }
    job_names = [name for name in discover_jobs() if name.startswith("stream_")]
    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(check_recovery, name, tables(**initial_rows))
            for name in job_names
        }
        for name, future in futures.items():
            with subtests.test(name):
                future.result()


def test_late_payload_retracts_previously_emitted_change(spark, tables, out):
    completed_body = todo_body(1, completed=True)
    data_dir = tables(
        todo_responses=[
            make_response(1, 1, todo_body(1)),
            make_response(3, 1, completed_body),
        ]
    )
    columns = ("run_id", "change_kind", "previous_run_id")
    assert to_sorted_rows(
        stream_completion_changes(spark, data_dir, out), *columns
    ) == [(3, "completed", 1)]
    add_file(data_dir, "todo_responses", [make_response(2, 1, completed_body)])
    assert to_sorted_rows(
        stream_completion_changes(spark, data_dir, out), *columns
    ) == [(2, "completed", 1)]


def test_late_failure_merges_adjacent_bursts(spark, tables, out):
    def make_failures(*seconds):
        return [
            make_response(1, second, None, 503, second=second) for second in seconds
        ]

    data_dir = tables(todo_responses=make_failures(0, 30, 59, 179, 180, 240, 301))
    assert to_sorted_rows(stream_failure_bursts(spark, data_dir, out), "failures") == [
        (3,),
        (3,),
    ]
    add_file(data_dir, "todo_responses", make_failures(119, 30))
    assert to_sorted_rows(stream_failure_bursts(spark, data_dir, out), "failures") == [
        (7,)
    ]


def test_late_rows_are_quarantined_without_duplicates(spark, tables, out):
    responses = [
        make_response(1, 1, None, logged_at=timestamp_at(3600)),
        make_response(1, 2, "{ }", logged_at=timestamp_at(3601)),
    ]
    windows_df = stream_fetch_error_windows(
        spark, tables(todo_responses=responses + responses), out
    )
    assert to_sorted_rows(windows_df, "attempts") == [(1,)] * 4
    assert to_sorted_rows(late_responses(spark, out).read(), "request_id", "body") == [
        (2, "{ }")
    ]


def test_rejected_collection_is_recorded_and_does_not_replace_snapshot(
    spark, tables, out
):
    responses = [
        make_response(1, None, [user(1)]),
        make_response(2, None, [user(None), user(None)]),
    ]
    users_df = stream_user_snapshots(
        spark, tables(user_responses=responses + responses), out
    )
    assert to_sorted_rows(users_df, "run_id", "user_id") == [(1, 1)]
    assert to_sorted_rows(refused_collections(spark, out).read(), "run_id") == [(2,)]


def test_enrichment_fails_fast_on_duplicate_user_ids(spark, tables, out):
    with pytest.raises(DuplicateKeyError):
        stream_enrich_todos(spark, tables(raw_users=[user(1), user(1)]), out)
    assert not out.exists()


def test_stream_with_trigger_interval_runs_until_stopped(spark, tables, out):
    session = spark.newSession()
    session.conf.set(INTERVAL_SETTING, "100 milliseconds")
    data_dir = tables(todo_responses=[make_response(1, 1, todo_body(1))])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_raw_todo_upsert, session, data_dir, out)
        while not session.streams.active and not future.done():
            time.sleep(0.1)
        (active_query,) = session.streams.active
        try:
            active_query.processAllAvailable()
            add_file(
                data_dir,
                "todo_responses",
                [make_response(2, 1, todo_body(1, completed=True))],
            )
            while active_query.lastProgress.batchId < 1:
                active_query.processAllAvailable()
        finally:
            active_query.stop()
    assert to_sorted_rows(future.result(), "run_id", "completed_text") == [(2, "done")]
