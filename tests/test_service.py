"""Tests for live fetching. Connections and responses are mocked, so no sockets are opened."""

import io
import json
import os
import sys
import time
from unittest.mock import MagicMock, patch

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from tasktally.__main__ import main
from tasktally.plans.end_to_end import run_live
from tasktally.plans.ingest.live import (
    fetch_live,
    live_service_ingest,
    open_response_log,
)
from tasktally.plans.ingest.raw_layer import raw_todo_upsert
from tasktally.plans.ingest.resume import resume_ranges
from tasktally.plans.monitoring.health import run_peak_concurrency
from tasktally.sinks.ledger import Ledger
from tasktally.sources.service import Response, HttpConnection, Service
from tasktally.sources.tables import read_table
from tests.support.results import to_sorted_rows
from tests.support.tables import add_file, make_response, run, todo_body, user

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SlowSite:
    """Fake slow connection with one user and a 404 for every fifth todo. Site 13 always times out."""

    def __init__(self, base_url, timeout):
        self.is_dead = "site-13." in base_url

    def get(self, path):
        if self.is_dead:
            time.sleep(1)
            return Response(failure="timeout")
        time.sleep(0.03)
        if path == "/users":
            return Response(200, json.dumps([user(1)]))
        todo_id = int(path.removeprefix("/todos/"))
        return (
            Response(200, todo_body(todo_id, completed=todo_id < 3))
            if todo_id % 5
            else Response(404)
        )

    def close(self):
        pass


SLOW_SERVICE = Service("http://site-{site_id}.invalid", connect=SlowSite)
EMPTY_RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\n{}"


@pytest.fixture(autouse=True)
def no_proxies(monkeypatch):
    for name in [name for name in os.environ if name.lower().endswith("_proxy")]:
        monkeypatch.delenv(name)


@pytest.mark.parametrize(
    ("answers", "waits"),
    [
        ([Response(200, "not json")], []),
        ([Response(404)], []),
        ([Response(408)], []),
        ([Response(429)], []),
        ([Response(failure="protocol")], []),
        ([Response(500), Response(200, "{}")], [1]),
        ([Response(301), Response(failure="network"), Response(403)], [1, 2]),
        ([Response(failure="timeout")] * 4, [1, 2, 4]),
    ],
)
def test_retries_with_exponential_backoff(answers, waits):
    mock_connect, actual_waits = MagicMock(), []
    mock_connect.return_value.get.side_effect = answers
    service = Service(
        "https://s{site_id}.invalid", connect=mock_connect, sleep=actual_waits.append
    )
    lane = {
        "run_id": 1,
        "site_id": 8,
        "first_id": 3,
        "last_id": 4,
        "step": 2,
        "max_retries": 4,
    }
    attempts = [(row["attempt"], row["status"]) for row in service.work_lane(lane)]
    assert attempts == [
        (attempt, response.status) for attempt, response in enumerate(answers, start=1)
    ]
    assert actual_waits == waits
    mock_connect.assert_called_once_with("https://s8.invalid", 10.0)
    mock_connect.return_value.get.assert_called_with("/todos/3")


@pytest.mark.parametrize(
    ("wire", "expected"),
    [
        (
            b'HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\n"\xc3\xa9"',
            Response(200, '"é"'),
        ),
        (b'HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\n"\xff"', Response(200, None)),
        (
            b"HTTP/1.1 301 Moved\r\nLocation: /x\r\nContent-Length: 0\r\n\r\n",
            Response(301, ""),
        ),
        (
            b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n{",
            Response(failure="protocol"),
        ),
        (b"gibberish\r\n", Response(failure="protocol")),
        (b"", Response(failure="network")),
        (TimeoutError(), Response(failure="timeout")),
        (ConnectionResetError(), Response(failure="network")),
    ],
)
def test_http_connection_parses_responses_and_classifies_failures(wire, expected):
    with patch("socket.create_connection") as mock_connect:
        mock_socket = mock_connect.return_value
        mock_socket.makefile.side_effect = [
            io.BytesIO(wire) if isinstance(wire, bytes) else wire
        ]
        assert (
            HttpConnection("http://todos.invalid:81/v1/", 10.0).get("/users")
            == expected
        )
    assert mock_connect.call_args.args[:2] == (("todos.invalid", 81), 10.0)
    (request,) = mock_socket.sendall.call_args_list
    assert request.args[0].startswith(b"GET /v1/users HTTP/1.1")


def test_runs_fetch_in_parallel_within_concurrency_limit(spark, tables, out):
    runs = [run(1, 1, 150, concurrency=3), run(2, 1, 20, concurrency=1), run(3, 9, 1)]
    data_dir = tables(fetch_runs=runs)
    todo_responses_df, user_responses_df = fetch_live(
        read_table(spark, data_dir, "fetch_runs"), SLOW_SERVICE, str(out)
    )
    add_file(data_dir, "todo_responses", todo_responses_df.toArrow().to_pylist())
    peak_by_run = dict(
        to_sorted_rows(
            run_peak_concurrency(spark, data_dir), "run_id", "peak_in_flight"
        )
    )
    assert 1 < peak_by_run[1] <= 3 and peak_by_run[2] == 1 and peak_by_run[3] == 0
    assert to_sorted_rows(user_responses_df, "run_id") == [(1,), (2,)]


def test_restart_resumes_after_last_committed_batch(spark, tables, out):
    runs_df = read_table(
        spark, tables(fetch_runs=[run(1, -2, 9, concurrency=2)]), "fetch_runs"
    )
    original_append = Ledger.append

    def append_once(ledger, df):
        if ledger.exists():
            raise OSError
        return original_append(ledger, df)

    with patch.object(Ledger, "append", append_once), pytest.raises(OSError):
        fetch_live(runs_df, SLOW_SERVICE, str(out), ids_per_lane=2)
    for _ in range(2):
        todo_responses_df, user_responses_df = fetch_live(
            runs_df, SLOW_SERVICE, str(out), ids_per_lane=3
        )
        assert to_sorted_rows(todo_responses_df, "request_id") == [
            (request_id,) for request_id in range(-2, 10)
        ]
        assert user_responses_df.count() == 1


def test_worker_error_fails_job_instead_of_dropping_ids(spark, out):
    misconfigured_service = Service("http://{unknown}.invalid", connect=SlowSite)
    with pytest.raises(PythonException, match="unknown"):
        run_live(spark, misconfigured_service, out, start_id=1, end_id=20)
    assert not open_response_log(spark, out).exists()


def test_live_run_supersedes_previously_recorded_runs(spark, tables, out):
    raw_todo_upsert(
        spark, tables(todo_responses=[make_response(700, 1, todo_body(1))]), out
    )
    result = run_live(spark, SLOW_SERVICE, out, start_id=1, end_id=1)
    assert to_sorted_rows(result.saved, "run_id") == [(701,)]
    assert to_sorted_rows(result.merged, "completed_text") == [("done",)]


def test_live_reports_include_ids_from_all_runs(spark, out):
    run_live(spark, SLOW_SERVICE, out, start_id=1, end_id=5)
    result = run_live(spark, SLOW_SERVICE, out, start_id=4, end_id=6)
    assert to_sorted_rows(result.saved, "run_id", "todos_saved", "users_saved") == [
        (2, 2, 1)
    ]
    assert to_sorted_rows(
        result.reports.summary, "total_todos", "overall_completion_rate"
    ) == [(5, 0.4)]


@pytest.mark.parametrize(
    ("settings", "fault"),
    [
        ((2, 1, 5, 3), "bad_range"),
        ((1, 2, 0, 3), "bad_concurrency"),
        ((1, 2, 5, 0), "bad_max"),
    ],
)
def test_invalid_parameters_are_rejected_before_any_request(
    spark, out, settings, fault
):
    with pytest.raises(ValueError, match=fault):
        run_live(spark, SLOW_SERVICE, out, *settings)
    assert not out.exists()


def test_stale_keep_alive_socket_reconnects_without_consuming_attempt():
    def make_single_response_socket(*_):
        return MagicMock(
            **{"makefile.side_effect": [io.BytesIO(EMPTY_RESPONSE), io.BytesIO()]}
        )

    with patch(
        "socket.create_connection", side_effect=make_single_response_socket
    ) as mock_connect:
        connection = HttpConnection("http://todos.invalid", 10.0)
        assert [connection.get("/users") for _ in range(4)] == [Response(200, "{}")] * 4
    assert mock_connect.call_count == 4


@pytest.mark.parametrize(
    ("base_url", "peer", "request_line"),
    [
        (
            "http://todos.invalid/v1",
            ("gate.invalid", 3128),
            b"GET http://todos.invalid/v1/users ",
        ),
        (
            "https://todos.invalid",
            ("gate.invalid", 3128),
            b"CONNECT todos.invalid:443 ",
        ),
        ("http://near.invalid", ("near.invalid", 80), b"GET /users "),
    ],
)
def test_proxy_settings_are_honoured(monkeypatch, base_url, peer, request_line):
    # The proxy credentials are dummy test values.
    monkeypatch.setenv("ALL_PROXY", "http://a:b@gate.invalid:3128")
    monkeypatch.setenv("NO_PROXY", "near.invalid")
    with patch("socket.create_connection") as mock_connect:
        mock_connect.return_value.makefile.return_value = io.BytesIO(
            b"HTTP/1.1 502 No\r\n\r\n"
        )
        HttpConnection(base_url, 10.0).get("/users")
    request_bytes = mock_connect.return_value.sendall.call_args.args[0]
    assert mock_connect.call_args.args[0] == peer and request_bytes.startswith(
        request_line
    )
    assert (b"Proxy-Authorization: Basic YTpi" in request_bytes) == (
        peer[0] == "gate.invalid"
    )


def test_unresponsive_site_does_not_block_other_sites_or_drop_ids(spark, tables, out):
    runs = [run(1, 1, 3, 13, concurrency=1, max_retries=1), run(2, 1, 4, concurrency=2)]
    runs_df = read_table(spark, tables(fetch_runs=runs), "fetch_runs")
    todo_responses_df, _ = fetch_live(runs_df, SLOW_SERVICE, str(out), wave_seconds=0.9)
    first_batch_df = (
        open_response_log(spark, out).entries(before=1).dropna(subset=["request_id"])
    )
    assert to_sorted_rows(first_batch_df, "run_id", "request_id") == [
        (1, 1),
        (2, 1),
        (2, 2),
        (2, 3),
        (2, 4),
    ]
    assert to_sorted_rows(todo_responses_df.filter("run_id = 1"), "request_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_resumed_ranges_share_concurrency_limit_and_users_request(spark, tables, out):
    responses = [
        make_response(1, request_id, todo_body(request_id))
        for request_id in range(2, 81, 2)
    ]
    resume_ranges(
        spark,
        tables(fetch_runs=[run(1, 1, 80, concurrency=1)], todo_responses=responses),
        out,
    )
    with patch("tasktally.__main__.Service", return_value=SLOW_SERVICE):
        assert (
            main(["runs", "--data-dir", f"{out}/resume", "--output-dir", str(out)]) == 0
        )
    response_log_df = open_response_log(spark, out).read()
    assert to_sorted_rows(response_log_df, "request_id") == [
        (request_id,) for request_id in [*range(1, 80, 2), None]
    ]
    intervals = to_sorted_rows(
        response_log_df.dropna(subset=["request_id"]), "sent_at", "logged_at"
    )
    assert all(
        prev_end <= next_start
        for (_, prev_end), (next_start, _) in zip(intervals, intervals[1:])
    )


def test_live_ingest_supports_per_site_base_urls(spark, tables, out):
    base_urls = {1: "https://a.invalid:8443/V1/", 2: "a.invalid", 3: "", 4: None}
    data_dir = tables(
        fetch_runs=[run(site_id, 1, 2, site_id) for site_id in range(1, 6)],
        site_addresses=[
            {"site_id": site_id, "base_url": url} for site_id, url in base_urls.items()
        ],
    )
    saved_df = live_service_ingest(spark, data_dir, Service(connect=SlowSite), out)
    assert to_sorted_rows(saved_df, "site_id", "todos_saved") == [
        (1, 2),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 0),
    ]
    assert (
        open_response_log(spark, out).read().filter("failure = 'protocol'").count()
        == 12
    )
