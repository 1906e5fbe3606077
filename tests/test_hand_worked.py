"""Test small cases against hand-computed results, independently of the reference SQL."""

from datetime import date

import pytest

from tasktally.catalog import discover_jobs
from tests.support.results import to_sorted_rows
from tests.support.tables import (
    make_response,
    timestamp_at,
    folder_files,
    run,
    todo,
    todo_body,
    user,
)

HOUR, DAY = 3600, 86_400


@pytest.fixture
def result(spark, tables):
    return lambda name, *columns, **inputs: to_sorted_rows(
        discover_jobs()[name](spark, tables(**inputs)), *columns
    )


def micros(seconds):
    return int(timestamp_at(seconds).timestamp()) * 10**6


def test_run_outcomes(result):
    runs = [run(1, 2, 1, concurrency=0), run(2, 1, 1, concurrency=0, max_retries=0)]
    runs += [
        run(3, 1, 1, max_retries=0),
        *[run(run_id, 1, 1) for run_id in range(4, 9)],
    ]
    todos = [
        make_response(4, 1, "{}", 404),
        make_response(4, 1, todo_body(1), attempt=2),
        make_response(4, 2, todo_body(2)),
    ]
    todos += [make_response(run_id, 1, todo_body(1), attempt=3) for run_id in (5, 6, 7)]
    todos += [make_response(8, 1, todo_body(1), attempt=4)]
    users = [
        make_response(5, None, []),
        make_response(6, None, [{}, {"id": "1"}]),
        make_response(7, None, [user(1)]),
    ]
    actual = result(
        "run_outcomes", fetch_runs=runs, todo_responses=todos, user_responses=users * 2
    )
    assert [outcome for _, _, outcome in actual] == [
        *("bad_range", "bad_concurrency", "bad_max_retries", "no_todos"),
        *("no_users", "duplicate_users", "completed", "no_todos"),
    ]


def test_fetch_users_and_duplicate_user_keys(result):
    payload = [user(5), 7, user(5, "Ida", None), {"id": 6, "address": ""}, {"id": None}]
    responses = [
        make_response(1, None, [user(9)], 503),
        *[make_response(1, None, payload, attempt=2)] * 2,
    ]
    responses += [
        make_response(2, None, "[", 200),
        make_response(2, None, [user(5)], attempt=2),
    ]
    inputs = {
        "fetch_runs": [run(1, 1, 1, site_id=4), run(2, 1, 1)],
        "user_responses": responses,
    }
    assert result(
        "fetch_users", "user_no", "site_id", "attempts", "user_id", "city", **inputs
    ) == [
        (1, 4, 2, 5, "Arden"),
        (2, 4, 2, None, None),
        (3, 4, 2, 5, None),
        (4, 4, 2, 6, None),
        (5, 4, 2, None, None),
    ]
    assert result("duplicate_user_keys", **inputs) == [
        (1, 2, 1, 5, 2, 1),
        (1, 2, 1, None, 2, 2),
    ]


def test_folder_outcomes_and_file_totals(result):
    files = [
        *folder_files(1, [todo_body(1, completed=True), "{}"], [user(1)]),
        *folder_files(2, [todo_body(1), "[]"], [user(1)]),
        *folder_files(3, [], [user(1), user(1)]),
        *folder_files(4, ["{}"], None),
        *folder_files(5, ["{}"], [{}, {"id": "x"}]),
    ]
    assert result("folder_outcomes", raw_files=files) == [
        (1, "merged", 2, 1, 2),
        (2, "malformed_file", 0, 0, 0),
        (3, "no_todos", 0, 2, 0),
        (4, "no_users", 1, 0, 0),
        (5, "duplicate_users", 0, 0, 0),
    ]
    totals = [(1, 2, 0, 1, 1), (2, 2, 1, 1, 0), (4, 1, 0, 0, 0), (5, 1, 0, 0, 0)]
    assert result("stream_todo_file_totals", raw_files=files) == totals


def test_todo_version_history(result):
    reformatted_body = (
        '{ "completed": false, "title": "task", "id": 1, "userId": 1, "more": 0 }'
    )
    bodies = [
        todo_body(1),
        reformatted_body,
        todo_body(1, completed=True),
        "{}",
        todo_body(1),
    ]
    responses = [
        make_response(run_id, 1, body, second=run_id)
        for run_id, body in enumerate(bodies)
    ]
    assert result("todo_version_history", todo_responses=responses * 2) == [
        (1, 1, 1, 1, "task", False, 2, micros(0), micros(2)),
        (1, 2, 1, 1, "task", True, 1, micros(2), micros(4)),
        (1, 3, 1, 1, "task", False, 1, micros(4), None),
    ]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_version_history_handles_nulls_duplicates_and_out_of_order_timestamps(
    request, tables, session
):
    null_title_body = todo_body(1, title=None)
    mistyped_body = '{"id": "1"}'
    bodies = [null_title_body] + [mistyped_body] * 20 + [todo_body(1, title="")] * 3
    responses = [
        make_response(run_id, 1, body, second=-run_id)
        for run_id, body in enumerate(bodies)
    ] * 3
    responses += [
        make_response(1, 2, null_title_body),
        make_response(1, 3, null_title_body, 404),
        make_response(2, 3, None),
    ]
    responses += [
        make_response(1, None, mistyped_body, attempt=attempt, second=attempt)
        for attempt in (2, 1, 2)
    ]
    job = discover_jobs()["todo_version_history"]
    spark = request.getfixturevalue(session)
    assert to_sorted_rows(job(spark, tables(todo_responses=responses))) == [
        (1, 1, 1, 1, None, False, 1, micros(0), micros(-1)),
        (1, 2, None, None, None, None, 20, micros(-1), micros(-21)),
        (1, 3, 1, 1, "", False, 3, micros(-21), None),
        (2, 1, 1, 1, None, False, 1, micros(0), None),
        (None, 1, None, None, None, None, 2, micros(1), None),
    ]
    assert job(spark, tables()).isEmpty()


def test_user_collection_changes_and_owners_as_of_each_run(result):
    users = [
        make_response(2, None, [user(1), user(2), user(3)]),
        make_response(3, None, []),
    ]
    users += [
        make_response(
            4, None, [user(1, city="Brook"), user(1), user(3, "Ida"), user(4)]
        )
    ]
    assert result("user_collection_changes", user_responses=users) == [
        (4, 1, 1, 1, "changed", "Arden", "Brook", "Mill", "Mill"),
        (4, 1, 2, 1, "removed", "Arden", None, "Mill", None),
        (4, 1, 4, 1, "added", None, "Arden", None, "Mill"),
    ]
    todos = [make_response(run_id, 1, todo_body(1)) for run_id in (1, 3, 4)]
    todos.append(make_response(5, 1, todo_body(1, 2)))
    inputs = {"todo_responses": todos, "user_responses": users}
    actual = result(
        "todos_with_owner_as_of_run", "run_id", "users_run_id", "city", **inputs
    )
    assert actual == [(1, None, None), (3, 2, "Arden"), (4, 4, "Brook"), (5, 4, None)]


def test_totals_after_each_run(result):
    responses = [
        make_response(2, 1, todo_body(1, 1)),
        make_response(2, 2, todo_body(2, 2)),
        make_response(3, 1, "{}", 404),
    ]
    responses += [
        make_response(4, 2, todo_body(None, 1, True)),
        make_response(2, 9, todo_body(9), site_id=2),
    ]
    runs = [run(1, 5, 1), run(2, 1, 2), run(3, 1, 2), run(4, 1, 2)]
    actual = result("totals_after_each_run", fetch_runs=runs, todo_responses=responses)
    assert actual == [
        (1, 1, 0, 0, 0, 0),
        (2, 1, 2, 2, 0, 2),
        (3, 1, 2, 2, 0, 2),
        (4, 1, 2, 1, 1, 1),
    ]


def test_daily_backlog_and_report_freshness(result):
    responses = [
        make_response(1, 1, todo_body(1, 1, True)),
        make_response(2, 3, todo_body(3, 1), second=2 * DAY),
    ]
    inputs = {
        "raw_users": [user(1), user(2, city="Brook")],
        "raw_todos": [todo(1), todo(2, completed=None), todo(3, 2), todo(4, 9)],
        "todo_responses": responses,
    }
    assert result("daily_backlog_by_city", **inputs) == [
        (date(2025, 3, 1), "Arden", 1, 1),
        (date(2025, 3, 1), "Brook", 1, 0),
        (date(2025, 3, 3), "Arden", 2, 1),
    ]
    freshness = [("Mill", 3, 2, 2 / 3, micros(-1000), micros(2 * DAY))]
    assert result("company_report_freshness", **inputs) == freshness


def test_time_to_completion_by_company(result):
    flags_by_hour = [
        {0: False, 1: True, 5: True},
        {0: True, 1: False, 2: None, 3: True},
        {0: False, 4: False, 9: True},
        {0: False},
        {0: True},
    ]
    responses = [
        make_response(
            hour, todo_id, todo_body(todo_id, completed=flag), second=hour * HOUR
        )
        for todo_id, flags in enumerate(flags_by_hour)
        for hour, flag in flags.items()
    ]
    actual = result(
        "time_to_completion_by_company", raw_users=[user(1)], todo_responses=responses
    )
    assert actual == [("Mill", 4, 3, 4.0, 2.0)]


def test_deleted_upstream_todos(result):
    responses = [
        make_response(run_id, 1, "{}", 404, second=run_id) for run_id in (1, 3, 3, 4)
    ]
    responses += [
        make_response(2, 1, todo_body(1)),
        make_response(5, 1, "", 500),
        make_response(1, 9, "{}", 404),
    ]
    responses += [make_response(1, 2, "{}", 404), make_response(2, 2, todo_body(2))]
    actual = result(
        "deleted_upstream_todos",
        raw_todos=map(todo, (1, 2, 3)),
        todo_responses=responses,
    )
    assert actual == [(1, 1, 1, False, 2, micros(3))]


def test_fetch_health_and_retry_payoff(result):
    responses = [
        make_response(1, 1, "", 503, elapsed_ms=10),
        make_response(1, 1, None, None, attempt=2, failure="timeout", elapsed_ms=900),
        *[make_response(1, 1, "<html>", attempt=3, elapsed_ms=30)] * 2,
        make_response(2, 1, "", 404, elapsed_ms=40),
        make_response(2, 2, "", 301, elapsed_ms=None),
    ]
    inputs = {
        "todo_responses": responses,
        "user_responses": [make_response(1, None, [], second=DAY)],
    }
    assert result("fetch_health_daily", **inputs) == [
        ("todos", date(2025, 3, 1), 5, 1, 1, 1, 1, 1, 2, 2, 30, 900),
        ("users", date(2025, 3, 2), 1, 1, 0, 0, 0, 0, 0, 1, 20, 20),
    ]
    assert result("retry_payoff", **inputs) == [
        ("todos", 1, "301", 1, 0, 0, 0),
        ("todos", 1, "404", 1, 0, 0, 0),
        ("todos", 1, "503", 1, 1, 0, 1),
        ("todos", 2, "timeout", 1, 1, 1, 1),
    ]


def test_stream_run_readiness(result):
    todos = [
        make_response(1, 1, todo_body(1), attempt=attempt, second=attempt)
        for attempt in (1, 2)
    ]
    todos += [make_response(2, 1, todo_body(1)), make_response(3, 1, "{}")]
    users = [make_response(1, None, [user(1)], second=8), make_response(2, None, [])]
    assert result(
        "stream_run_readiness", todo_responses=todos, user_responses=users
    ) == [
        (1, 1, micros(2), micros(9), micros(9)),
        (2, 1, micros(1), None, None),
        (3, 0, None, None, None),
    ]


def test_todo_id_audit_and_alias_roots(result):
    payload_ids = {1: 1, 2: 1, 3: 2, 4: None, 5: 99, 6: 7, 7: 6, 8: 8}
    todos = [
        todo(request_id, id=payload_id, completed=request_id == 2)
        for request_id, payload_id in payload_ids.items()
    ]
    assert result("todo_id_audit", raw_todos=todos) == [
        (1, 1, "own", 2, True),
        (2, 1, "foreign", 2, True),
        (3, 2, "foreign", 1, False),
        (4, None, "missing", 1, False),
        (5, 99, "foreign", 1, False),
        (6, 7, "foreign", 1, False),
        (7, 6, "foreign", 1, False),
    ]
    assert result("todo_alias_roots", raw_todos=todos) == [
        (2, "resolved", 1, 1),
        (3, "resolved", 1, 2),
        (5, "dangling", 99, 1),
        (6, "loop", None, None),
        (7, "loop", None, None),
    ]


def test_payload_verdicts_and_schema_drift(result):
    bodies = [
        '{"id": 1',
        "[]",
        "{ }",
        '{"id": "1", "title": "a"}',
        '{"id": null, "x": {"id": 2}}',
    ]
    responses = [
        make_response(1, request_id, body) for request_id, body in enumerate(bodies)
    ]
    assert result(
        "parse_todo_payloads",
        "request_id",
        "verdict",
        "title",
        todo_responses=responses,
    ) == [
        (0, "malformed", None),
        (1, "not_object", None),
        (2, "empty", None),
        (3, "mistyped", "a"),
        (4, "ok", None),
    ]
    drift = result(
        "payload_schema_drift",
        "field_name",
        "json_type",
        "listed",
        todo_responses=responses,
    )
    assert drift == [
        ("id", "null", True),
        ("id", "string", True),
        ("title", "string", True),
        ("x", "object", False),
    ]


def test_owner_metrics_by_city_and_company(result):
    users = [user(1, lat="-0.5", lng="7"), user(2, lat="n/a", lng="7"), user(3, "Idle")]
    todos = [
        todo(1, 1, True),
        todo(2, 1),
        todo(3, 1),
        todo(4, 2, True),
        todo(5, 9),
        todo(6, None, True),
    ]
    expected = {
        "unmatched_user_ids": [
            (3, "no_todos", "Idle", 0, 0),
            (9, "no_user", None, 1, 0),
            (None, "no_user", None, 1, 1),
        ],
        "top_users_per_city": [
            ("Arden", 1, 1, "Noor", 3, 0.75),
            ("Arden", 2, 2, "Noor", 1, 0.25),
        ],
        "user_standing_in_company": [
            (1, "Mill", 3, 1, 1 / 3, 1.0, 2),
            (2, "Mill", 1, 1, 1.0, 1 / 3, 1),
        ],
        "company_workload_concentration": [
            ("Mill", 3, 2, 2, 1.0, pytest.approx(2 / 3))
        ],
        "completion_by_geo_cell": [(-1, 7, 1, 3, 1, 1 / 3), (None, None, 1, 1, 1, 1.0)],
        "completion_cube": [
            ("all", None, None, 3, 6, 3, 0.5),
            ("city", "Arden", None, 2, 4, 2, 0.5),
            ("city_company", "Arden", "Mill", 2, 4, 2, 0.5),
            ("company", None, "Mill", 2, 4, 2, 0.5),
        ],
    }
    assert {
        name: result(name, raw_users=users, raw_todos=todos) for name in expected
    } == expected


def test_name_variants_and_linked_accounts(result):
    users = [user(1, city="New  Arden", email=" A@x.invalid"), user(4, phone="n/a")]
    users += [
        user(2, city="new arden", email="a@x.invalid", phone="1-2"),
        user(3, city="new arden", phone="(12)"),
    ]
    inputs = {
        "raw_users": users,
        "raw_todos": [todo(1, 1), todo(2, 3), todo(3, 3, id=None)],
    }
    assert result("group_name_variants", **inputs) == [
        ("city", "New  Arden", "new arden", 1, 1),
        ("city", "new arden", "new arden", 2, 1),
    ]
    linked_accounts = [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0)]
    assert result("linked_user_accounts", **inputs) == linked_accounts


def test_duplicate_titles_and_completion_by_word_and_length(result):
    todos = [
        todo(1, 1, True, "Pay  rent"),
        todo(2, 1, None, " pay rent "),
        todo(3, 2, False, "pay, pay"),
    ]
    todos.append(todo(4, title=None))
    assert result("repeated_todo_titles", raw_todos=todos) == [(1, "pay rent", 2, 1, 1)]
    by_word = [("pay", 3, 1, 2, 1 / 3), ("rent", 2, 1, 1, 0.5)]
    assert result("completion_by_title_word", raw_todos=todos) == by_word
    by_length = [(0, 1, 1, 0, 0.5), (10, 0, 0, 1, 0.0), (None, 0, 1, 0, 0.0)]
    assert result("completion_by_title_length", raw_todos=todos) == by_length


@pytest.mark.parametrize("copies", [2, 50])
def test_completion_by_title_word_handles_skewed_and_null_owners(result, copies):
    todos = [
        todo(1, 1, True, "Pay rent"),
        todo(2, None, None, "pay tax", id=None),
    ] * copies
    todos += [
        todo(3, 2, False, "PAY, pay"),
        todo(4, 2, True, "pay", id=3),
        todo(5, 3, None, "fee"),
    ]
    todos += [todo(6, 4, True, title) for title in (None, "", "?!")]
    assert result("completion_by_title_word", raw_todos=todos) == [
        ("fee", 1, 0, 1, 0.0),
        ("pay", 2 * copies + 2, copies + 1, 2, 0.5),
        ("rent", copies, copies, 1, 1.0),
        ("tax", copies, 0, 0, 0.0),
    ]
    assert result("completion_by_title_word") == []
