"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, including the contact details and the deliberately malformed JSON.
"""

import json
import random

from tests.support.tables import (
    make_response,
    timestamp_at,
    folder_files,
    run,
    todo,
    user,
)

USER_IDS = [0, -3, 2**62, *range(1, 45)]
NAMES = ["Sam", "Sam", "Kim", "sam", "", None, "Zoë", "Ａnn", "\U0001f600 Lee"]
CITIES = [
    "Arden",
    "Arden",
    "Arden",
    " arden",
    "ARDEN\t",
    "Öst",
    "öst",
    "",
    " ",
    None,
    None,
]
COMPANIES = [
    "Mill",
    "Mill",
    "Mill",
    "mill ",
    'Dye, "Works"',
    "Dye  Co",
    "dye\r\nco",
    "",
    None,
]
TITLES = [
    "mend net",
    "Mend  NET ",
    "mend\tnet",
    "",
    " ",
    None,
    'say "hi", then\r\ngo',
    "back\\slash",
    "漢字 かな",
    "é é \U0001f600",
    "#1 of 2",
    " pad ",
    "x" * 99,
    "long one " * 1500,
]
COORDINATES = [
    ("10.0", "20.0"),
    ("10.00", "20"),
    ("10.1", "20.0"),
    ("9.9", "20.0"),
    ("10.0", "20.45"),
    ("-0.5", "-0.0"),
    ("5", "180"),
    ("5", "-180"),
    ("5.0", "-179.9"),
    ("90", "7"),
    ("89.9", "-100"),
    ("91", "0"),
    ("NaN", "1"),
    ("1,5", "2"),
    ("1e1", "2"),
    ("1.", "2"),
    ("3\n", "4"),
    (None, "4"),
]
EDGE_CASE_BODIES = [
    None,
    "",
    "  ",
    "{}",
    "{ }",
    "[]",
    "null",
    "7",
    '"text"',
    "<html>",
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1}{"id": 2}',
    "{'id': 1}",
    '{"other": [1]}',
    '{"ID": 4, "meta": {"id": 5}}',
    "[1]",
    '{"id": "3", "userId": 1.0, "title": 5, "completed": 1}',
    '{"id": 1e2, "title": {}}',
    '{"id": 9223372036854775808, "userId": true, "completed": "true"}',
    '{"id": null}',
]
FAILURES = [
    (404, None),
    (404, None),
    (429, None),
    (500, None),
    (503, None),
    (301, None),
    (199, None),
    (600, None),
    (None, "timeout"),
    (None, "network"),
    (None, "protocol"),
    (None, None),
]


def make_edge_case_tables(seed):
    rng = random.Random(seed)
    runs = _random_runs(rng)
    return {
        "raw_users": [_random_user(rng, user_id) for user_id in USER_IDS],
        "raw_todos": [
            _random_todo(rng, n) for n in range(-10, 330) if rng.random() < 0.9
        ],
        "fetch_runs": runs,
        "todo_responses": _with_duplicates(rng, _random_todo_responses(rng, runs)),
        "user_responses": _with_duplicates(rng, _random_user_responses(rng, runs)),
        "raw_files": [
            file for folder_id in range(30) for file in _folder(rng, folder_id)
        ],
    }


def _random_owner_id(rng):
    return rng.choice(
        [1, rng.choice(USER_IDS[:40]), rng.choice([None, 0, 2, 3, 11, 99])]
    )


def _random_flag(rng):
    return rng.choice([True, True, False, False, None])


def _random_user(rng, user_id):
    attributes = (rng.choice(values) for values in (NAMES, CITIES, COMPANIES))
    email_suffix = rng.randrange(50)
    contacts = {
        "email": rng.choice(
            [f"u{email_suffix}@x.example", f" U{email_suffix}@X.example ", "", None]
        ),
        "phone": rng.choice(["555-{}", "(555) {}", "n/a"]).format(rng.randrange(50)),
    }
    record = user(user_id, *attributes, *rng.choice(COORDINATES), **contacts)
    if rng.random() < 0.15:
        record[rng.choice(["company", "address"])] = None
    return record


def _random_todo(rng, request_id):
    payload_ids = [request_id] * 5 + [
        None,
        7,
        request_id + 1,
        request_id + 1,
        request_id - 2,
        10**15,
    ]
    fields = (_random_owner_id(rng), _random_flag(rng), rng.choice(TITLES))
    return todo(request_id, *fields, id=rng.choice(payload_ids))


def _random_runs(rng):
    runs = []
    for run_id in range(1, 30):
        start_id = rng.choice([-12, -5, 0, 3, 120, 325])
        settings = {
            "concurrency": rng.choice([None, None, 1, 2, 2, 9, 9, 0]),
            "max_retries": rng.choice([None, None, 1, 2, 2, 4, 4, -1]),
        }
        site_id = rng.choice([1, 1, 2, 3])
        runs.append(
            run(run_id, start_id, start_id + rng.randrange(-2, 20), site_id, **settings)
        )
    return runs + [run(40 + site_id, 1, 3, site_id) for site_id in (1, 2, 3)]


def _random_todo_body(rng, request_id):
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_BODIES)
    request_rng = random.Random(request_id + rng.choice([0, 0, 0, 1000]))
    record = {
        "userId": _random_owner_id(request_rng),
        "id": request_rng.choice([request_id] * 5 + [None, 7]),
        "title": request_rng.choice(TITLES[:-1]),
        "completed": _random_flag(rng),
    }
    json_options = {"indent": rng.choice([None, 2]), "ensure_ascii": rng.random() < 0.5}
    return json.dumps(record, sort_keys=rng.random() < 0.5, **json_options)


def _random_attempt(rng, fetch_run, request_id, attempt, body):
    status, failure = rng.choice([(200, None)] * 14 + [(299, None)] + FAILURES)
    offset_seconds = fetch_run["run_id"] % 11 * 43_190 + rng.randrange(30) * 20
    return make_response(
        fetch_run["run_id"],
        request_id,
        body,
        status,
        attempt,
        offset_seconds,
        failure=failure,
        site_id=rng.choice([fetch_run["site_id"]] * 12 + [4]),
        logged_at=timestamp_at(
            offset_seconds + rng.choice([1, 1, 1, 2, 3600, 3600.000001, 400_000])
        ),
        elapsed_ms=rng.choice([None, 0, -5, 7, 20_000, 40_000, rng.randrange(90_000)]),
    )


def _random_todo_responses(rng, runs):
    for fetch_run in [*runs, run(35, 0, 5)]:
        for request_id in range(fetch_run["start_id"] - 1, fetch_run["end_id"] + 2):
            for attempt, probability in enumerate([0.02, 0.85, 0.4, 0.25, 0.1]):
                if rng.random() < probability:
                    body = _random_todo_body(rng, request_id)
                    yield _random_attempt(rng, fetch_run, request_id, attempt, body)


def _random_members(rng):
    members = [
        _random_user(rng, n) for n in (0, 1, 2, 3, 11, None) if rng.random() < 0.7
    ]
    edge_cases = [
        {"id": 1},
        {"id": "2", "name": 3},
        {"id": 50, "company": "", "address": []},
        None,
        5,
        [],
    ]
    if rng.random() < 0.4:
        members.insert(rng.randrange(3), rng.choice(edge_cases))
    return members


def _random_user_responses(rng, runs):
    for fetch_run in runs[:-3]:
        for attempt in (1, 2, 3):
            if rng.random() < 0.6:
                body = (
                    _random_members(rng)
                    if rng.random() < 0.8
                    else rng.choice(EDGE_CASE_BODIES)
                )
                yield _random_attempt(rng, fetch_run, None, attempt, body)
    # Give the sites' final snapshots disjoint user IDs so the cross-site join has unique keys.
    for site_id, ids in enumerate(
        [[None, *USER_IDS[:10]], USER_IDS[10:20], USER_IDS[20:]], start=1
    ):
        yield make_response(
            40 + site_id, None, [_random_user(rng, n) for n in ids], site_id=site_id
        )


def _with_duplicates(rng, rows):
    rows = [row for row in rows for _ in range(rng.choice([1] * 8 + [2, 3]))]
    rng.shuffle(rows)
    return rows


def _folder(rng, folder_id):
    texts = [_random_todo_body(rng, n) or "" for n in range(rng.choice([0, 3, 9, 25]))]
    if rng.random() < 0.85:
        texts = [text for text in texts if '"completed"' in text or text == "{}"]
    users = rng.choice([_random_members(rng)] * 9 + [None, [], {"id": 1}])
    ignored_paths = [
        "todos/old/a.json",
        "todos/a.JSON",
        "todos/a.json.tmp",
        "users/old.json",
        "a.json",
    ]
    ignored_file = {
        "folder_id": folder_id,
        "file_path": rng.choice(ignored_paths),
        "file_text": "{",
    }
    return [*folder_files(folder_id, texts, users), ignored_file]
