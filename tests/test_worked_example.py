"""End-to-end tests from JSON input to hand-computed outputs for five todos and two sample users."""

import json

import pytest

from tasktally.plans.end_to_end import run_folder
from tests.support.results import read_csv_text, read_json_records

# (user_id, title, completed) for todo IDs 1 to 5.
TODOS = [
    (1, "buy milk", True),
    (1, "write tests", False),
    (2, "review pr", True),
    (2, "fix bug", True),
    (2, "deploy app", False),
]
# (name, company, city, latitude) for user IDs 1 and 2.
USERS = [
    ("Alice Chen", "Acme Labs", "Taipei", "25.03"),
    ("Bob Lin", "Beta Works", "Taichung", "24.15"),
]
RECORDS = {
    "processed/todos_cleaned": [
        "1,1,buy milk,True,8,done",
        "2,1,write tests,False,11,not_done",
        "3,2,review pr,True,9,done",
        "4,2,fix bug,True,7,done",
        "5,2,deploy app,False,10,not_done",
    ],
    "processed/users_cleaned": [
        "1,Alice Chen,,,,,Acme Labs,Taipei,,25.03,",
        "2,Bob Lin,,,,,Beta Works,Taichung,,24.15,",
    ],
    "reports/todo_count_by_user": ["2,Bob Lin,3", "1,Alice Chen,2"],
    "reports/todo_count_by_city": ["Taichung,3", "Taipei,2"],
    "reports/completion_rate_by_user": ["2,Bob Lin,3,2,0.6667", "1,Alice Chen,2,1,0.5"],
    "reports/completion_rate_by_company": [
        "Beta Works,3,2,0.6667",
        "Acme Labs,2,1,0.5",
    ],
    "reports/final_user_summary": [
        "2,Bob Lin,Taichung,Beta Works,3,2,0.6667",
        "1,Alice Chen,Taipei,Acme Labs,2,1,0.5",
    ],
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    output_dir = tmp_path_factory.mktemp("out")
    (raw_dir / "todos").mkdir()
    for todo_id, (user_id, title, completed) in enumerate(TODOS, start=1):
        record = {
            "userId": user_id,
            "id": todo_id,
            "title": title,
            "completed": completed,
        }
        (raw_dir / "todos" / f"todo_{todo_id}.json").write_text(
            json.dumps(record, indent=2)
        )
    users = []
    for user_id, (name, company, city, lat) in enumerate(USERS, start=1):
        address = {"city": city, "geo": {"lat": lat}}
        users.append(
            {
                "id": user_id,
                "name": name,
                "company": {"name": company},
                "address": address,
            }
        )
    (raw_dir / "users").mkdir()
    (raw_dir / "users" / "users.json").write_text(
        json.dumps({"users": users}, indent=2)
    )
    assert run_folder(spark, str(raw_dir), output_dir).stopped_at is None
    return output_dir


@pytest.mark.parametrize("name", RECORDS)
def test_csv_outputs_match_expected_records(published, name):
    assert read_csv_text(published / name)[1].splitlines() == RECORDS[name]


def test_merged_table_has_expected_header_and_user_names(published):
    header, records = read_csv_text(published / "processed/todo_user_merged")
    assert header == (
        "todo_id,user_id,title,completed,title_length,completed_text,user_name,username,email,"
        "phone,website,company_name,city,zipcode,geo_lat,geo_lng"
    )
    user_names = [record.split(",")[6] for record in records.splitlines()]
    assert user_names == ["Alice Chen"] * 2 + ["Bob Lin"] * 3


def test_summary_report_has_expected_metrics(published):
    (summary,) = read_json_records(published / "reports/summary_report")
    top_user_and_city = [
        {"user_name": "Bob Lin", "todo_count": 3},
        {"city": "Taichung", "todo_count": 3},
    ]
    assert list(summary.values()) == [5, 2, 2, 2, 3, 0.6, *top_user_and_city]
