"""Tests that decoding matches Python's strict JSON parser. Malformed bodies are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasktally.plans.ingest.payloads import (
    classify_response_bodies,
    parse_todo_payloads,
)
from tasktally.plans.quality.profiles import payload_schema_drift
from tasktally.schemas import TABLE_SCHEMAS
from tasktally.sinks.editions import read_published_table
from tasktally.sources.records import unnest_users, extract_user_collections
from tests.support.awkward import EDGE_CASE_BODIES
from tests.support.results import to_sorted_rows
from tests.support.tables import make_response, todo_body

FIELD_TYPES = {"id": int, "userId": int, "title": str, "completed": bool}

VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.floats()
    | st.text(max_size=8),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("id"), children),
    max_leaves=3,
)
MEMBERS = st.lists(
    st.tuples(st.sampled_from([*FIELD_TYPES, "Id", ""]), VALUES), max_size=6
)


@st.composite
def bodies(draw):
    """Generate JSON object text that may have duplicate keys and inserted or deleted characters."""
    ensure_ascii = draw(st.booleans())
    pairs = draw(MEMBERS)
    members = [
        f'"{key}": {json.dumps(value, ensure_ascii=ensure_ascii)}'
        for key, value in pairs
    ]
    text = "{" + ", ".join(members) + "}"
    offset = draw(st.integers(0, len(text)))
    insertion = draw(
        st.sampled_from(["", "", "", "", ",", "]", "}", '"', "\\", "\n", "0", "\f"])
    )
    return (
        text[:offset]
        + insertion
        + text[offset + draw(st.sampled_from([0, 0, 0, 1, 99])) :]
    )


def decode_strictly(body):
    try:
        record = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return ("malformed", None, None, None, None)
    if not isinstance(record, dict):
        return ("not_object", None, None, None, None)
    raw_values = [record.get(name) for name in FIELD_TYPES]
    typed_values = [
        (
            value
            if type(value) is field_type
            and (field_type is not int or -(2**63) <= value < 2**63)
            else None
        )
        for value, field_type in zip(raw_values, FIELD_TYPES.values())
    ]
    return (
        "empty" if not record else "ok" if typed_values == raw_values else "mistyped",
        *typed_values,
    )


def assert_decoded_strictly(spark, response_bodies):
    responses = [
        make_response(1, request_id, body)
        for request_id, body in enumerate(response_bodies)
    ]
    classified_df = classify_response_bodies(
        spark.createDataFrame(responses, TABLE_SCHEMAS["todo_responses"])
    )
    actual = to_sorted_rows(
        classified_df,
        "request_id",
        "verdict",
        "todo_id",
        "user_id",
        "title",
        "completed",
    )
    assert actual == [
        (request_id, *decode_strictly(body))
        for request_id, body in enumerate(response_bodies)
    ]


def test_edge_case_bodies_match_strict_parser(spark):
    edge_cases = [
        '{"id": 1, "id": 2}',
        '{"id": 1, "id": null}',
        '{"id": 1, "extra": {"a": 1, "a": 2}}',
        '{"\\u0069d": -0, "title": "\\ud83d\\ude00\\u0000"}',
        '{"id": -9223372036854775808, "userId": 9223372036854775807}',
        '{"id": 1},{"id": 2}',
        '{"id": 1},2]',
        '{"id": 1}]',
        '{"id": 1,}',
        '{"id": 01}',
        '{"id": NaN}',
        '{"title": "raw\ttab"}',
        '\r\n\t {"title": ""} \n',
    ]
    assert_decoded_strictly(spark, [*edge_cases, *EDGE_CASE_BODIES])


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(bodies(), min_size=30, max_size=30))
def test_generated_bodies_match_strict_parser(spark, texts):
    assert_decoded_strictly(spark, texts)


@pytest.mark.parametrize(
    "parent", ['""', "[]", "0", "false", "null", "{}", '[{"name": "x"}]']
)
def test_nested_fields_are_null_for_empty_or_non_object_parent(spark, parent):
    body = '[{"id": 1, "company": ?, "address": {"city": "A", "geo": ?}}, ?]'.replace(
        "?", parent
    )
    responses_df = spark.createDataFrame(
        [make_response(1, None, body)], TABLE_SCHEMAS["user_responses"]
    )
    users_df = unnest_users(extract_user_collections(responses_df))
    assert to_sorted_rows(
        users_df, "user_no", "user_id", "company_name", "city", "geo_lat"
    ) == [
        (1, 1, None, "A", None),
        (2, None, None, None, None),
    ]


def test_schema_drift_reports_duplicate_key_once_using_last_value(spark, tables):
    data_dir = tables(
        todo_responses=[
            make_response(1, 1, '{"a.b": 1, "a.b": [], "": null, "\\u0069d": 1e3}')
        ]
    )
    assert to_sorted_rows(
        payload_schema_drift(spark, data_dir), "field_name", "json_type", "listed"
    ) == [
        ("", "null", False),
        ("a.b", "array", False),
        ("id", "number", True),
    ]


def test_invalid_bodies_are_quarantined_verbatim(spark, tables, out):
    responses = [
        make_response(1, 1, todo_body(1)),
        make_response(1, 2, '{"id": "2" }'),
        make_response(1, 3, "{", status=500),
    ]
    parse_todo_payloads(spark, tables(todo_responses=responses + responses), out)
    quarantine_df = read_published_table(spark, f"{out}/quarantine/todo_bodies")
    assert to_sorted_rows(quarantine_df, "request_id", "verdict", "body") == [
        (2, "mistyped", '{"id": "2" }')
    ]
