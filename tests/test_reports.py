"""Tests for the file output of processed tables and reports."""

from unittest.mock import patch

import pytest
from tasktally.plans.reports.refresh import refresh_company_report
from tasktally.sinks.ledger import Ledger
from tasktally.statements import load_statement
from tests.support.awkward import make_edge_case_tables
from tests.support.results import assert_same_rows, parts, query
from tests.support.tables import add_file, todo, user

USERS = [
    user(3, "Kim", None, "Mill"),
    user(1, "Sam", "Öst", "Mill", "-04.50", "7", email="sam@x.example"),
    user(2, "Sam", "Arden", "Dye, Works"),
    user(4, "Idle", "Nowhere", "Nothing"),
]
TODOS = [
    todo(9, 1, True, "mend net", id=None),
    todo(1, 1, True, " wash "),
    todo(2, 1, None, None),
    todo(3, 2, False),
    todo(4, 2, True),
    *[todo(request_id, 3, request_id == 5) for request_id in (5, 6, 7)],
    todo(8, 77, True),
    todo(10, 1, False),
]


@pytest.fixture
def data(tables):
    return tables(raw_todos=TODOS, raw_users=USERS)


def test_incremental_refresh_matches_full_rebuild_after_failure_and_rerun(
    spark, tables, out
):
    rows_by_table = make_edge_case_tables(seed=4)
    responses = rows_by_table.pop("todo_responses")
    data_dir = tables(**rows_by_table, todo_responses=responses[::2])
    refresh_company_report(spark, data_dir, out)
    add_file(data_dir, "todo_responses", responses[1::2])
    with patch.object(Ledger, "replace", side_effect=OSError), pytest.raises(OSError):
        refresh_company_report(spark, data_dir, out)
    expected = query(data_dir, load_statement("refresh_company_report"))
    for _ in range(2):
        assert_same_rows(refresh_company_report(spark, data_dir, out), expected)
