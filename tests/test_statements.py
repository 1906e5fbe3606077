"""Test that each job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tasktally.catalog import discover_jobs
from tasktally.statements import load_statement, list_statement_names
from tests.support.results import assert_same_rows, query


def check_jobs(subtests, spark, data_dir, job_names):
    """Assert that each job's output matches its reference SQL statement.

    Jobs run concurrently because small jobs spend most of their time in query planning.
    """

    def check_job(name):
        assert_same_rows(
            discover_jobs()[name](spark, data_dir),
            query(data_dir, load_statement(name)),
        )

    assert set(job_names) <= set(discover_jobs())
    with ThreadPoolExecutor(5) as pool:
        for name, future in [
            (name, pool.submit(check_job, name)) for name in job_names
        ]:
            with subtests.test(name):
                future.result()


@pytest.mark.parametrize("name", list_statement_names())
def test_statement_returns_rows_for_edge_case_data(awkward_dir, name):
    assert query(awkward_dir, load_statement(name)).num_rows > 0
