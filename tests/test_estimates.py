"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from tasktally.plans.estimates.counts import (
    approx_heavy_users,
    approx_rolling_owners,
    approx_summary_counts,
    estimate_distinct_owners,
)
from tasktally.plans.estimates.distributions import (
    approx_latency_percentiles,
    sampled_completion_by_city,
)
from tasktally.sinks.editions import read_published_table
from tasktally.statements import load_statement
from tests.support.results import query, to_sorted_rows
from tests.support.tables import make_response, todo, todo_body, user, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with more owners and latencies than the sketches can represent exactly."""
    owners = [*range(1000, 61_000), *[1] * 30_000, *[2] * 181, *[3] * 90]
    responses = [
        make_response(
            1, n, todo_body(n, user_id=n), second=n * 30, elapsed_ms=n * n % 99_991
        )
        for n in range(40_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        raw_todos=[
            todo(n, owner, n % 10 < 3) for n, owner in enumerate(reversed(owners))
        ],
        raw_users=[
            user(n, city=f"c{n % 7}", company=f"f{n // 2}") for n in range(40_000)
        ],
        todo_responses=responses,
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def roughly(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_summary_counts(spark, data):
    exact_sql = """
        SELECT count(t.id), count(DISTINCT t.id), count(DISTINCT userid),
               count(DISTINCT address.city), count(DISTINCT company.name)
        FROM raw_todos t LEFT JOIN raw_users u ON userid = u.id HAVING count(*) > 0
    """
    expected = [
        (total, *map(roughly, rest))
        for total, *rest in to_sorted_rows(query(data, exact_sql))
    ]
    assert to_sorted_rows(approx_summary_counts(spark, data)) == expected


def test_rolling_owners_and_persisted_sketches(spark, data, out):
    exact_sql = f"""
        SELECT make_timestamp(epoch_us(sent_at))::DATE, list(user_id)
        FROM ({load_statement("stream_enrich_todos")}) GROUP BY 1
    """
    owners_by_day = dict(to_sorted_rows(query(data, exact_sql)))

    def expected_count(start, end):
        return roughly(
            len(
                {
                    n
                    for day in owners_by_day
                    if start <= day <= end
                    for n in owners_by_day[day]
                }
                - {None}
            )
        )

    assert to_sorted_rows(approx_rolling_owners(spark, data, out)) == [
        (
            day,
            len(owners_by_day[day]),
            expected_count(day, day),
            expected_count(day - timedelta(6), day),
        )
        for day in owners_by_day
    ]
    date_range = (date(2025, 3, 2), date(2025, 3, 20))
    sketches_df = read_published_table(spark, f"{out}/sketches/daily_owners")
    assert estimate_distinct_owners(sketches_df, *date_range) == expected_count(
        *date_range
    )


def test_latency_percentiles(spark, data):
    exact_sql = """
        SELECT site_id, list_sort(list(elapsed_ms)) FROM (SELECT DISTINCT * FROM todo_responses)
        WHERE elapsed_ms IS NOT NULL GROUP BY site_id
    """
    latencies = dict(to_sorted_rows(query(data, exact_sql)))
    actual = to_sorted_rows(approx_latency_percentiles(spark, data))
    assert [row[:2] for row in actual] == [
        (site_id, len(values)) for site_id, values in latencies.items()
    ]
    for site_id, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in latencies[site_id]
            assert (
                bisect_left(latencies[site_id], estimate) <= (quantile + 0.005) * count
            )
            assert (
                bisect_right(latencies[site_id], estimate) >= (quantile - 0.005) * count
            )


def test_heavy_users(spark, data):
    exact_sql = "SELECT userid, count(id) FROM raw_todos WHERE userid IS NOT NULL GROUP BY userid"
    counts = dict(to_sorted_rows(query(data, exact_sql)))
    error_bound = 0.001 * sum(counts.values())
    actual = dict(to_sorted_rows(approx_heavy_users(spark, data)))
    assert {owner for owner in counts if counts[owner] >= 2 * error_bound} <= set(
        actual
    )
    for owner, estimate in actual.items():
        assert (
            counts[owner] >= error_bound
            and abs(estimate - counts[owner]) <= error_bound
        )


def test_sampled_completion_rates_are_independent_of_partitioning(
    spark, strained_spark, data
):
    exact_sql = """
        SELECT address.city, count(*), count(*) FILTER (completed) / count(*)
        FROM raw_todos JOIN raw_users u ON userid = u.id WHERE address.city IS NOT NULL GROUP BY 1
    """
    actual = to_sorted_rows(sampled_completion_by_city(spark, data))
    assert actual == [
        (
            city,
            count,
            min(count, 1000),
            rate if count <= 1000 else pytest.approx(rate, abs=0.08),
        )
        for city, count, rate in to_sorted_rows(query(data, exact_sql))
    ]
    assert to_sorted_rows(sampled_completion_by_city(strained_spark, data)) == actual


def test_daily_sketches_accumulate_across_batches(spark, tables, out):
    first_day = [
        make_response(1, todo_id, todo_body(todo_id, todo_id)) for todo_id in (1, 2)
    ]
    second_day = [make_response(2, 3, todo_body(3, 3), second=86_400)]
    for batch in (first_day, second_day, second_day):
        rolling_df = approx_rolling_owners(spark, tables(todo_responses=batch), out)
    assert [row[1:] for row in to_sorted_rows(rolling_df)] == [(2, 2, 2), (1, 1, 3)]
