"""Tests for the query plan properties that determine job performance at scale."""

import re

import pytest

from tasktally.catalog import discover_jobs
from tasktally.operators.skew import HOT_KEY_SETTING
from tasktally.plans.ingest.fetch import get_final_todo_responses
from tasktally.sources.records import extract_todo_payloads
from tasktally.sources.tables import read_table
from tests.support.tables import make_response, run, todo, todo_body, user


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def plan_operators(plan):
    """Return the operator names in a formatted plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_body_is_parsed_once_regardless_of_filters(spark, sample_dir, plan_of):
    payloads_df = extract_todo_payloads(read_table(spark, sample_dir, "todo_responses"))
    plan = plan_of(
        payloads_df.filter("completed and user_id > 1").select("todo_id", "title")
    )
    assert plan.count("parseJson") == 1 and "Python" not in plan
    assert "GreaterThanOrEqual(status,200)" in plan


@pytest.mark.parametrize("name", ["top_users_per_city", "sampled_completion_by_city"])
def test_rankings_apply_partial_limit_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        plan_of(discover_jobs()[name](spark, sample_dir)),
    )


def test_previews_avoid_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(discover_jobs()["report_previews"](spark, sample_dir))
    assert (
        plan_operators(plan).count("TakeOrderedAndProject") == 4
        and "rangepartitioning" not in plan
    )


@pytest.mark.parametrize(
    "name", ["retry_payoff", "run_peak_concurrency", "retry_policy_audit"]
)
def test_monitoring_jobs_prune_body_column(spark, sample_dir, plan_of, name):
    assert "body" not in plan_of(discover_jobs()[name](spark, sample_dir))


def test_bodies_are_shuffled_once_even_with_skewed_run(strained_spark, tables, plan_of):
    responses = [
        make_response(1, request_id, todo_body(request_id)) for request_id in range(99)
    ] + [make_response(2, 1, "{}")]
    data_dir = tables(
        fetch_runs=[run(1, 0, 99), run(2, 1, 1)], todo_responses=responses
    )
    input_dfs = [
        read_table(strained_spark, data_dir, name)
        for name in ("fetch_runs", "todo_responses")
    ]
    plan = plan_of(get_final_todo_responses(*input_dfs))
    shuffles = re.findall(
        r"\) Exchange\nInput.*(?:body|valueWithExtremumOrdering).*\n.*?\((.*)\)", plan
    )
    shuffle_keys = [re.findall(r"(\w+)#", shuffle) for shuffle in shuffles]
    assert (
        shuffle_keys == [["run_id"], ["run_id", "request_id"]]
        and plan_operators(plan)[-2] == "Union"
    )


def test_titles_are_tokenized_in_partitions_of_bounded_size(spark, tables, plan_of):
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, 10)
    num_partitions = 5 * spark.sparkContext.defaultParallelism
    data_dir = tables(raw_todos=[todo(n, userid=n) for n in range(10 * num_partitions)])
    plan = plan_of(discover_jobs()["completion_by_title_word"](session, data_dir))
    shuffles = re.findall(r"hashpartitioning\((.*?)\)", re.sub(r"#\w+", "", plan))
    assert shuffles == [f"user_id, {num_partitions}", "word, 8"]
    assert plan_operators(plan)[:4] == ["Scan", "Project", "Exchange", "Generate"]


def test_titles_for_hot_user_key_are_not_shuffled(spark, tables, plan_of):
    data_dir = tables(raw_todos=[todo(n, userid=n % 2 * n) for n in range(99)])
    operators = " ".join(
        plan_operators(
            plan_of(discover_jobs()["completion_by_title_word"](spark, data_dir))
        )
    )
    assert re.findall(r"Scan Filter Project (\w+)", operators) == [
        "Exchange",
        "Generate",
    ]


def test_version_history_uses_one_shuffle_and_one_sort(spark, sample_dir, plan_of):
    plan = plan_of(discover_jobs()["todo_version_history"](spark, sample_dir))
    assert re.findall("Exchange|Sort", " ".join(plan_operators(plan))) == [
        "Exchange",
        "Sort",
    ]
    assert not re.search(r"\) Exchange\nInput.*body#", plan)


@pytest.mark.parametrize("hot_key_rows", [6, 1000])
@pytest.mark.parametrize(
    "name", ["todos_with_owner_as_of_run", "user_collection_changes"]
)
def test_collection_members_are_never_broadcast(
    spark, tables, plan_of, name, hot_key_rows
):
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, hot_key_rows)
    user_responses = [
        make_response(run_id, None, [user(1), user(run_id)]) for run_id in range(9)
    ]
    todo_responses = [make_response(run_id, 1, todo_body(1)) for run_id in range(9)]
    plan = plan_of(
        discover_jobs()[name](
            session,
            tables(user_responses=user_responses, todo_responses=todo_responses),
        )
    )
    exchanges = re.findall(r"\) (\w*Exchange)\nInput.*(?:city|entry)#", plan)
    assert set(exchanges) == {"Exchange"}
