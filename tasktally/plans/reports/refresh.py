"""Incremental refresh of the company report, applying changes instead of recounting all todos."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.rates import completion_rate, sums
from tasktally.operators.activity import (
    COUNT_COLUMNS,
    TODO_STATE_TYPE,
    compute_count_deltas,
    count_todos_by_owner,
    todo_state,
)
from tasktally.operators.latest import FETCH_ORDER, get_latest_per_key
from tasktally.operators.stacking import union_by_name
from tasktally.session import resolve_output_root
from tasktally.sinks.ledger import Ledger
from tasktally.sources.records import extract_todo_payloads
from tasktally.sources.tables import read_table, read_todos, read_users

_OLD_COUNTS = tuple(f"old_{name}" for name in COUNT_COLUMNS)
_REPORT_SCHEMA = "company_name string, " + ", ".join(
    f"{n} bigint" for n in _OLD_COUNTS + COUNT_COLUMNS
)
_CHANGE_SCHEMA = (
    "request_id bigint, run_id bigint, attempt int, "
    f"before {TODO_STATE_TYPE}, after {TODO_STATE_TYPE}"
)


class CompanyReport:
    """A persisted company report and its changelog of todo updates.

    The changelog is written first, and version ``n`` of the report includes changes up to commit
    ``n``. The next refresh recovers from a failure between the two writes, and replaying a payload
    that is already in the changelog is a no-op.
    """

    def __init__(self, root: str, stored_todos: DataFrame, users: DataFrame):
        spark = users.sparkSession
        self._stored_todos = stored_todos
        self._employers = users.select("user_id", "company_name").filter(
            "company_name is not null"
        )
        self._report = Ledger(spark, f"{root}/company_report/totals", _REPORT_SCHEMA)
        self._journal = Ledger.keyed(
            spark, f"{root}/company_report/changes", _CHANGE_SCHEMA, ["request_id"]
        )

    def refresh(self, payloads: DataFrame) -> None:
        """Apply the payloads that are newer than those already processed."""
        if not self._report.exists():
            baseline = self._by_company(count_todos_by_owner(self._stored_todos))
            self._report.replace(
                baseline.withColumns(dict(zip(_OLD_COUNTS, map(F.col, COUNT_COLUMNS)))),
                0,
            )
        commit_number = max(self._journal.last_number(), 0) + 1
        self._journal.append(self._changes(payloads), commit_number)
        pending = self._journal.entries_after(self._report.last_number())
        combined = union_by_name(
            [self._report.read(), self._by_company(compute_count_deltas(pending))]
        )
        totals = combined.groupBy("company_name").agg(
            *sums(*_OLD_COUNTS, *COUNT_COLUMNS)
        )
        self._report.replace(totals, commit_number)

    def read(self) -> DataFrame:
        """Return baseline and current metrics for each company with todos at either point."""
        return (
            self._report.read()
            .filter((F.col("old_todo_rows") > 0) | (F.col("todo_rows") > 0))
            .drop("old_todo_rows", "todo_rows")
            .withColumn("completion_rate", completion_rate())
        )

    def _changes(self, payloads: DataFrame) -> DataFrame:
        """Return newer payloads with any previous state from the changelog, else the stored todos."""
        incoming = payloads.select(
            "request_id", *FETCH_ORDER, todo_state().alias("after")
        )
        changelog = self._journal.read().select(
            "request_id", _version().alias("seen"), F.col("after").alias("journalled")
        )
        stored = self._stored_todos.select("request_id", todo_state().alias("stored"))
        return (
            get_latest_per_key(incoming, ["request_id"])
            .join(changelog, "request_id", "left")
            .filter(F.col("seen").isNull() | (_version() > F.col("seen")))
            .join(stored, "request_id", "left")
            .withColumn("before", F.coalesce("journalled", "stored"))
        )

    def _by_company(self, owner_counts: DataFrame) -> DataFrame:
        counts_with_company = owner_counts.join(self._employers, "user_id")
        return counts_with_company.groupBy("company_name").agg(*sums(*COUNT_COLUMNS))


def refresh_company_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the company report with fetched todos, including reopened and reassigned ones."""
    report = CompanyReport(
        resolve_output_root(spark, output_dir),
        read_todos(spark, data_dir),
        read_users(spark, data_dir),
    )
    report.refresh(extract_todo_payloads(read_table(spark, data_dir, "todo_responses")))
    return report.read()


def _version() -> Column:
    return F.struct(*FETCH_ORDER)
