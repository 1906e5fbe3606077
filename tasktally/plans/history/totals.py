"""Point-in-time totals per run and per day.

Each fetch is converted to a delta and the totals are running sums of those deltas, which avoids
rebuilding the state for every run or day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasktally.functions.arrays import array_literal
from tasktally.functions.dates import MICROS_PER_DAY, epoch_period_index
from tasktally.functions.rates import indicator, sums
from tasktally.operators.activity import COUNT_COLUMNS, compute_count_deltas, todo_state
from tasktally.operators.latest import FETCH_ORDER, get_latest_per_key
from tasktally.operators.stacking import union_by_name
from tasktally.operators.timeline import Timeline
from tasktally.session import materialize
from tasktally.sources.records import extract_todo_payloads
from tasktally.sources.tables import read_table, read_todos, read_users


def totals_after_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's stored records, todos, completed todos and owners after each of its runs."""
    runs = read_table(spark, data_dir, "fetch_runs").select("run_id", "site_id")
    responses = read_table(spark, data_dir, "todo_responses")
    run_key = ["site_id", "run_id"]
    timeline = Timeline.of(
        responses.select(*run_key).unionByName(runs), ["site_id"], ["run_id"]
    )

    fetched = extract_todo_payloads(responses).select(
        *run_key, "request_id", "attempt", _after_state()
    )
    fetched = get_latest_per_key(fetched, [*run_key, "request_id"], ["attempt"])
    transitions = timeline.per("request_id").with_previous(fetched, "after")
    deltas = compute_count_deltas(
        transitions.withColumn("before", F.col("previous.after")), by=run_key
    )

    # The owner count increases when a user gains their first record and decreases when none remain.
    owner_totals = timeline.per("user_id").with_running_sum(
        deltas, held=F.col("todo_rows")
    )
    record_count = F.col("held")
    has_owner = F.col("user_id").isNotNull()
    owner_delta = indicator(has_owner & (record_count > 0)) - indicator(
        has_owner & (record_count > F.col("todo_rows"))
    )
    events = [
        owner_totals.withColumn("total_users", owner_delta),
        runs.withColumn("is_run", F.lit(1)),
    ]

    measures = (*COUNT_COLUMNS, "total_users")
    run_deltas = union_by_name(events).groupBy(*run_key).agg(*sums("is_run", *measures))
    totals = timeline.with_running_sum(
        run_deltas, **{name: F.col(name) for name in measures}
    )
    totals = totals.filter(F.col("is_run") > 0).select("run_id", "site_id", *measures)
    return totals.withColumnRenamed("todo_rows", "stored_records")


def daily_backlog_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's open and completed todos at the end of every UTC day with a fetched todo.

    Each todo's state is forward-filled, starting from its stored state. After the first aggregation
    there is at most one row per day for each todo, owner or city, so group sizes stay bounded.
    """
    day = epoch_period_index("sent_at", MICROS_PER_DAY).cast("int").alias("day")
    fetched = extract_todo_payloads(read_table(spark, data_dir, "todo_responses"))
    fetched = fetched.select("request_id", day, "sent_at", *FETCH_ORDER, _after_state())
    fetched = get_latest_per_key(
        fetched, ["request_id", "day"], ["sent_at", *FETCH_ORDER]
    )
    fetched = materialize(fetched.select("request_id", "day", "after"))
    day_rows = fetched.select("day").distinct().collect()
    days = array_literal(sorted(row.day for row in day_rows), "int")

    # Stored todos have a null day, which sorts first.
    states = union_by_name(
        [fetched, read_todos(spark, data_dir).select("request_id", _after_state())]
    )
    previous_state = F.lag("after").over(
        Window.partitionBy("request_id").orderBy("day")
    )
    users_with_city = read_users(spark, data_dir).filter(F.col("city").isNotNull())
    daily_deltas = (
        compute_count_deltas(states.withColumn("before", previous_state), by=["day"])
        .join(users_with_city, "user_id")
        .groupBy("city", "day")
        .agg(*sums("todo_rows", "completed_todos"))
        .withColumn(
            "day_no", F.coalesce(F.array_position(days, F.col("day")), F.lit(1))
        )
    )

    city_window = Window.partitionBy("city").orderBy("day")
    next_day_no = F.coalesce(F.lead("day_no").over(city_window), F.size(days) + 1)
    running_totals = daily_deltas.select(
        "city",
        F.slice(days, F.col("day_no"), next_day_no - F.col("day_no")).alias("days"),
        F.sum("todo_rows").over(city_window).alias("todos"),
        F.sum("completed_todos").over(city_window).alias("completed_todos"),
    )
    daily_totals = running_totals.filter(F.col("todos") > 0).withColumn(
        "day", F.explode("days")
    )
    return daily_totals.select(
        F.date_from_unix_date("day").alias("report_date"),
        "city",
        (F.col("todos") - F.col("completed_todos")).alias("open_todos"),
        "completed_todos",
    )


def _after_state() -> Column:
    return todo_state().alias("after")
