"""User collection history: diffs between snapshots and point-in-time todo ownership."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.operators.activity import OWNER_LABEL_COLUMNS
from tasktally.operators.joins import lookup_join, salted_join
from tasktally.operators.latest import FETCH_ORDER, TODO_ATTEMPT_KEY, get_first_per_key
from tasktally.operators.skew import find_hot_keys
from tasktally.operators.stacking import union_by_name
from tasktally.operators.timeline import Timeline
from tasktally.session import materialize
from tasktally.sources.records import (
    deduplicate_payloads,
    unnest_users,
    extract_user_collections,
)
from tasktally.sources.tables import read_table

_RUN_KEY = ["site_id", "run_id"]


def extract_collection_members(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the first record per user id (including null) in each collection, materialized."""
    members = unnest_users(extract_user_collections(responses), "site_id", *FETCH_ORDER)
    members = members.select("site_id", *FETCH_ORDER, "user_no", "user_id", *columns)
    return materialize(
        get_first_per_key(members, [*FETCH_ORDER, "user_id"], ["user_no"])
    )


def user_collection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users added, removed, or with a new city or company since a site's prior collection."""
    responses = read_table(spark, data_dir, "user_responses")
    members = extract_collection_members(responses, "city", "company_name")
    timeline = Timeline.of(responses, ["site_id"], FETCH_ORDER)
    collection_pairs = timeline.with_previous(_collection_keys(members)).filter(
        "previous is not null"
    )
    # Explode each pair into its old and new collection keys so that members are joined only once.
    pair_keys = F.array(
        F.struct(_fetch_order_key().alias("collection"), F.lit(True).alias("is_new")),
        F.struct(F.col("previous").alias("collection"), F.lit(False).alias("is_new")),
    )
    members_with_id = members.filter(F.col("user_id").isNotNull()).select(
        _fetch_order_key().alias("collection"),
        "user_id",
        F.struct("city", "company_name").alias("entry"),
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        collection_pairs.select(*FETCH_ORDER, "site_id", F.inline(pair_keys))
        .join(_force_shuffle_join(members_with_id), "collection")
        .groupBy(*FETCH_ORDER, "user_id", "site_id")
        .agg(
            F.max(F.when(~F.col("is_new"), F.col("entry"))).alias("old"),
            F.max(F.when(F.col("is_new"), F.col("entry"))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *FETCH_ORDER,
            "user_id",
            "site_id",
            change_kind.alias("change_kind"),
            old["city"].alias("old_city"),
            new["city"].alias("new_city"),
            old["company_name"].alias("old_company"),
            new["company_name"].alias("new_company"),
        )
    )


def todos_with_owner_as_of_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fetched todo to its owner in the site's user snapshot as of that run.

    The as-of lookup happens once per run, not per todo. Todos are then equi-joined to their owners.
    """
    responses = read_table(spark, data_dir, "todo_responses")
    members = extract_collection_members(
        read_table(spark, data_dir, "user_responses"), *OWNER_LABEL_COLUMNS
    )
    todos = deduplicate_payloads(responses, "site_id", "user_id", "completed")
    snapshots = _latest_snapshot_per_run(responses, _collection_keys(members))
    column_renames = {"run_id": "users_run_id", "attempt": "users_attempt"}
    owners = _force_shuffle_join(members.withColumnsRenamed(column_renames))
    join_keys = ["site_id", "users_run_id", "users_attempt", "user_id"]
    # A hot run or owner implies a hot site, which can be detected without parsing response bodies.
    if find_hot_keys(responses, ["site_id"]):
        hot_runs = find_hot_keys(responses, _RUN_KEY)
        todos = materialize(
            salted_join(todos, snapshots, _RUN_KEY, TODO_ATTEMPT_KEY, hot=hot_runs)
        )
        enriched = salted_join(
            todos, owners, join_keys, TODO_ATTEMPT_KEY, nulls_match=True
        )
    else:
        enriched = lookup_join(
            todos.join(snapshots, _RUN_KEY, "left"), owners, join_keys
        )
    return enriched.select(
        *TODO_ATTEMPT_KEY, "user_id", "completed", "users_run_id", *OWNER_LABEL_COLUMNS
    )


def _latest_snapshot_per_run(responses: DataFrame, collections: DataFrame) -> DataFrame:
    """Return each site's latest collection key as of each run, or null if there is none yet."""
    snapshot_keys = collections.select(*_RUN_KEY, _fetch_order_key().alias("arrived"))
    runs = union_by_name([responses.select(*_RUN_KEY), snapshot_keys])
    timeline = Timeline.of(runs, ["site_id"], ["run_id"])
    runs = runs.groupBy(*_RUN_KEY).agg(F.max("arrived").alias("arrived"))
    return timeline.with_running_max(runs, snapshot=F.col("arrived")).select(
        *_RUN_KEY,
        F.col("snapshot.run_id").alias("users_run_id"),
        F.col("snapshot.attempt").alias("users_attempt"),
    )


def _force_shuffle_join(members: DataFrame) -> DataFrame:
    """Force a sort-merge join for ``members``, which grows with both users and runs.

    Spark underestimates its size by assuming that each compressed body yields one short row.
    """
    return members.hint("merge")


def _collection_keys(members: DataFrame) -> DataFrame:
    return members.filter(F.col("user_no") == 1).select("site_id", *FETCH_ORDER)


def _fetch_order_key() -> Column:
    return F.struct(*FETCH_ORDER)
