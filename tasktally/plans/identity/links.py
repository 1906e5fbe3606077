"""Link accounts that belong to the same person and resolve todo aliases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.text import normalize_email, normalize_phone
from tasktally.operators.activity import count_todos_by_owner
from tasktally.operators.graphs import connected_components, resolve_roots
from tasktally.operators.joins import salted_join
from tasktally.session import materialize
from tasktally.sources.tables import read_todos, read_users


def build_contact_edges(users: DataFrame) -> DataFrame:
    """Build edges from ``a`` to ``b`` connecting all users who share an email or phone number.

    Each user is linked only to the lowest user id with that contact, so a number shared by ``n``
    users (such as a switchboard) produces ``n - 1`` edges instead of one per pair.
    """
    contact_keys = F.posexplode(
        F.array(normalize_email("email"), normalize_phone("phone"))
    ).alias("kind", "contact")
    contacts = users.select(F.col("user_id").alias("a"), contact_keys).filter(
        F.col("contact") != ""
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("a").alias("b"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = salted_join(contacts, shared_contacts, ["kind", "contact"], ["a"], "inner")
    return edges.filter(F.col("a") != F.col("b")).select("a", "b")


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's account group, linked by email or phone, with its size and todo count."""
    users = read_users(spark, data_dir)
    components = connected_components(build_contact_edges(users)).withColumnRenamed(
        "node", "user_id"
    )
    members = materialize(
        users.join(components, "user_id", "left")
        .join(count_todos_by_owner(read_todos(spark, data_dir)), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("component", "user_id").alias("component"),
            "total_todos",
        )
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.coalesce(F.sum("total_todos"), F.lit(0)).alias("group_todos"),
    )
    return salted_join(members, groups, ["component"], ["user_id"]).drop(
        "component", "total_todos"
    )


def todo_alias_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias (a record whose todo id differs from its request id) to its root todo.

    The outcome is ``resolved``, ``dangling`` if the root isn't stored, or ``loop`` for a cycle.
    """
    todos = read_todos(spark, data_dir)
    aliases = todos.filter(F.col("todo_id") != F.col("request_id")).select(
        "request_id", "todo_id"
    )
    roots = resolve_roots(aliases.toDF("node", "target"))
    stored_ids = todos.select(
        F.col("request_id").alias("root"), F.lit(True).alias("stored")
    )
    outcome = F.when(F.col("root").isNull(), "loop").when(F.col("stored"), "resolved")
    return salted_join(roots, stored_ids, ["root"], ["node"]).select(
        F.col("node").alias("request_id"),
        outcome.otherwise("dangling").alias("outcome"),
        F.col("root").alias("root_id"),
        "hops",
    )
