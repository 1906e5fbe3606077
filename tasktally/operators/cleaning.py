"""Transform raw records into the processed tables: cleaned todos, flattened users and their join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktally.functions.text import completed_text, title_length
from tasktally.operators.joins import salted_join
from tasktally.schemas import TODO_FIELDS, USER_FIELDS

TODO_COLUMNS = (*TODO_FIELDS, "title_length", "completed_text")
USER_COLUMNS = tuple(USER_FIELDS)
MERGED_COLUMNS = (*TODO_COLUMNS, *USER_COLUMNS[1:])


def enrich_todos(todos: DataFrame) -> DataFrame:
    """Add ``title_length`` and ``completed_text`` without trimming or deduplicating."""
    return todos.withColumns(
        {"title_length": title_length(), "completed_text": completed_text()}
    )


def flatten_users(raw_users: DataFrame) -> DataFrame:
    """Flatten nested user records into eleven columns. Fields of a null struct become null."""
    return raw_users.select(
        *[F.col(path).alias(name) for name, path in USER_FIELDS.items()]
    )


def filter_if_any_exist(df: DataFrame, required_df: DataFrame) -> DataFrame:
    """Return ``df``, or an empty DataFrame with the same schema if ``required_df`` is empty."""
    return df.limit(0) if required_df.isEmpty() else df


def merge_todos_with_users(
    todos: DataFrame, users: DataFrame, salt_by: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Left-join todos to users. Each todo appears once, with null user columns if unmatched.

    If ``users`` is empty there is nothing to report on, so the result is empty. User ids must be
    unique; see ``require_unique_keys``. Skewed user ids are salted using the ``salt_by`` columns.
    """
    return salted_join(
        filter_if_any_exist(todos, users), users, ["user_id"], salt_by, nulls_match=True
    )
