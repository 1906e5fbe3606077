"""Many-to-one joins and uniqueness checks for their lookup keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasktally.operators.blocks import with_block
from tasktally.operators.ranges import compute_covering_ranges, in_ranges
from tasktally.operators.skew import HotKeys, find_hot_keys
from tasktally.operators.stacking import union_by_name


class DuplicateKeyError(ValueError):
    """Raised when the lookup side of a many-to-one join contains duplicate keys."""


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its number of ``occurrences``. Nulls compare as equal."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("occurrences"))
    return key_counts.filter(F.col("occurrences") > 1)


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if any key is duplicated, even one that is never referenced."""
    duplicates = find_duplicate_keys(df, keys).take(3)
    if duplicates:
        examples = ", ".join(str(row.asDict()) for row in duplicates)
        raise DuplicateKeyError(
            f"a many-to-one join needs unique keys, but found {examples}"
        )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join on ``keys``, preserving the column order of ``df``.

    A null-safe join reshuffles both sides, even if the lookup was just grouped by the same keys.
    This plan shape lets adaptive query execution split skewed partitions.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def sorted_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Perform a ``lookup_join`` sorted by ``order_by`` (nulls last), shuffling ``df`` only once.

    The sort order is split into blocks, and each block receives one copy of the lookup rows it
    needs. Lookup columns are added only after the shuffle, and hot keys are spread across blocks.
    """
    blocked_df = with_block(df, order_by)
    block_lookup = lookup_join(
        blocked_df.select("_block", *keys).distinct(), lookup, keys
    )
    joined = join_within_blocks(blocked_df, block_lookup, keys)
    return joined.orderBy("_block", *map(F.asc_nulls_last, order_by)).drop("_block")


def join_within_blocks(
    df: DataFrame,
    block_lookup: DataFrame,
    keys: Sequence[str],
    num_blocks: int | None = None,
) -> DataFrame:
    """Add the columns of ``block_lookup``, which has one row per ``_block`` and key in ``df``.

    Both sides are range-partitioned by block in a single shuffle. If ``num_blocks`` is given, the
    block number is used as the partition id instead, avoiding the scan that samples range bounds.
    """
    value_columns = [
        name for name in block_lookup.columns if name not in ("_block", *keys)
    ]
    entries = block_lookup.select(
        "_block", *keys, F.struct(*value_columns).alias("_entry")
    )
    combined = union_by_name([df.withColumn("_is_row", F.lit(True)), entries])
    if num_blocks is None:
        combined = combined.repartitionByRange("_block")
    else:
        combined = combined.repartitionById(num_blocks, "_block")
    lookup_first = Window.partitionBy("_block", *keys).orderBy(
        F.asc_nulls_first("_is_row")
    )
    entry = F.first("_entry").over(
        lookup_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.withColumn("_entry", entry)
        .filter("_is_row")
        .select(*df.columns, "_entry.*")
    )


def range_pruned_semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to ``other_df`` on an integer ``key``, which may be skewed on either side.

    Only the key ranges covered by ``other_df`` are scanned, so a small batch reads only a fraction
    of a large history table that is stored in key order.
    """
    pruned_df = df.filter(in_ranges(key, compute_covering_ranges(other_df, key, key)))
    distinct_keys = other_df.select(key).distinct()
    return salted_join(
        pruned_df, distinct_keys, [key], df.columns, "left_semi", nulls_match=True
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a many-to-one join, salting the hot keys of ``df`` to spread them across tasks.

    ``salt_by`` names columns that distinguish rows with the same key. Only lookup rows for hot keys
    are replicated; without hot keys this is a regular join. If ``df`` is expensive to scan, pass
    ``hot`` computed from a cheaper table or a subset of ``keys``.
    """
    if hot is None:
        hot = find_hot_keys(df, keys)
    if hot:
        num_salts = hot.pieces_of_row()
        salted_df = df.withColumn("_salt", F.pmod(F.hash(*salt_by), num_salts))
        replicated = lookup if nulls_match else lookup.dropna(subset=list(keys))
        replicated = replicated.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return lookup_join(salted_df, replicated, [*keys, "_salt"], how).drop("_salt")
    if nulls_match:
        return lookup_join(df, lookup, keys, how)
    value_columns = [name for name in lookup.columns if name not in keys]
    return df.join(lookup, list(keys), how).select(*df.columns, *value_columns)
