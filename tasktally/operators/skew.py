"""Detect data skew: hot keys with too many rows for a single task.

Sampling only determines how work is partitioned. It never changes results or drops rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.arrays import array_literal

HOT_KEY_SETTING = "spark.tasktally.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# A hot key must also account for at least 1 / _MAX_HOT_KEYS of all rows, which caps the number
# of hot keys regardless of table size.
_MAX_HOT_KEYS = 2048
_SAMPLES_PER_HOT_KEY = 32
_SPLITS_PER_HOT_KEY = 4
_MIN_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``keys``. ``pieces`` maps each value's hash to its number of splits."""

    keys: tuple[str, ...]
    pieces: dict[int, int]
    rows_per_piece: float

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.keys).isin(list(self.pieces))

    def pieces_of_row(self) -> Column:
        """Return the number of splits for each row's key, or 1 if the key is not hot."""
        splits_by_hash = F.map_from_arrays(
            array_literal(self.pieces.keys(), "bigint"),
            array_literal(self.pieces.values(), "int"),
        )
        return F.when(
            self.holds_row(), splits_by_hash[F.xxhash64(*self.keys)]
        ).otherwise(1)


def hot_key_rows(spark: SparkSession) -> int:
    """Return the configured minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], at_most: float = math.inf
) -> HotKeys:
    """Find keys with a disproportionate share of rows, using a single scan of the key columns.

    ``at_most`` is a known upper bound on the row count. The scan is skipped if it is below the
    hot key threshold.
    """
    min_rows = hot_key_rows(df.sparkSession)
    if at_most < min_rows:
        return HotKeys(tuple(keys), {}, min_rows)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample_counts = dict(
        df.select(F.xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
        .filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS + 1)
    )
    threshold = max(min_rows * fraction, sample_counts.pop(None, 0) / _MAX_HOT_KEYS)
    split_size = threshold / _SPLITS_PER_HOT_KEY
    splits = {
        key: math.ceil(count / split_size)
        for key, count in sample_counts.items()
        if count >= threshold
    }
    return HotKeys(tuple(keys), splits, split_size / fraction)


def partition_non_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-hot rows, repartitioned by key, and hot rows, which are not shuffled.

    Here a key is hot if it would fill a partition on its own. Partitions are sized by row count,
    for steps whose footprint far exceeds the shuffle size that Spark would use to size them.
    """
    spark = df.sparkSession
    num_rows = df.count()
    key_hash = F.xxhash64(*keys)
    min_partitions = _MIN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    num_partitions = max(min_partitions, math.ceil(num_rows / hot_key_rows(spark)))
    hot_key_counts = (
        df.select(key_hash.alias("key"))
        .sample(
            min(1.0, _SAMPLES_PER_HOT_KEY * num_partitions / max(num_rows, 1)), seed=0
        )
        .groupBy("key")
        .count()
        .filter(F.col("count") >= _SAMPLES_PER_HOT_KEY)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    is_hot = key_hash.isin([row.key for row in hot_key_counts])
    return df.filter(~is_hot).repartition(num_partitions, *keys), df.filter(is_hot)
