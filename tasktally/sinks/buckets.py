"""Bucketed outputs in which each run overwrites only some groups of rows, such as raw folders.

Groups are assigned to buckets by integer id. Each version contains a full copy of the buckets its
run affected, as ``bucket=NNNN`` partitions. A bucket's current data is in the latest committed
version that contains it, so a run neither reads nor rewrites unaffected buckets.

The pointer file at the fixed path ``NAME.csv`` or ``NAME.json`` lists one bucket path per line.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.operators.joins import salted_join
from tasktally.sinks import files
from tasktally.sinks.commits import (
    DELTA,
    list_commits,
    last_commit_number,
    new_commit_path,
)
from tasktally.sinks.editions import (
    current_version_path,
    pointed_folders,
    write_pointer,
)
from tasktally.sources.paths import glob_paths

_BUCKET_COLUMN = "bucket"
_NUM_BUCKETS = 1024
# Adjacent ids share a bucket, since new groups tend to have consecutive ids.
_LOCALITY_BITS = 8

_log = logging.getLogger(__name__)


def get_current_buckets(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each bucket of the output at ``path`` to its current directory, sorted by bucket."""
    bucket_paths = {}
    for commit in list_commits(spark, path):
        for bucket_path in glob_paths(spark, f"{commit.path}/{_BUCKET_COLUMN}=*"):
            bucket_paths.setdefault(bucket_path.rpartition("=")[2], bucket_path)
        if len(bucket_paths) == _NUM_BUCKETS:
            break
    return dict(sorted(bucket_paths.items()))


def publish_csv_groups(
    df: DataFrame,
    path: str,
    group_key: str,
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> bool:
    """Overwrite the groups present in ``df``, writing ``columns`` as CSV.

    Each bucket is sorted by ``order``. Returns whether anything was written.
    """
    return _publish(
        df, path, group_key, order, columns, "csv", files.load_csv, files.save_csv
    )


def publish_json_groups(df: DataFrame, path: str, group_key: str) -> bool:
    """Overwrite the groups present in ``df`` as JSON. Returns whether anything was written."""
    columns = df.columns
    return _publish(
        df,
        path,
        group_key,
        [group_key],
        columns,
        "json",
        files.load_json,
        files.save_json,
    )


def _publish(
    df: DataFrame,
    path: str,
    group_key: str,
    order: Sequence[Column | str],
    columns: Sequence[str],
    suffix: str,
    load: Callable[..., DataFrame],
    save: Callable[..., None],
) -> bool:
    spark = df.sparkSession
    pointer_path = f"{path}.{suffix}"
    bucket = _bucket_id(group_key)
    affected_buckets = df.agg(F.collect_set(bucket)).first()[0]
    if not affected_buckets:
        _log.warning("There are no rows for %s, so it stays as it was", path)
        return False
    # Raises if an unrelated file exists at the pointer path, to avoid overwriting it.
    pointed_folders(spark, pointer_path)
    if source_paths := _existing_bucket_folders(spark, path, affected_buckets):
        existing = load(spark, source_paths, df.select(*columns).schema)
        incoming_keys = df.select(group_key).distinct()
        unchanged = salted_join(
            existing,
            incoming_keys,
            [group_key],
            existing.columns,
            "left_anti",
            nulls_match=True,
        )
        df = df.unionByName(unchanged, allowMissingColumns=True)
    sorted_df = (
        df.withColumn(_BUCKET_COLUMN, bucket)
        .orderBy(_BUCKET_COLUMN, *order)
        .select(*columns, _BUCKET_COLUMN)
    )
    save(
        sorted_df,
        new_commit_path(path, last_commit_number(spark, path) + 1, DELTA),
        _BUCKET_COLUMN,
    )
    write_pointer(
        spark, pointer_path, list(get_current_buckets(spark, path).values()), depth=3
    )
    return True


def _existing_bucket_folders(
    spark: SparkSession, path: str, buckets: Sequence[str]
) -> list[str]:
    """Return the existing paths of ``buckets``, or the whole current version if it is unbucketed."""
    if bucket_paths := get_current_buckets(spark, path):
        return [bucket_paths[bucket] for bucket in buckets if bucket in bucket_paths]
    unbucketed_path = current_version_path(spark, path)
    return [unbucketed_path] if unbucketed_path else []


def _bucket_id(group_key: str) -> Column:
    index = F.pmod(
        F.shiftright(F.coalesce(group_key, F.lit(0)), _LOCALITY_BITS),
        F.lit(_NUM_BUCKETS),
    )
    return F.lpad(index.cast("string"), len(str(_NUM_BUCKETS)), "0")
