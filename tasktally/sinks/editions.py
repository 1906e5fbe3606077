"""Versioned outputs that each run replaces in full.

An output directory holds numbered versions, of which the latest committed one is current. An empty
CSV or JSON result creates no version, so the previous one stays current.

Next to the directory ``NAME`` is a pointer file at the fixed path ``NAME.csv`` or ``NAME.json``.
Its single line is the relative path of the current version, and is updated after each commit.
"""

import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tasktally.sinks import files
from tasktally.sinks.commits import (
    DELTA,
    SNAPSHOT,
    list_commits,
    last_commit_number,
    new_commit_path,
)
from tasktally.sources.paths import read_small_file, write_small_file

_POINTER_LINE = rf"[^/\n]+/[0-9]+-({SNAPSHOT}|{DELTA})-[0-9a-f]+(/\w+=[0-9]+)?\n"
_POINTER = re.compile(f"({_POINTER_LINE})+".encode())
_MAX_POINTER_BYTES = 1 << 20

_log = logging.getLogger(__name__)


def current_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the current version directory of the output at ``path``, or None if unpublished."""
    return next((commit.path for commit in list_commits(spark, path)), None)


def resolve_pointer(spark: SparkSession, pointer_path: str) -> str | None:
    """The folder that a fixed path such as ``out/reports/summary_report.json`` leads to, if any."""
    targets = pointed_folders(spark, pointer_path)
    if len(targets) > 1:
        raise ValueError(
            f"{pointer_path} leads to several folders, which pointed_folders lists"
        )
    return targets[0] if targets else None


def pointed_folders(spark: SparkSession, pointer_path: str) -> list[str]:
    """Return all directories listed in a pointer file. Bucketed outputs have one per bucket."""
    content = read_small_file(spark, pointer_path, _MAX_POINTER_BYTES)
    if not content:
        return []
    if not _POINTER.fullmatch(content):
        raise FileExistsError(
            f"{pointer_path} holds something other than a pointer to an edition"
        )
    return [
        pointer_path[: pointer_path.rfind("/") + 1] + line
        for line in content.decode().splitlines()
    ]


def write_pointer(
    spark: SparkSession, pointer_path: str, targets: Sequence[str], depth: int
) -> None:
    """Write a pointer file listing ``targets``, which are ``depth`` levels below its directory."""
    lines = ("/".join(target.split("/")[-depth:]) + "\n" for target in targets)
    write_small_file(spark, pointer_path, "".join(lines).encode())


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return a new version path under ``path`` that becomes current once a write to it commits."""
    return new_commit_path(path, last_commit_number(spark, path) + 1, SNAPSHOT)


def publish_csv(
    rows: DataFrame,
    path: str,
    order: Sequence[Column | str] = (),
    columns: Sequence[str] = ("*",),
) -> bool:
    """Publish ``columns`` as a new CSV version sorted by ``order``, or return False if empty."""
    if rows.isEmpty():
        _log.warning("There are no rows for %s, so it stays as it was", path)
        return False
    sorted_df = rows.orderBy(*order) if order else rows
    _publish(sorted_df.select(*columns), path, "csv", files.save_csv)
    return True


def publish_json(rows: DataFrame, path: str) -> bool:
    """Publish ``rows`` as a new JSON version, or return False if empty."""
    if rows.isEmpty():
        _log.warning("There are no rows for %s, so it stays as it was", path)
        return False
    _publish(rows, path, "json", files.save_json)
    return True


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Publish ``rows`` as a new Parquet version, even if empty, and read it back."""
    return files.save_table(rows, next_version_path(rows.sparkSession, path))


def read_published_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written by ``publish_table``."""
    version_path = current_version_path(spark, path)
    if version_path is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(version_path)


def _publish(
    rows: DataFrame, path: str, suffix: str, save: Callable[[DataFrame, str], None]
) -> None:
    spark = rows.sparkSession
    pointer_path = f"{path}.{suffix}"
    # Raises if an unrelated file exists at the pointer path, to avoid overwriting it.
    pointed_folders(spark, pointer_path)
    version_path = next_version_path(spark, path)
    save(rows, version_path)
    write_pointer(spark, pointer_path, [version_path], depth=2)
