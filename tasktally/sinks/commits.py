"""The commit protocol shared by all outputs, based on numbered directories.

Nothing is overwritten or deleted. Each change is written to a new directory, which is committed
only once Spark adds the ``_SUCCESS`` marker, so a failed job leaves the output unchanged and
concurrent readers are unaffected. Each output supports a single writer at a time.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tasktally.sources.paths import glob_paths

DELTA, SNAPSHOT = "delta", "snapshot"


@dataclass(frozen=True)
class Commit:
    """A committed directory: a ``delta`` adds to earlier commits, a ``snapshot`` replaces them."""

    number: int
    kind: str
    path: str


def list_commits(spark: SparkSession, path: str) -> Iterator[Commit]:
    """Yield the completed commits under ``path``, newest first, deduplicating replays."""
    seen = set()
    for marker in glob_paths(spark, f"{path}/[0-9]*-{{{DELTA},{SNAPSHOT}}}-*/_SUCCESS"):
        commit_path = marker.removesuffix("/_SUCCESS")
        number, kind, _ = commit_path.rpartition("/")[2].split("-", 2)
        if (number, kind) not in seen:
            seen.add((number, kind))
            yield Commit(int(number), kind, commit_path)


def last_commit_number(spark: SparkSession, path: str) -> int:
    """Return the latest commit number under ``path``, or -1 if there are no commits."""
    return next((commit.number for commit in list_commits(spark, path)), -1)


def new_commit_path(path: str, number: int, kind: str) -> str:
    """Return a unique commit path that does not collide with earlier, aborted attempts."""
    return f"{path}/{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
