"""Incrementally updated tables whose write cost is proportional to the size of each change."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tasktally.operators.latest import FETCH_ORDER, get_latest_per_key
from tasktally.operators.stacking import empty_dataframe
from tasktally.sinks.commits import (
    DELTA,
    SNAPSHOT,
    Commit,
    list_commits,
    last_commit_number,
    new_commit_path,
)
from tasktally.sinks.files import save_table

FEWEST_DELTAS_TO_FOLD = 32
MAX_DELTAS_TO_READ = 1024


@dataclass(frozen=True)
class Ledger:
    """A merge-on-read Parquet table stored as a sequence of commits.

    ``resolve`` merges rows from multiple commits into the current state, and must accept its own
    output as input. Without it, the table contains every appended row. Each file is sorted by the
    ``sorted_by`` column to enable data skipping when filtering on it.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    resolve: Callable[[DataFrame], DataFrame] | None = None
    sorted_by: str | None = None

    @classmethod
    def keyed(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = FETCH_ORDER,
    ) -> "Ledger":
        """Create a table where appends are upserts, keeping the latest row per key by ``order``."""
        return cls(
            spark, path, schema, lambda df: get_latest_per_key(df, keys, order), keys[0]
        )

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if the table has no commits."""
        return last_commit_number(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.last_number() >= 0

    def entries(self, before: int | None = None) -> DataFrame:
        """Return the stored rows without merging, optionally as of just before a given commit."""
        return self._load(self._live(before))

    def entries_after(self, number: int) -> DataFrame:
        """Return the rows appended after a given commit."""
        newer_commits = [
            commit
            for commit in list_commits(self.spark, self.path)
            if commit.number > number
        ]
        return self._load([commit for commit in newer_commits if commit.kind == DELTA])

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        active_commits = self._live()
        df = self._load(active_commits)
        return self.resolve(df) if self.resolve and len(active_commits) > 1 else df

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Commit ``df``, which must already be resolved, as a delta and return the written rows.

        Writes are idempotent per commit ``number``, so a micro-batch can be replayed.
        Deltas are periodically compacted into a snapshot to keep reads fast.
        """
        number = self.last_number() + 1 if number is None else number
        written = self._write(df, number, DELTA)
        # Compact less often as commits accumulate, so rewrites stay proportional to the data added.
        compaction_threshold = (
            max(FEWEST_DELTAS_TO_FOLD, number // 3)
            if self.resolve
            else MAX_DELTAS_TO_READ
        )
        if len(self._live()) > min(compaction_threshold, MAX_DELTAS_TO_READ):
            self._write(self.read(), number, SNAPSHOT)
        return written

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Commit ``df`` as a full snapshot. It may be derived from the table's current state."""
        self._write(df, self.last_number() + 1 if number is None else number, SNAPSHOT)

    def _live(self, before: int | None = None) -> list[Commit]:
        active_commits = []
        for commit in list_commits(self.spark, self.path):
            if before is None or commit.number < before:
                active_commits.append(commit)
                if commit.kind == SNAPSHOT:
                    break
        return active_commits

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[commit.path for commit in commits]
        )

    def _write(self, df: DataFrame, number: int, kind: str) -> DataFrame:
        conformed = df.to(empty_dataframe(self.spark, self.schema).schema)
        conformed = (
            conformed.sortWithinPartitions(self.sorted_by)
            if self.sorted_by
            else conformed
        )
        return save_table(conformed, new_commit_path(self.path, number, kind))
