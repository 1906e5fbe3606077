"""Helpers for writing streams to stored tables and deduplicating rows across micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tasktally.operators.latest import filter_since_earliest_run
from tasktally.session import materialize
from tasktally.sinks.ledger import Ledger

INTERVAL_SETTING = "spark.tasktally.streamInterval"

# Without a watermark, state grows with the data, so keep it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream: DataFrame, table: Ledger, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its batch id.

    The checkpoint is stored under ``table``'s path so that it stays with the data. The query stops
    once all available input is processed, unless the session sets a trigger interval.
    """
    spark = stream.sparkSession
    interval = spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with _state_store_defaults(spark):
        query = writer.option("checkpointLocation", f"{table.path}/_progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_across_batches(
    batch: DataFrame, seen: Ledger, batch_id: int, key: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``batch`` whose ``key`` no earlier batch wrote to ``seen``.

    A streaming ``dropDuplicates`` would keep every key in state indefinitely and shuffle all
    duplicates of a row to one task. This deduplicates map-side before the shuffle and scans only
    the stored keys of recent runs.
    """
    if batch_id == 0:
        return batch.distinct()
    incoming = materialize(batch.distinct())
    recent = filter_since_earliest_run(seen.entries(before=batch_id), incoming)
    return incoming.join(recent, list(key), "left_anti")


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
