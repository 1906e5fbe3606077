"""Vectorized NumPy utilities for processing Arrow batches in bounded-size chunks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tasktally.session import ship_library

# Small enough that a chunk's intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


class Ragged(NamedTuple):
    """A ragged array, stored as flattened ``values`` and per-row ``counts``."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from an Arrow list array, which must not contain nulls."""
        return cls(lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy())

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build a zero-copy byte view of an Arrow string or binary array with no nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            np.diff(offsets),
        )

    def offsets(self) -> np.ndarray:
        """Return each row's start offset, followed by the last row's end offset."""
        return counts_to_offsets(self.counts)

    def row_of_value(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 if it is empty. Unsigned sums wrap on overflow."""
        totals = np.zeros(len(self.counts), self.values.dtype)
        is_nonempty = self.counts > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets()[:-1][is_nonempty]
        )
        return totals

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        offsets = self.offsets().tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = Ragged(self.values.copy(), self.counts)
        for row in sorted_rows.rows():
            row.sort()
        is_run_start = run_start_mask(sorted_rows.values)
        offsets = self.offsets()
        is_run_start[offsets[:-1][self.counts > 0]] = True
        run_starts = np.flatnonzero(is_run_start)
        distinct = Ragged(
            sorted_rows.values[run_starts],
            np.diff(np.searchsorted(run_starts, offsets)),
        )
        return distinct, np.diff(run_starts, append=len(is_run_start))

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets().astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array of each row's raw bytes."""
        byte_offsets = (self.offsets() * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.counts), buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading 0."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices of total size at most ``limit``; a larger row gets its own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in order, in chunks of about ``limit`` bytes. Nulls become empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in slice_by_size(sizes, limit):
        yield texts[row_slice].fill_null("")


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size unless one is configured.

    Spark's default limit is 64 MiB, and each task holds several copies of a batch off-heap.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str = "text",
) -> Column:
    """Apply ``func`` to chunks of ``text_col`` as an Arrow UDF."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    prepare_workers(spark)
    # Mark as nondeterministic so the optimizer doesn't repeat the UDF in each filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        F.col(text_col).cast("string")
    )
