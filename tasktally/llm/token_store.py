"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a directory with the following layout. All numbers are little-endian.

``tokens/SHARD-ATTEMPT.bin``
    Raw token ids in ascending ``doc_id`` order: 16-bit if all ids fit, otherwise 32-bit.
``index/PART-ATTEMPT.bin``
    A minimal perfect hash of one key partition: 32-bit pilots, then one ``SLOT_DTYPE`` per key.
``documents``, ``shards``, ``parts``
    Parquet manifests of the documents and files. ``parts`` is written last.

Each task attempt writes uniquely named files, and the manifests list only those from the attempt
Spark commits. A failed or retried task can leave orphaned files, but cannot corrupt the store.
"""

import math
import secrets
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.llm import perfect_hash
from tasktally.llm.batches import (
    Ragged,
    counts_to_offsets,
    runs,
    slice_by_size,
    iter_text_chunks,
)
from tasktally.llm.tokenizing import Encoder, broadcast_encoder
from tasktally.llm.words import GOLDEN_RATIO_64, mix64
from tasktally.operators.joins import lookup_join
from tasktally.operators.timeline import Timeline
from tasktally.session import resolve_output_root, ship_library
from tasktally.sources.paths import qualify_path, get_worker_file_system

SLOT_DTYPE = np.dtype(
    {
        "names": ["fingerprint", "shard", "attempt", "offset", "n_tokens"],
        "formats": ["<u8", "<i8", "<i8", "<u4", "<u4"],
    }
)

_LOCATION_COLUMNS = ["shard", "attempt", "offset", "n_tokens"]
_LOCATION_SCHEMA = (
    "doc_id bigint, shard bigint, attempt bigint, offset bigint, n_tokens bigint"
)
_SHARDS_PER_TASK = 1 << 20
_TOKENS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A fully written store. ``parts`` holds each index partition's attempt id and key count."""

    folder: str
    id_bytes: int
    parts: tuple[tuple[int, int], ...]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        tokenizer_path: str | None = None,
        *,
        end_id: int,
        shard_tokens: int = 1 << 28,
        part_keys: int = 1 << 20,
    ) -> "TokenStore":
        """Tokenize each row's ``text``, append ``end_id`` and write a new store to ``folder``.

        Null or empty text is stored as just ``end_id``. Documents are never truncated or split
        across shards. Every row is stored, with null ids first. Rows with duplicate ids are ordered
        by text hash, and only the first is indexed. Empty input produces an empty store.
        Fails if ``folder`` already contains a store.
        """
        if not 0 < shard_tokens <= 1 << 31:
            raise ValueError("offsets within a shard must fit 32 bits")
        spark = docs.sparkSession
        folder = qualify_path(spark, resolve_output_root(spark, folder))
        encoder = broadcast_encoder(spark, tokenizer_path)
        id_bytes = 2 if max(encoder.value.vocabulary_size - 1, end_id) < 1 << 16 else 4

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _write_shards(
                batches, folder, encoder.value, end_id, id_bytes, shard_tokens
            )

        (
            docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .withColumn("tie", F.xxhash64("text"))
            .orderBy("doc_id", "tie")
            .select("doc_id", "text", F.spark_partition_id().alias("task"))
            .mapInArrow(write_shards, _LOCATION_SCHEMA)
            .write.parquet(f"{folder}/documents")
        )
        documents = spark.read.schema(_LOCATION_SCHEMA).parquet(f"{folder}/documents")
        _compute_shard_offsets(documents).write.parquet(f"{folder}/shards")
        parts = _write_index(documents, folder, part_keys)
        parts.withColumn("id_bytes", F.lit(id_bytes)).write.parquet(f"{folder}/parts")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open the store in ``folder``, reading one row per index partition and no keys."""
        manifest = sorted(spark.read.parquet(f"{folder}/parts").collect())
        parts = tuple((part.attempt, part.size) for part in manifest)
        return cls(qualify_path(spark, str(folder)), manifest[0].id_bytes, parts)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Uses three small reads and no Spark job."""
        fingerprint = _fingerprints(np.array([doc_id], np.int64))
        part = int(_partition_ids(fingerprint, len(self.parts))[0])
        attempt, n_keys = self.parts[part]
        if not n_keys:
            return None
        with _open_input_file(self.folder, "index", part, attempt) as index_file:
            bucket = int(perfect_hash.bucket_indices(fingerprint, n_keys)[0])
            pilot = np.frombuffer(index_file.read_at(4, 4 * bucket), "<i4")
            slot_offset = (
                int(perfect_hash.slots(fingerprint, pilot, n_keys)[0])
                * SLOT_DTYPE.itemsize
            )
            slot_bytes = index_file.read_at(
                SLOT_DTYPE.itemsize, 4 * perfect_hash.bucket_count(n_keys) + slot_offset
            )
        stored_fingerprint, shard, attempt, offset, n_tokens = np.frombuffer(
            slot_bytes, SLOT_DTYPE
        )[0].item()
        if stored_fingerprint != fingerprint[0]:
            return None
        with _open_input_file(self.folder, "tokens", shard, attempt) as shard_file:
            return self._read_ids(shard_file, offset, n_tokens)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each distinct key found.

        ``start`` is the document's global token offset. ``ids`` are unsigned 32-bit integers.
        """
        return self._with_ids(self._locate(keys))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows as in ``fetch``, including unindexed rows with null or duplicate ids."""
        documents = spark.read.schema(_LOCATION_SCHEMA).parquet(
            f"{self.folder}/documents"
        )
        indexed = _deduplicate_by_doc_id(documents).select("shard", "offset")
        unindexed = documents.join(indexed, ["shard", "offset"], "left_anti")
        return self._with_ids(self._locate(documents).unionByName(unindexed))

    def _locate(self, keys: DataFrame) -> DataFrame:
        def look_up_locations(partition: pa.Table) -> pa.Table:
            doc_ids = partition["doc_id"].to_numpy()
            part = partition["part"][0].as_py()
            (attempt, n_keys), fingerprints = self.parts[part], _fingerprints(doc_ids)
            slots, is_stored = np.zeros(len(doc_ids), SLOT_DTYPE), np.zeros(
                len(doc_ids), bool
            )
            if n_keys:
                with _open_input_file(
                    self.folder, "index", part, attempt
                ) as index_file:
                    pilots = np.frombuffer(
                        index_file.read(4 * perfect_hash.bucket_count(n_keys)), "<i4"
                    )
                    table = np.frombuffer(index_file.read(), SLOT_DTYPE)
                pilot = pilots[perfect_hash.bucket_indices(fingerprints, n_keys)]
                slots = table[perfect_hash.slots(fingerprints, pilot, n_keys)]
                is_stored = slots["fingerprint"] == fingerprints
            locations = {
                name: slots[name].astype(np.int64) for name in _LOCATION_COLUMNS
            }
            return pa.table({"doc_id": doc_ids, **locations}).filter(is_stored)

        distinct_keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        return (
            _with_partition_id(distinct_keys, len(self.parts))
            .groupBy("part")
            .applyInArrow(look_up_locations, _LOCATION_SCHEMA)
        )

    def _with_ids(self, locations: DataFrame) -> DataFrame:
        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for run_start, run_length in zip(*runs(batch["shard"].to_numpy())):
                    yield from self._read_shard(batch.slice(run_start, run_length))

        shard_offsets = locations.sparkSession.read.parquet(
            f"{self.folder}/shards"
        ).select("shard", "start")
        return (
            lookup_join(locations, shard_offsets, ["shard"])
            .withColumn("start", F.col("start") + F.col("offset"))
            .repartition(
                _task_count(locations),
                "shard",
                F.floor(F.col("offset") / _TOKENS_PER_READ),
            )
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
            )
        )

    def _read_shard(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shard, attempt, offsets, counts = (
            batch[name].to_numpy() for name in _LOCATION_COLUMNS
        )
        with _open_input_file(
            self.folder, "tokens", shard[0], attempt[0]
        ) as shard_file:
            for chunk in slice_by_size(counts, _TOKENS_PER_READ):
                doc_offsets, boundaries = offsets[chunk], counts_to_offsets(
                    counts[chunk]
                )
                # Coalesce contiguous documents into a single read.
                run_starts, run_lengths = runs(doc_offsets - boundaries[:-1])
                spans = zip(
                    doc_offsets[run_starts],
                    boundaries[run_starts + run_lengths] - boundaries[run_starts],
                )
                ids = np.concatenate(
                    [self._read_ids(shard_file, *span) for span in spans]
                )
                metadata = batch[chunk].select(["doc_id", "start", "n_tokens"])
                yield metadata.append_column(
                    "ids", Ragged(ids, counts[chunk]).to_binary()
                )

    def _read_ids(
        self, shard_file: pa.NativeFile, offset: int, n_tokens: int
    ) -> np.ndarray:
        raw = shard_file.read_at(n_tokens * self.id_bytes, offset * self.id_bytes)
        return np.frombuffer(raw, f"<u{self.id_bytes}", n_tokens).astype("<u4")


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Encoder,
    end_id: int,
    id_bytes: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    attempt = secrets.randbits(63)
    n_shards = 0
    tokens_written = shard_tokens
    with ExitStack() as stack:
        for batch in batches:
            locations = []
            for chunk in iter_text_chunks(
                batch["text"], min(shard_tokens, _TOKENS_PER_READ)
            ):
                if tokens_written >= shard_tokens:
                    stack.close()
                    shard = batch["task"][0].as_py() * _SHARDS_PER_TASK + n_shards
                    shard_file = stack.enter_context(
                        _open_output_stream(folder, "tokens", shard, attempt)
                    )
                    n_shards, tokens_written = n_shards + 1, 0
                ids = encoder.encode(chunk, end_id)
                shard_file.write(ids.values.astype(f"<u{id_bytes}"))
                offsets = tokens_written + ids.offsets()[:-1]
                locations.append(
                    np.stack(np.broadcast_arrays(shard, attempt, offsets, ids.counts))
                )
                tokens_written += len(ids.values)
            yield pa.record_batch(
                [batch["doc_id"], *np.hstack(locations)], ["doc_id", *_LOCATION_COLUMNS]
            )


def _compute_shard_offsets(documents: DataFrame) -> DataFrame:
    sizes = documents.groupBy("shard", "attempt").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    sizes = sizes.withColumn("store", F.lit(0))
    timeline = Timeline.of(sizes, ["store"], ["shard"])
    running_totals = timeline.with_running_sum(sizes, end=F.col("n_tokens"))
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    return running_totals.select("shard", "attempt", start, "n_tokens")


def _write_index(documents: DataFrame, folder: str, part_keys: int) -> DataFrame:
    """Write the index and return one manifest row per partition, including empty partitions."""

    def write_partition(partition: pa.Table) -> pa.Table:
        part = partition["part"][0].as_py()
        attempt = secrets.randbits(63)
        n_keys = partition.num_rows
        fingerprints = _fingerprints(partition["doc_id"].to_numpy())
        pilots = perfect_hash.find_pilots(fingerprints)
        table = np.zeros(n_keys, SLOT_DTYPE)
        pilot = pilots[perfect_hash.bucket_indices(fingerprints, n_keys)]
        slots = perfect_hash.slots(fingerprints, pilot, n_keys)
        table["fingerprint"][slots] = fingerprints
        for name in _LOCATION_COLUMNS:
            table[name][slots] = partition[name].to_numpy()
        with _open_output_stream(folder, "index", part, attempt) as index_file:
            index_file.write(pilots.tobytes())
            index_file.write(table.tobytes())
        return pa.table({"part": [part], "attempt": [attempt], "size": [n_keys]})

    n_partitions = max(math.ceil(documents.count() / part_keys), _task_count(documents))
    partitioned = _with_partition_id(_deduplicate_by_doc_id(documents), n_partitions)
    manifest = partitioned.groupBy("part").applyInArrow(
        write_partition, "part bigint, attempt bigint, size bigint"
    )
    return (
        documents.sparkSession.range(n_partitions)
        .toDF("part")
        .join(manifest, "part", "left")
        .fillna(0)
    )


def _deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    first_locations = (
        documents.dropna()
        .groupBy("doc_id")
        .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"))
    )
    return first_locations.select("doc_id", "place.*")


def _task_count(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, for use as an explicit task count.

    Location rows are small, so Spark would otherwise coalesce them into too few tasks.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Compute collision-free fingerprints, so a missing id never matches a stored one."""
    return mix64(doc_ids.view(np.uint64) + GOLDEN_RATIO_64)


def _partition_ids(fingerprints: np.ndarray, n_partitions: int) -> np.ndarray:
    return (fingerprints % np.uint64(n_partitions)).astype(np.int64)


def _with_partition_id(df: DataFrame, n_partitions: int) -> DataFrame:
    def assign_partitions(doc_ids: pa.Array) -> pa.Array:
        return pa.array(_partition_ids(_fingerprints(doc_ids.to_numpy()), n_partitions))

    ship_library(df.sparkSession)
    return df.withColumn("part", F.arrow_udf(assign_partitions, "bigint")("doc_id"))


def _resolve_file_path(
    folder: str, kind: str, file_id: int, attempt: int
) -> tuple[FileSystem, str]:
    file_system, root = get_worker_file_system(folder)
    return file_system, f"{root}/{kind}/{file_id:013d}-{attempt:016x}.bin"


def _open_input_file(
    folder: str, kind: str, file_id: int, attempt: int
) -> pa.NativeFile:
    file_system, path = _resolve_file_path(folder, kind, file_id, attempt)
    return file_system.open_input_file(path)


def _open_output_stream(
    folder: str, kind: str, file_id: int, attempt: int
) -> pa.NativeFile:
    file_system, path = _resolve_file_path(folder, kind, file_id, attempt)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)
