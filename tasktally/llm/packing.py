"""Pack tokenized documents into fixed-length sequences with little padding and few splits.

Each document fills as many full sequences as it can. The remainder is never split further and is
bin-packed with first-fit decreasing. Documents are hashed into groups that are packed independently.
Each group approximates the corpus's length distribution, so this is nearly as tight as global packing.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktally.llm.batches import (
    Ragged,
    counts_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from tasktally.llm.tokenizing import Encoder, broadcast_encoder

_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_SEQUENCES_PER_BATCH = 512


class TournamentTree:
    """Tracks remaining bin capacity. Each internal node stores the maximum in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Place an item in the first bin that fits and return the bin index, in O(log n) time."""
        remaining, node = self._room, 1
        if remaining[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        bin_idx = node - self._leaves
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_idx


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Return each item's bin, numbered consecutively from 0. Ties are placed in input order."""
    sizes = np.asarray(sizes, np.int64)
    order = np.argsort(-sizes, kind="stable")
    tree = TournamentTree(len(sizes), capacity)
    bins = np.zeros(len(sizes), np.int64)
    bins[order] = [tree.place(size) for size in sizes[order].tolist()]
    return bins


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    group_bytes: int = 6 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into rows of ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` holds little-endian uint32 token ids, padded to ``capacity`` with ``pad_id`` unless the
    token count is already a power of two. A piece covers ``length`` of the ``doc_tokens`` tokens in
    ``doc_id``, beginning at ``start``, and is stored at ``offset`` in its sequence. Every token of
    every document, including the trailing ``end_id``, belongs to exactly one piece. Sequence ids
    are unique but not consecutive, and do not depend on how ``docs`` is partitioned.

    A null or empty text encodes to just ``end_id``. Texts are never truncated. Each row is its own
    document, including duplicate rows and duplicate or null ids. Empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token or more")
    typed_docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total_bytes = typed_docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).first()[0]
    num_groups = math.ceil((total_bytes or 1) / group_bytes)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for group, doc_ids, tokens in _iter_encoded_groups(
            batches, encoder.value, end_id, group_bytes
        ):
            first_id = max(next_id, group << 32)
            sequences = _pack_group(doc_ids, tokens, first_id, capacity, pad_id)
            next_id = first_id + sequences.num_rows
            yield from sequences.to_batches(_SEQUENCES_PER_BATCH)

    return (
        typed_docs.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn("group", F.pmod("lot", F.lit(num_groups)))
        .repartition("group")
        .sortWithinPartitions("group", "lot")
        .mapInArrow(pack_partition, _SEQUENCES_SCHEMA)
    )


def explode_packed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output to one row per piece, with its ``sequence_id`` and ``ids``."""
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "ids")
    byte_offset, byte_length = (
        4 * F.col(name).cast("int") for name in ("offset", "length")
    )
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))


def _iter_encoded_groups(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, max_tokens: int
) -> Iterator[tuple[int, pa.Array, Ragged]]:
    """Yield each group with its document ids and tokens, splitting groups oversized by duplicates."""
    current_group, doc_ids, token_rows, num_tokens = None, [], [], 0

    def build_group() -> tuple[int, pa.Array, Ragged]:
        counts = np.fromiter(map(len, token_rows), np.int64)
        return (
            current_group,
            pa.array(doc_ids, pa.int64()),
            Ragged(np.concatenate(token_rows), counts),
        )

    for batch in batches:
        chunks = (
            encoder.encode(chunk, end_id) for chunk in iter_text_chunks(batch["text"])
        )
        encoded = (tokens for chunk in chunks for tokens in chunk.rows())
        for group, doc_id, tokens in zip(
            batch["group"].tolist(), batch["doc_id"].tolist(), encoded
        ):
            if token_rows and (group != current_group or num_tokens >= max_tokens):
                yield build_group()
                doc_ids, token_rows, num_tokens = [], [], 0
            current_group, num_tokens = group, num_tokens + len(tokens)
            doc_ids.append(doc_id)
            token_rows.append(tokens)
    if token_rows:
        yield build_group()


def _pack_group(
    doc_ids: pa.Array, tokens: Ragged, first_id: int, capacity: int, pad_id: int
) -> pa.Table:
    pieces_per_doc = -(-tokens.counts // capacity)
    doc_idx = np.repeat(np.arange(len(pieces_per_doc)), pieces_per_doc)
    starts = concat_ranges(np.zeros_like(pieces_per_doc), pieces_per_doc) * capacity
    lengths = np.minimum(tokens.counts[doc_idx] - starts, capacity)

    # Full-length pieces skip bin packing, since they would sort first and each fill a bin.
    is_full = lengths == capacity
    sequence_idx = np.cumsum(is_full) - 1
    sequence_idx[~is_full] = is_full.sum() + first_fit_decreasing(
        lengths[~is_full], capacity
    )
    order = np.lexsort((-lengths, sequence_idx))
    doc_idx = doc_idx[order]
    starts = starts[order]
    lengths = lengths[order]
    sequence_idx = sequence_idx[order]

    pieces_per_sequence = np.bincount(sequence_idx)
    token_counts = Ragged(lengths, pieces_per_sequence).sums()
    offsets = (
        counts_to_offsets(lengths)[:-1] - counts_to_offsets(token_counts)[sequence_idx]
    )
    padded_lengths = np.where(token_counts & (token_counts - 1), capacity, token_counts)
    ids = np.full(padded_lengths.sum(), pad_id, "<u4")
    copy_ranges = zip(
        counts_to_offsets(padded_lengths)[sequence_idx] + offsets,
        tokens.offsets()[doc_idx] + starts,
        lengths,
    )
    for target, source, count in copy_ranges:
        ids[target : target + count] = tokens.values[source : source + count]

    fields = [doc_ids.take(doc_idx), starts, lengths, tokens.counts[doc_idx], offsets]
    pieces = pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
    return pa.table(
        {
            "sequence_id": first_id + np.arange(len(token_counts)),
            "n_tokens": token_counts,
            "ids": Ragged(ids, padded_lengths).to_binary(),
            "pieces": pa.ListArray.from_arrays(
                counts_to_offsets(pieces_per_sequence).astype(np.int32), pieces
            ),
        }
    )
