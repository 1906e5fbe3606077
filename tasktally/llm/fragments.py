"""Compute n-gram set overlaps using vertical partitioning (based on Rong et al., 2017).

N-grams are range-partitioned by hash into fragments. Each fragment receives only the segment of
each set that falls in its range, so every n-gram is shuffled once and no set is replicated.
Partial overlaps are computed independently per fragment and then summed.

A rare n-gram is counted for each pair of sets that contain it. A frequent n-gram would generate too
many pairs, so it is counted once per set, as an overlap with the *cluster* of all sets containing
it. A passage shared by many documents thus becomes one cluster, weighted by the passage's length.
The overlap of two sets is exactly their pair weight plus the weights of their common clusters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktally.llm.batches import (
    Ragged,
    run_start_mask,
    prepare_workers,
    concat_ranges,
    runs,
    iter_text_chunks,
)
from tasktally.llm.words import mix64, ngrams, hash_whitespace_tokens
from tasktally.operators.skew import hot_key_rows
from tasktally.session import materialize_as_parquet, settings_applied

_MIN_CLUSTER_SIZE = 6
_NGRAMS_PER_FRAGMENT = 1 << 20
_MIN_FRAGMENTS = 128
_MAX_BUFFERED_NGRAMS = 1 << 20
_MAX_HOT_NGRAMS = 1 << 18
_SAMPLES_PER_HOT_NGRAM = 16
_SIZE_CLASSES = 256
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SEGMENTS_SCHEMA = "fragment int, nodes binary, starts binary, grams binary"
_OVERLAPS_SCHEMA = "node bigint, other bigint, bucket bigint, weight bigint"


@dataclass(frozen=True)
class Shingler:
    """Converts texts to n-gram sets and assigns each distinct set a ``node`` ID.

    An ID is a hash of the set with its size class in the low bits, so fragments can prune pairs
    of dissimilar size. A second hash resolves collisions for the IDs listed in ``clashes``.
    """

    words: int
    threshold: float
    clashes: tuple[int, ...] = ()

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct n-gram hashes of each text in ascending order."""
        return ngrams(hash_whitespace_tokens(texts), self.words).tally()[0]

    def names(self, ngram_sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's node ID and the fallback ID used on a hash collision."""
        # Sets that can meet the similarity threshold differ by at most one size class.
        class_width = 0.01 - math.log(self.threshold)
        size_class = (np.log(np.maximum(ngram_sets.counts, 1)) / class_width).astype(
            np.int64
        )
        primary_ids, fallback_ids = (
            Ragged(hashes, ngram_sets.counts).sums().view(np.int64) & -_SIZE_CLASSES
            | size_class % _SIZE_CLASSES
            for hashes in (ngram_sets.values, mix64(ngram_sets.values))
        )
        return (
            np.where(np.isin(primary_ids, self.clashes), fallback_ids, primary_ids),
            fallback_ids,
        )


def aggregate_overlaps(
    docs: DataFrame, shingler: Shingler, num_sets: int, num_ngrams: int
) -> DataFrame:
    """Compute and materialize the overlap ``weight`` per ``node`` and ``other`` set or cluster.

    Each pair of sets has one row, with a null ``bucket``. A cluster's ``bucket`` sorts smaller
    clusters first and is usually the same for clusters with nearly identical members.
    ``num_sets`` and ``num_ngrams`` count the distinct sets in ``docs`` and their n-grams.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts_df = docs.select(F.col("text").cast("string"))
    num_fragments = max(_MIN_FRAGMENTS, math.ceil(num_ngrams / _NGRAMS_PER_FRAGMENT))
    hot_buckets_bc = spark.sparkContext.broadcast(
        _find_hot_ngrams(texts_df, shingler, num_sets)
    )

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes, hashes in _iter_postings(batches, shingler):
            yield _encode_segments(nodes, hashes, num_fragments, hot_buckets_bc.value)

    def count_fragment_overlaps(segments: pa.Table) -> pa.Table:
        return _compute_partial_overlaps(segments, hot_buckets_bc.value)

    # Fragments are equally sized, so round-robin assignment balances tasks better than hashing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    segments_df = texts_df.mapInArrow(
        split_into_segments, _SEGMENTS_SCHEMA
    ).repartitionById(num_partitions, "fragment")
    partial_df = segments_df.groupBy("fragment").applyInArrow(
        count_fragment_overlaps, _OVERLAPS_SCHEMA
    )
    overlaps_df = partial_df.groupBy("node", "other", "bucket").agg(
        F.sum("weight").alias("weight")
    )
    with settings_applied(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_as_parquet(overlaps_df)


def _find_hot_ngrams(
    texts_df: DataFrame, shingler: Shingler, num_sets: int
) -> pd.Series:
    """Return bucket IDs, indexed by n-gram hash, for n-grams too frequent for one fragment.

    Hot n-grams are salted across all fragments, and each forms its own cluster. Sampling only
    affects load balancing: an n-gram is counted in full whether or not it is detected as hot.
    """
    hot_threshold = hot_key_rows(texts_df.sparkSession)
    if num_sets < hot_threshold:
        return pd.Series(index=np.zeros(0, np.uint64), dtype=np.int64)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, hashes in _iter_postings(batches, shingler):
            yield pa.record_batch({"node": nodes, "gram": hashes.view(np.int64)})

    fraction = min(1.0, _SAMPLES_PER_HOT_NGRAM / hot_threshold)
    hot_ngrams_df = (
        texts_df.sample(fraction, seed=0)
        .mapInArrow(emit_postings, "node bigint, gram bigint")
        .groupBy("gram")
        .agg(F.count("*").alias("holders"), F.min("node").alias("lowest"))
        .where(F.col("holders") >= hot_threshold * fraction)
        .orderBy(F.desc("holders"))
        .limit(_MAX_HOT_NGRAMS)
    )
    hashes, sample_counts, min_node_ids = (
        column.to_numpy() for column in hot_ngrams_df.toArrow()
    )
    return pd.Series(
        _encode_bucket_id(sample_counts / fraction, min_node_ids),
        hashes.view(np.uint64),
    )


def _iter_postings(
    batches: Iterator[pa.RecordBatch], shingler: Shingler
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node IDs and n-gram hashes in bounded batches, deduplicating sets within a task."""
    seen, node_buffer, hash_buffer = set(), [], []
    for chunk in (
        chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        ngram_sets = shingler.sets(chunk)
        node_ids = shingler.names(ngram_sets)[0]
        unseen = {
            node: row for row, node in enumerate(node_ids.tolist()) if node not in seen
        }
        seen.update(unseen)
        new_rows = np.fromiter(unseen.values(), np.int64)
        node_buffer.append(np.repeat(node_ids[new_rows], ngram_sets.counts[new_rows]))
        hash_buffer.append(
            ngram_sets.values[
                concat_ranges(
                    ngram_sets.offsets()[new_rows], ngram_sets.counts[new_rows]
                )
            ]
        )
        if sum(map(len, hash_buffer)) >= _MAX_BUFFERED_NGRAMS:
            yield np.concatenate(node_buffer), np.concatenate(hash_buffer)
            node_buffer, hash_buffer = [], []
        if len(seen) >= _MAX_BUFFERED_NGRAMS:
            seen.clear()
    if sum(map(len, hash_buffer)):
        yield np.concatenate(node_buffer), np.concatenate(hash_buffer)


def _encode_segments(
    nodes: np.ndarray, hashes: np.ndarray, num_fragments: int, hot_buckets: pd.Series
) -> pa.RecordBatch:
    """Encode one row per fragment: segment node IDs, a segment-start bitmap and n-gram hashes."""
    partition_keys = hashes
    if len(hot_buckets):
        partition_keys = np.where(
            hot_buckets.index.get_indexer(hashes) < 0, hashes, nodes.view(np.uint64)
        )
    fragment_ids = (partition_keys >> np.uint64(32)) * np.uint64(
        num_fragments
    ) >> np.uint64(32)
    order = np.argsort(
        fragment_ids.astype(np.min_scalar_type(num_fragments)), kind="stable"
    )
    offsets, counts = runs(fragment_ids[order])
    nodes_by_fragment = Ragged(nodes[order], counts).rows()
    start_masks = [run_start_mask(node_ids) for node_ids in nodes_by_fragment]
    return pa.record_batch(
        {
            "fragment": fragment_ids[order[offsets]].astype(np.int32),
            "nodes": [
                node_ids[mask].tobytes()
                for node_ids, mask in zip(nodes_by_fragment, start_masks)
            ],
            "starts": [np.packbits(mask).tobytes() for mask in start_masks],
            "grams": Ragged(hashes[order], counts).to_binary(),
        }
    )


def _decode_segments(segments: pa.Table) -> tuple[np.ndarray, Ragged]:
    """Decode a fragment into sorted, deduplicated node IDs and each node's segment."""
    nodes, hashes, sizes = [], [], []
    for node_bytes, start_bitmap, hash_bytes in zip(
        *segments.select(["nodes", "starts", "grams"])
    ):
        nodes.append(np.frombuffer(node_bytes.as_buffer(), np.int64))
        hashes.append(np.frombuffer(hash_bytes.as_buffer(), np.uint64))
        offsets = np.flatnonzero(
            np.unpackbits(np.frombuffer(start_bitmap.as_buffer(), np.uint8))
        )
        sizes.append(np.diff(offsets, append=len(hashes[-1])))
    decoded = Ragged(np.concatenate(hashes), np.concatenate(sizes))
    nodes, unique_idx = np.unique(np.concatenate(nodes), return_index=True)
    counts = decoded.counts[unique_idx]
    return nodes, Ragged(
        decoded.values[concat_ranges(decoded.offsets()[unique_idx], counts)], counts
    )


def _compute_partial_overlaps(segments: pa.Table, hot_buckets: pd.Series) -> pa.Table:
    nodes, node_ngrams = _decode_segments(segments)
    node_idx = node_ngrams.row_of_value().astype(np.int32)
    hashes = node_ngrams.values
    tables = []
    if len(hot_buckets):
        hot_idx = hot_buckets.index.get_indexer(hashes)
        is_hot = hot_idx >= 0
        buckets = hot_buckets.to_numpy()[hot_idx[is_hot]]
        tables.append(
            _build_overlaps_table(
                nodes[node_idx[is_hot]], hashes[is_hot], buckets, np.ones_like(buckets)
            )
        )
        node_idx = node_idx[~is_hot]
        hashes = hashes[~is_hot]
    order = np.argsort(hashes)
    starts, counts = runs(hashes[order])
    is_rare = (counts > 1) & (counts < _MIN_CLUSTER_SIZE)
    is_frequent = counts >= _MIN_CLUSTER_SIZE
    for mask, count_overlaps in (
        (is_rare, _compute_pair_overlaps),
        (is_frequent, _compute_cluster_overlaps),
    ):
        posting_lists = Ragged(
            node_idx[order[concat_ranges(starts[mask], counts[mask])]], counts[mask]
        )
        tables.append(count_overlaps(nodes, posting_lists))
    return pa.concat_tables(tables)


def _compute_pair_overlaps(nodes: np.ndarray, holders: Ragged) -> pa.Table:
    ngram_idx = holders.row_of_value()
    node_idx = holders.values.astype(np.int64)
    pair_keys = []
    for distance in range(1, _MIN_CLUSTER_SIZE - 1):
        positions = np.flatnonzero(ngram_idx[distance:] == ngram_idx[:-distance])
        left = node_idx[positions]
        right = node_idx[positions + distance]
        is_similar_size = (nodes[left] - nodes[right] + 1) % _SIZE_CLASSES <= 2
        pair_keys.append(
            (np.minimum(left, right) * len(nodes) + np.maximum(left, right))[
                is_similar_size
            ]
        )
    unique_keys, weights = np.unique(np.concatenate(pair_keys), return_counts=True)
    return _build_overlaps_table(
        nodes[unique_keys // len(nodes)], nodes[unique_keys % len(nodes)], None, weights
    )


def _compute_cluster_overlaps(nodes: np.ndarray, holders: Ragged) -> pa.Table:
    members = nodes[holders.values]
    # Derive the cluster ID from its members so that it is the same in every fragment.
    cluster_ids = Ragged(mix64(members.view(np.uint64)), holders.counts).sums()
    buckets = _encode_bucket_id(
        holders.counts, np.minimum.reduceat(members, holders.offsets()[:-1])
    )
    cluster_ids, unique_idx, weights = np.unique(
        cluster_ids, return_index=True, return_counts=True
    )
    sizes = holders.counts[unique_idx]
    repeated_columns = (
        np.repeat(column, sizes)
        for column in (cluster_ids, buckets[unique_idx], weights)
    )
    return _build_overlaps_table(
        members[concat_ranges(holders.offsets()[unique_idx], sizes)], *repeated_columns
    )


def _encode_bucket_id(
    cluster_sizes: np.ndarray, min_node_ids: np.ndarray
) -> np.ndarray:
    return np.log2(cluster_sizes).astype(np.int64) << 56 | (min_node_ids >> 8) & (
        (1 << 56) - 1
    )


def _build_overlaps_table(
    nodes: np.ndarray,
    other_ids: np.ndarray,
    buckets: np.ndarray | None,
    weights: np.ndarray,
) -> pa.Table:
    buckets = pa.nulls(len(nodes), pa.int64()) if buckets is None else buckets
    columns = [nodes, other_ids.view(np.int64), buckets, weights]
    return pa.table(columns, ["node", "other", "bucket", "weight"])
