"""Link rows by exact pairwise comparison within buckets, and group them into connected components.

A skewed bucket may hold a third of all rows, so buckets are split into blocks. Each pair of blocks
forms a cell, which one task compares using matrix operations. A cell emits link counts and a
spanning forest, so its output is linear in its row count rather than quadratic. Links within a
*clique* (rows already known to be pairwise linked) are counted without comparing the rows.

The input rows are ``nodes``: each has a unique ``node`` id and represents ``copies`` records.
"""

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.llm.batches import Ragged, runs, slice_by_size
from tasktally.operators.graphs import connected_components, local_connected_components
from tasktally.operators.joins import salted_join
from tasktally.operators.skew import hot_key_rows
from tasktally.session import materialize_as_parquet, ship_library

LINKS_SCHEMA = "node bigint, partner bigint, links bigint"

# Each row is replicated to one cell per block in its bucket. To limit replication, blocks grow in
# size rather than in number once there are a few of them, up to these limits.
_FEW_BLOCKS = 8
_MAX_BLOCK_ROWS = 8192
_MAX_BLOCK_VALUES = 1 << 20
_TILE_ROWS = 512
_COMPARISON_BATCH_ROWS = 96
_MATRIX_COLUMNS = 1024

Similarity = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def links_in_buckets(
    nodes: DataFrame,
    memberships: DataFrame,
    similarity_fn: Similarity,
    cliques: DataFrame | None = None,
) -> DataFrame:
    """Find links between nodes that share a bucket, counting each pair once across all buckets.

    ``memberships`` must be materialized, with distinct rows of ``node``, ``bucket`` and ``load``
    (the node's number of feature values). ``similarity_fn`` takes two batches of nodes and returns
    a boolean matrix of linked pairs. ``cliques`` optionally assigns a ``node`` to one ``clique`` of
    pairwise linked nodes. Each output row has a ``node``, a ``partner`` in its component, and
    ``links``, a partial count of the copies of other nodes linked to it.
    """
    if cliques is None:
        cliques = nodes.select("node", F.col("node").alias("clique")).limit(0)
    tile_rows = max_unsplit_bucket_rows(nodes.sparkSession)
    candidate_buckets = _find_candidate_buckets(memberships, cliques, tile_rows)
    bucket_info = F.struct("name", "blocks", "core", "core_blocks")
    buckets_by_node = (
        salted_join(
            memberships,
            candidate_buckets,
            ["bucket"],
            ["node"],
            "inner",
            nulls_match=True,
        )
        .groupBy("node")
        .agg(F.sort_array(F.collect_set(bucket_info)).alias("visits"))
    )
    # Core (largest clique) blocks are numbered last and are never paired with each other.
    blocks = F.col("visit.blocks")
    core_blocks = F.col("visit.core_blocks")
    in_core = F.col("clique") == F.col("visit.core")
    block_hash = F.xxhash64("node", "visit.name")
    own_block = F.when(in_core, blocks + F.pmod(block_hash, core_blocks)).otherwise(
        F.pmod(block_hash, blocks)
    )
    num_paired_blocks = F.when(in_core, blocks).otherwise(blocks + core_blocks)
    other_block = F.col("other")
    prior_groups = F.concat(
        F.array_compact(F.array("clique")), F.slice("visits.name", 1, F.col("turn"))
    )
    cells = (
        nodes.join(buckets_by_node, "node")
        .join(cliques, "node", "left")
        .select("*", F.posexplode("visits").alias("turn", "visit"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .select(
            *nodes.columns,
            F.xxhash64(
                "visit.name",
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ).alias("cell"),
            (own_block <= other_block).alias("on_left"),
            (own_block >= other_block).alias("on_right"),
            prior_groups.alias("met_earlier"),
        )
    )

    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(batches):
            starts, sizes = runs(batch["cell"].to_numpy())
            cell_slices = slice_by_size(sizes, _COMPARISON_BATCH_ROWS)
            chunks = (
                batch.slice(starts[cell_slice.start], sizes[cell_slice].sum())
                for cell_slice in cell_slices
            )
            yield pa.concat_batches(
                [_find_cell_links(chunk, similarity_fn, tile_rows) for chunk in chunks]
            )

    ship_library(nodes.sparkSession)
    cell_links = (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(compare_cells, LINKS_SCHEMA)
    )
    return cell_links.union(_build_clique_links(nodes, cliques))


def max_unsplit_bucket_rows(spark: SparkSession) -> int:
    """Return the maximum number of bucket rows to compare in a single matrix."""
    return min(_TILE_ROWS, hot_key_rows(spark))


def group_linked_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked node's total ``links`` and ``leader``, its component's minimum ``first``.

    ``links`` must follow ``LINKS_SCHEMA`` and have at least one row for every linked node.
    """
    links = materialize_as_parquet(
        links.groupBy("node", "partner").agg(F.sum("links").alias("links"))
    )
    edges = (
        links.filter(F.col("node") != F.col("partner"))
        .select("node", "partner")
        .toDF("a", "b")
    )
    members = materialize_as_parquet(
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges), "node")
        .join(nodes.select("node", "first"), "node")
    )
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    with_leaders = salted_join(
        members, leaders, ["component"], ["node"], nulls_match=True
    )
    return with_leaders.select("node", "links", "leader")


def weighted_overlap(
    left: Ragged, right: Ragged, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the total weight of shared keys for every pair of left and right rows.

    Keys must be distinct within a row. ``weights`` aligns with ``left.values`` and defaults to 1.
    """
    overlap = np.zeros((len(left.counts), len(right.counts)))
    common_keys = np.intersect1d(left.values, right.values)
    sides = [(left, left.row_of_value(), weights), (right, right.row_of_value(), None)]
    for start in range(0, len(common_keys), _MATRIX_COLUMNS):
        keys = common_keys[start : start + _MATRIX_COLUMNS]
        matrices = []
        for side, row_idx, side_weights in sides:
            in_range_idx = np.flatnonzero(
                (side.values >= keys[0]) & (side.values <= keys[-1])
            )
            col_idx = np.searchsorted(keys, side.values[in_range_idx])
            is_key = keys[col_idx] == side.values[in_range_idx]
            matched_idx = in_range_idx[is_key]
            matrix = np.zeros((len(side.counts), len(keys)))
            matrix[row_idx[matched_idx], col_idx[is_key]] = (
                1 if side_weights is None else side_weights[matched_idx]
            )
            matrices.append(matrix)
        overlap += matrices[0] @ matrices[1].T
    return overlap


def _find_candidate_buckets(
    memberships: DataFrame, cliques: DataFrame, tile_rows: int
) -> DataFrame:
    """Return the buckets that have pairs to compare, along with their block counts.

    A bucket's largest clique is its ``core``, which is split into blocks separately from the rest.
    """

    def count_blocks(num_members: Column, load: Column) -> Column:
        min_blocks = F.greatest(num_members / _MAX_BLOCK_ROWS, load / _MAX_BLOCK_VALUES)
        return F.ceil(
            F.greatest(min_blocks, F.least(num_members / tile_rows, F.lit(_FEW_BLOCKS)))
        )

    size_aggs = F.count("*").alias("members"), F.sum("load").alias("load")
    cores = (
        memberships.join(cliques, "node")
        .groupBy("bucket", "clique")
        .agg(*size_aggs)
        .groupBy("bucket")
        .agg(F.max(F.struct("members", "load", "clique")).alias("largest"))
    )
    core_size, core_load = (
        F.coalesce(f"largest.{name}", F.lit(0)) for name in ("members", "load")
    )
    return (
        memberships.groupBy("bucket")
        # Name buckets by a hash of their members so that identical buckets are compared only once.
        .agg(F.bit_xor(F.xxhash64("node")).alias("name"), *size_aggs)
        .filter(F.col("members") > 1)
        .join(cores, "bucket", "left")
        .select(
            "bucket",
            "name",
            count_blocks(F.col("members") - core_size, F.col("load") - core_load).alias(
                "blocks"
            ),
            F.col("largest.clique").alias("core"),
            count_blocks(core_size, core_load).alias("core_blocks"),
        )
        .filter(F.col("blocks") > 0)
    )


def _build_clique_links(nodes: DataFrame, cliques: DataFrame) -> DataFrame:
    members = nodes.select("node", "copies").join(cliques, "node")
    totals = members.groupBy("clique").agg(
        F.min("node").alias("partner"), F.sum("copies").alias("total")
    )
    return (
        salted_join(members, totals, ["clique"], ["node"], "inner", nulls_match=True)
        .select("node", "partner", (F.col("total") - F.col("copies")).alias("links"))
        .filter(F.col("links") > 0)
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``cell`` so that no cell is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_cell_start = runs(combined["cell"].to_numpy())[0][-1]
        pending = [combined.slice(last_cell_start)]
        if last_cell_start:
            yield combined.slice(0, last_cell_start)
    yield from pending


def _find_cell_links(
    batch: pa.RecordBatch, similarity_fn: Similarity, tile_rows: int
) -> pa.RecordBatch:
    node_ids, copies, cell_ids, on_left, on_right = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("node", "copies", "cell", "on_left", "on_right")
    )
    link_counts = np.zeros(len(node_ids), np.int64)
    roots = np.arange(len(node_ids))
    sides = (np.flatnonzero(on_side) for on_side in (on_left, on_right))
    tiles = [np.split(side, range(tile_rows, len(side), tile_rows)) for side in sides]
    for left, right in product(*tiles):
        tile_pair = batch.take(left), batch.take(right)
        linked = similarity_fn(*tile_pair) & (cell_ids[left, None] == cell_ids[right])
        # Comparing a block with itself yields each pair in both orders, so keep only one.
        linked &= (left[:, None] < right) | ~on_right[left, None]
        if linked.any():
            linked &= (
                weighted_overlap(
                    *(Ragged.of_lists(side["met_earlier"]) for side in tile_pair)
                )
                == 0
            )
            link_counts[left] += linked @ copies[right]
            link_counts[right] += copies[left] @ linked
            left_idx, right_idx = np.nonzero(
                linked & (roots[left, None] != roots[right])
            )
            edges = roots[np.stack([left[left_idx], right[right_idx]])]
            roots = local_connected_components(len(node_ids), edges)[roots]
    links = pa.record_batch(
        {"node": node_ids, "partner": node_ids[roots], "links": link_counts}
    )
    return links.filter(link_counts > 0)
