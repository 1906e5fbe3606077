"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which keeps query plans small and limits
recomputation after an executor failure to one iteration.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktally.operators.joins import salted_join
from tasktally.operators.skew import find_hot_keys, hot_key_rows
from tasktally.operators.stacking import union_by_name
from tasktally.session import materialize_as_parquet, ship_library

_HOT_KEYS_PER_CHUNK = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a representative of its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the
    lowest-hash node it is known to be connected to, and the contracted edges feed the next
    iteration. Each iteration removes a constant fraction of nodes, even on a chain of ascending ids.
    """
    graph, contractions = materialize_as_parquet(edges.select("a", "b").distinct()), []
    labels = graph.toDF("node", "component").limit(0)
    while num_edges := graph.count():
        num_chunks = math.ceil(num_edges / _max_chunk_rows(graph))
        chunk_labels = _find_chunk_representatives(
            graph.coalesce(num_chunks), seed=len(contractions)
        )
        if num_chunks == 1:
            labels = materialize_as_parquet(chunk_labels.select("node", "component"))
            break
        representative = F.min_by("component", "hash").alias("component")
        mapping = materialize_as_parquet(
            chunk_labels.groupBy("node").agg(representative)
        )
        contractions.append(
            (mapping, find_hot_keys(mapping, ["component"], at_most=2 * num_edges))
        )
        hot_nodes = {
            side: find_hot_keys(graph, [side], at_most=num_edges) for side in "ab"
        }
        for side in "ab":
            lookup = mapping.toDF(side, f"merged_{side}")
            graph = salted_join(
                graph, lookup, [side], ["a", "b"], "inner", hot=hot_nodes[side]
            )
        endpoints = ("merged_a", "merged_b")
        graph = graph.select(
            F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
        )
        graph = materialize_as_parquet(graph.where(F.col("a") != F.col("b")).distinct())

    for mapping, hot_components in reversed(contractions):
        final_labels = labels.toDF("component", "final")
        labels = salted_join(
            mapping, final_labels, ["component"], ["node"], hot=hot_components
        )
        labels = labels.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` and the number of ``hops`` needed to reach it.

    Each input node has one ``target``; a root has no outgoing pointer. Both ``root`` and ``hops``
    are null if the path leads into a cycle.
    """
    return resolve_roots_by_doubling(_compress_chunk_paths(pointers))


def resolve_roots_by_doubling(initial_paths: DataFrame) -> DataFrame:
    """Join-only variant of ``resolve_roots`` for paths whose ``target`` is already ``hops`` away.

    Each iteration doubles the distance covered. The unresolved path closest to a root always
    resolves in the next iteration, so if an iteration resolves none, the rest lead into cycles.
    """
    paths = materialize_as_parquet(
        initial_paths.select("node", "target", "hops", F.lit(False).alias("ended"))
    )
    resolved, previous_count = [], None
    while (unresolved_count := paths.where("not ended").count()) not in (
        0,
        previous_count,
    ):
        successors = union_by_name([paths, *resolved]).toDF(
            "target", "beyond", "more_hops", "ends_there"
        )
        resolved.append(paths.where("ended"))
        unresolved = paths.where("not ended")
        hot_targets = find_hot_keys(unresolved, ["target"], at_most=unresolved_count)
        extended = salted_join(
            unresolved, successors, ["target"], ["node"], hot=hot_targets
        ).select(
            "node",
            F.coalesce("beyond", "target").alias("target"),
            (F.col("hops") + F.coalesce("more_hops", F.lit(0))).alias("hops"),
            F.coalesce("ends_there", F.lit(True)).alias("ended"),
        )
        paths = materialize_as_parquet(extended)
        previous_count = unresolved_count
    is_resolved = F.col("ended")
    root = F.when(is_resolved, F.col("target"))
    hops = F.when(is_resolved, F.col("hops"))
    return union_by_name([paths, *resolved]).select(
        "node", root.alias("root"), hops.alias("hops")
    )


def local_connected_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the lowest node id in its component.

    ``edges`` has shape ``(2, num_edges)``.
    """
    labels = np.arange(num_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        edges = labels[edges]
    return labels


def _find_chunk_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the connected node with the lowest ``hash`` within each chunk of edges.

    This covers at least a node's direct neighbours, and entire chains whose edges share a chunk.
    """

    def label_chunk(
        a: np.ndarray, b: np.ndarray, hash_a: np.ndarray, hash_b: np.ndarray
    ) -> dict:
        all_hashes = np.append(hash_a, hash_b)
        # Hashing a 64-bit id is one-to-one, so each hash identifies exactly one node.
        hashes, first_index, inverse = np.unique(
            all_hashes, return_index=True, return_inverse=True
        )
        nodes = np.append(a, b)[first_index]
        labels = local_connected_components(len(hashes), inverse.reshape(2, -1))
        return {"node": nodes, "component": nodes[labels], "hash": hashes[labels]}

    hashed_edges = edges.select(
        "a", "b", *[F.xxhash64(F.lit(seed), side) for side in "ab"]
    )
    return _map_chunks(
        hashed_edges, label_chunk, "node bigint, component bigint, hash bigint"
    )


def _compress_chunk_paths(pointers: DataFrame) -> DataFrame:
    """Apply path compression within each chunk, without a shuffle."""

    def compress_paths(node: np.ndarray, target: np.ndarray) -> dict:
        next_index = pd.Index(node).get_indexer(target)
        hops = np.ones_like(node)
        for _ in range(len(node).bit_length()):
            in_chunk = next_index >= 0
            hops = hops + np.where(in_chunk, hops[next_index], 0)
            target = np.where(in_chunk, target[next_index], target)
            next_index = np.where(in_chunk, next_index[next_index], -1)
        return {"node": node, "target": target, "hops": hops}

    schema = "node bigint, target bigint, hops bigint"
    return _map_chunks(pointers.select("node", "target"), compress_paths, schema)


def _max_chunk_rows(df: DataFrame) -> int:
    return _HOT_KEYS_PER_CHUNK * hot_key_rows(df.sparkSession)


def _map_chunks(df: DataFrame, func: Callable[..., dict], schema: str) -> DataFrame:
    """Apply ``func`` to each partition in bounded chunks, passing the columns as NumPy arrays."""
    max_rows = _max_chunk_rows(df)

    def process_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [column.to_numpy() for column in pa.Table.from_batches(chunk)]
        return pa.RecordBatch.from_pydict(func(*columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += batch.num_rows
            if num_rows >= max_rows:
                yield process_chunk(chunk)
                chunk, num_rows = [], 0
        if num_rows:
            yield process_chunk(chunk)

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)
