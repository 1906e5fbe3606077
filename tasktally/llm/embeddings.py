"""Near-duplicate vector detection with Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine similarity of c equals a distance of sqrt(2 - 2c). Each hash table maps a
vector to a bucket by quantising random Gaussian projections. Candidate pairs that share a bucket in
any table are then verified exactly, so there are no false positives.

In a dense cluster of near-duplicates, vectors are verified against the centroid instead. Those
within half the threshold angle of it form a clique, so their pairwise comparisons can be skipped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasktally.llm.batches import Ragged, concat_ranges, slice_by_size
from tasktally.llm.linking import (
    group_linked_nodes,
    links_in_buckets,
    max_unsplit_bucket_rows,
)
from tasktally.llm.words import mix64
from tasktally.operators.joins import salted_join
from tasktally.session import materialize_as_parquet, ship_library

_WIDTH_IN_RADII = 5
_MIN_PROJECTIONS = 8
_MAX_EXTRA_PROJECTIONS = 8
_MIN_RADIUS = 1e-3
_MAX_BATCH_VALUES = 1 << 20
_SAMPLES_PER_CLUSTER = 32
_ROUNDING_MARGIN = 1e-9
# Approximate costs, relative to shuffling one vector component.
_BUCKET_ID_COST = 8
_PRODUCT_COST = 1 / 500


@dataclass(frozen=True)
class StableHash:
    """P-stable LSH with ``tables`` hash tables, each using ``projections`` binned by ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        threshold: float,
        miss_rate: float,
        seed: int = 0,
        extra_projections: int = 0,
    ) -> "StableHash":
        """Return parameters with a false negative rate of at most ``miss_rate`` at ``threshold``.

        Uses enough projections that a vector collides with about one orthogonal vector per table,
        so the work per vector grows only as a small power of ``num_vectors``. Adding
        ``extra_projections`` makes buckets sparser but requires more tables.
        """
        radius = max(math.sqrt(2 - 2 * threshold), _MIN_RADIUS)
        width = _WIDTH_IN_RADII * radius
        p_near, p_far = (
            collision_probability(distance, width)
            for distance in (radius, math.sqrt(2))
        )
        projections = (
            max(_MIN_PROJECTIONS, math.ceil(-math.log(num_vectors + 1, p_far)))
            + extra_projections
        )
        tables = math.ceil(math.log(miss_rate) / math.log1p(-(p_near**projections)))
        return cls(tables, projections, width, seed)

    @classmethod
    def fitted(
        cls,
        sample: pa.Table,
        num_vectors: int,
        threshold: float,
        miss_rate: float,
        seed: int = 0,
    ) -> "StableHash":
        """Return the cheapest ``tuned`` parameters for ``num_vectors``, estimated from ``sample``.

        A vector is shuffled once for each table in which it collides with another, so extra
        projections pay off for high-dimensional vectors and anisotropic ones like real embeddings.
        ``sample`` has a ``vector`` column and a ``space`` column, the blocking key for comparisons.
        The sample never affects the miss rate.
        """
        extras = range(_MAX_EXTRA_PROJECTIONS + 1)
        configs = [
            cls.tuned(num_vectors, threshold, miss_rate, seed, extra)
            for extra in extras
        ]
        cosines = np.linspace(-1, threshold, 1024, endpoint=False)
        probs = [
            collision_probability(math.sqrt(2 - 2 * cosine), configs[0].width)
            for cosine in cosines
        ]
        costs = np.zeros(len(configs))
        spaces = sample["space"].to_numpy()
        for space in np.unique(spaces):
            unit_vectors = _to_unit_matrix(
                sample.filter(spaces == space)["vector"].combine_chunks()
            )
            # Exclude matching pairs, which collide equally often under every configuration.
            pair_probs = np.interp(
                unit_vectors @ unit_vectors.T, cosines, probs, right=0
            )
            for i, config in enumerate(configs):
                collisions = (
                    (pair_probs**config.projections).sum(axis=1)
                    * num_vectors
                    / len(spaces)
                )
                shuffle_prob = -np.expm1(-collisions)
                products = config.projections + collisions
                table_cost = _BUCKET_ID_COST + unit_vectors.shape[1] * (
                    shuffle_prob + _PRODUCT_COST * products
                )
                costs[i] += config.tables * table_cost.sum()
        return configs[costs.argmin()]

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one bucket hash per table for each row of a matrix of unit vectors."""
        directions, offsets, multipliers = _generate_projections(
            self, unit_vectors.shape[1]
        )
        bins = np.floor(
            (unit_vectors @ directions).reshape(-1, *offsets.shape) / self.width
            + offsets
        )
        combined = (bins.astype(np.int64) * multipliers).sum(axis=2) + np.arange(
            self.tables
        )
        return mix64(combined.view(np.uint64))


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that points ``distance`` apart share a Gaussian projection bin."""
    ratio = width / distance
    tail = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - tail


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-4,
    seed: int = 0,
    sample_rows: int = 1000,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Rows with the same ``label`` are linked if the cosine similarity of their ``embedding``, in
    double precision, is at least ``threshold``. Such a pair is missed with probability at most
    ``miss_rate``; exact duplicates are never missed. ``component_id`` is the minimum id in the
    connected component, and rows with that id are kept. LSH parameters are fitted on at most
    ``sample_rows`` vectors and applied to all of them.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains
    a null or non-finite value. Vectors of different dimensions are not compared. Duplicate rows or
    ids count as separate vectors. ``component_id`` is null only if every id in the component is
    null. Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    if sample_rows < 1:
        raise ValueError("the sample must hold a row or more")
    vector = F.col("embedding").cast("array<double>")
    # Combine two hashes into a 128-bit fingerprint so that collisions are negligible at any scale.
    hash_parts = (
        F.xxhash64(F.lit(part), "label", vector).alias(part) for part in ("low", "high")
    )
    keyed_df = vectors_df.select(
        "vec_id",
        F.when(
            F.col("label").isNotNull() & _is_valid_vector(vector), F.struct(*hash_parts)
        ).alias("name"),
        F.xxhash64("label", F.size(vector)).alias("space"),
        vector.alias("vector"),
    )
    nodes_df = materialize_as_parquet(
        keyed_df.filter(F.col("name").isNotNull())
        .groupBy("name", "space", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    num_nodes = nodes_df.count()
    sample = _sample_nodes(nodes_df, num_nodes, sample_rows)
    hashing = StableHash.fitted(sample, num_nodes, threshold, miss_rate, seed)

    def is_similar(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        sides = [Ragged.of_lists(side["vector"]) for side in (left, right)]
        length = max(side.counts.max() for side in sides)
        x, y = (_to_scaled_matrix(side, length) for side in sides)
        norm_products = np.sqrt(np.outer((x * x).sum(axis=1), (y * y).sum(axis=1)))
        same_space = left["space"].to_numpy()[:, None] == right["space"].to_numpy()
        return same_space & (x @ y.T / norm_products >= threshold)

    ship_library(vectors_df.sparkSession)
    memberships_df = materialize_as_parquet(_assign_buckets(nodes_df, hashing))
    cliques_df = _find_cliques(nodes_df, memberships_df, hashing, threshold)
    features_df = nodes_df.select("node", "copies", "space", "vector")
    linked_df = group_linked_nodes(
        nodes_df, links_in_buckets(features_df, memberships_df, is_similar, cliques_df)
    )
    groups_df = nodes_df.join(linked_df, "node", "left").select(
        "name",
        F.coalesce("leader", "first").alias("leader"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    fingerprints_df = keyed_df.select("vec_id", "name")
    joined_df = salted_join(
        fingerprints_df, groups_df, ["name"], ["vec_id"], nulls_match=True
    )
    component_id = F.coalesce("leader", "vec_id")
    return joined_df.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@lru_cache(maxsize=1)
def _generate_projections(
    hashing: StableHash, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate a random direction, offset and bucket hash multiplier for each projection."""
    rng = np.random.default_rng(hashing.seed)
    shape = (hashing.tables, hashing.projections)
    directions = rng.normal(size=(length, math.prod(shape)))
    return directions, rng.uniform(size=shape), rng.integers(1 << 63, size=shape)


def _sample_nodes(nodes_df: DataFrame, num_nodes: int, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` nodes by fingerprint, so partitioning cannot affect the result."""
    sampled_df = nodes_df.filter(
        F.pmod("name.high", F.lit(max(num_nodes // max_rows, 1))) == 0
    )
    return (
        sampled_df.orderBy("name").limit(max_rows).select("space", "vector").toArrow()
    )


def _find_cliques(
    nodes_df: DataFrame,
    memberships_df: DataFrame,
    hashing: StableHash,
    threshold: float,
) -> DataFrame | None:
    """Return the ``clique`` of each ``node`` near a cluster centroid, or None if no clusters exist.

    Sampling only identifies comparisons to skip. Nodes outside any clique are compared as usual.
    """
    max_bucket_rows = max_unsplit_bucket_rows(nodes_df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_CLUSTER / max_bucket_rows)
    # A cluster's buckets usually share their minimum node, so use it as the cluster id ("crowd").
    hot_buckets_df = materialize_as_parquet(
        _assign_buckets(nodes_df.sample(fraction, hashing.seed), hashing)
        .groupBy("bucket")
        .agg(F.min("node").alias("crowd"), F.count("*").alias("sampled"))
        .filter(F.col("sampled") > max_bucket_rows * fraction)
        .withColumn("weight", F.sum("sampled").over(Window.partitionBy("crowd")))
    )
    if hot_buckets_df.isEmpty():
        return None
    # Weight each bucket's vote by its cluster id's total, so competing ids don't split a cluster.
    clustered_df = materialize_as_parquet(
        salted_join(
            memberships_df,
            hot_buckets_df,
            ["bucket"],
            ["node"],
            "inner",
            nulls_match=True,
        )
        .groupBy("node", "crowd")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("node")
        .agg(F.max(F.struct("votes", "crowd"))["crowd"].alias("crowd"))
        .join(nodes_df, "node")
        .select("node", "crowd", "space", _unit_vector().alias("unit"))
    )
    axis_totals = F.sort_array(F.collect_list(F.struct("axis", "total")))
    centroids_df = materialize_as_parquet(
        clustered_df.select(
            "node", "crowd", "space", F.posexplode("unit").alias("axis", "value")
        )
        .groupBy("crowd", "space", "axis")
        .agg(F.sum("value").alias("total"), F.min("node").alias("node"))
        .groupBy("crowd", "space")
        .agg(axis_totals["total"].alias("centre"), F.min("node").alias("clique"))
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    return materialize_as_parquet(
        salted_join(
            clustered_df,
            centroids_df,
            ["crowd", "space"],
            ["node"],
            "inner",
            nulls_match=True,
        )
        .filter(
            _dot("unit", "centre")
            > half_angle_cosine * F.sqrt(_dot("centre", "centre"))
        )
        .select("node", "clique")
    )


def _assign_buckets(nodes_df: DataFrame, hashing: StableHash) -> DataFrame:
    bucket = F.explode(_lsh_buckets(hashing)).alias("bucket")
    return nodes_df.select("node", bucket, F.size("vector").alias("load"))


def _dot(left_col: str, right_col: str) -> Column:
    products = F.zip_with(left_col, right_col, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _is_valid_vector(vector: Column) -> Column:
    """Check that the vector is non-zero and has no null or non-finite values.

    Spark sorts NaN above infinity, so the minimum and maximum reveal any non-finite value.
    """
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return has_no_nulls & (max_abs > 0) & (max_abs < math.inf)


def _to_scaled_matrix(vectors: Ragged, length: int) -> np.ndarray:
    """Stack vectors into a matrix, scaling each by a power of two so squaring cannot overflow."""
    matrix = np.zeros((len(vectors.counts), length))
    matrix.flat[concat_ranges(np.arange(len(matrix)) * length, vectors.counts)] = (
        vectors.values
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    ragged = Ragged.of_lists(vectors)
    matrix = _to_scaled_matrix(ragged, ragged.counts.max())
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_normalized_batches(
    vectors: pa.Array, extra_values: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a matrix of unit vectors for each batch of same-dimension vectors.

    ``extra_values``, the number of values the caller derives per row, counts toward the batch limit.
    """
    lengths = Ragged.of_lists(vectors).counts
    for batch_slice in slice_by_size(lengths + extra_values, _MAX_BATCH_VALUES):
        for length in np.unique(lengths[batch_slice]):
            row_idx = batch_slice.start + np.flatnonzero(lengths[batch_slice] == length)
            yield row_idx, _to_unit_matrix(vectors.take(row_idx))


def _unit_vector() -> Column:
    def normalize(vectors: pa.Array) -> pa.Array:
        ragged = Ragged.of_lists(vectors)
        values = np.zeros_like(ragged.values)
        starts = ragged.offsets()
        for row_idx, unit_vectors in _iter_normalized_batches(vectors):
            values[concat_ranges(starts[row_idx], ragged.counts[row_idx])] = (
                unit_vectors.ravel()
            )
        return Ragged(values, ragged.counts).to_lists()

    return F.arrow_udf(normalize, "array<double>")("vector")


def _lsh_buckets(hashing: StableHash) -> Column:
    def compute_buckets(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        hashes = np.zeros((len(vectors), hashing.tables), np.uint64)
        for row_idx, unit_vectors in _iter_normalized_batches(
            vectors, hashing.tables * hashing.projections
        ):
            hashes[row_idx] = hashing.cells(unit_vectors)
        keys = hashes.view(np.int64) ^ spaces.to_numpy()[:, None]
        return Ragged(keys.ravel(), np.full(len(keys), hashing.tables)).to_lists()

    return F.arrow_udf(compute_buckets, "array<bigint>")("space", "vector")
