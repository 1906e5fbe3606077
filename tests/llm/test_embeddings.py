"""Tests for near-duplicate vector detection against a brute-force pairwise reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tasktally.llm.embeddings import StableHash, find_near_duplicate_vectors
from tasktally.llm.linking import links_in_buckets
from tests.llm.corpus import (
    connected_components,
    sort_rows,
    table,
    collect_sorted,
    with_conflicting_columns,
)


def embeddings(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


def vectors_at_cosine(unit_vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def random_units(count, rng):
    vectors = rng.normal(size=(count, 32))
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def brute_force(unit_vectors, labels):
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    groups = connected_components(len(unit_vectors), np.argwhere(adjacency).tolist())
    return [
        (n, adjacency[n].sum(), min(group), min(group) == n)
        for n, group in enumerate(groups)
    ]


@pytest.mark.parametrize("session", ["spark", "hot_spark"])
def test_links_match_brute_force(request, session):
    rng = np.random.default_rng(1)
    seeds = random_units(150, rng)
    cluster = vectors_at_cosine(np.repeat(seeds[:1], 90, axis=0), 0.99, rng)
    near = vectors_at_cosine(seeds, 0.9801, rng)
    far = vectors_at_cosine(seeds, 0.9799, rng)
    unit_vectors = np.vstack(
        [seeds, near, far, cluster, cluster[:30], np.repeat(seeds[2:3], 60, axis=0)]
    )
    labels = np.arange(len(unit_vectors)) % 2
    vectors = unit_vectors * rng.choice([1, 4, 1e-3], (len(unit_vectors), 1))
    rows = list(zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist()))
    result_df = find_near_duplicate_vectors(
        embeddings(request.getfixturevalue(session), rows)
    )
    assert collect_sorted(result_df) == brute_force(unit_vectors, labels)


def test_overlapping_clusters_with_border_points_match_brute_force(hot_spark):
    rng = np.random.default_rng(3)
    base_centre = random_units(1, rng)
    centres = [
        base_centre,
        vectors_at_cosine(base_centre, 0.975, rng),
        random_units(1, rng),
    ]
    cosine_counts = [(0.999, 60), (0.9951, 20), (0.9949, 20), (0.982, 15)]
    batches = [
        (np.repeat(centre, size, 0), cosine)
        for centre in centres
        for cosine, size in cosine_counts
    ]
    unit_vectors = np.vstack(
        [vectors_at_cosine(copies, cosine, rng) for copies, cosine in batches]
    )
    unit_vectors = np.vstack([unit_vectors, unit_vectors[::7]])
    labels = (np.arange(len(unit_vectors)) % 5 == 0).astype(int)
    rows = list(
        zip(range(len(unit_vectors)), (3 * unit_vectors).tolist(), labels.tolist())
    )
    assert collect_sorted(
        find_near_duplicate_vectors(embeddings(hot_spark, rows))
    ) == brute_force(unit_vectors, labels)


def test_dense_cluster_is_linked_without_all_pairs_comparison(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)

    def links_in_buckets_spy(nodes, memberships, similarity_fn, *cliques):
        def similarity_spy(left, right):
            comparison_count.add(left.num_rows * right.num_rows)
            return similarity_fn(left, right)

        return links_in_buckets(nodes, memberships, similarity_spy, *cliques)

    monkeypatch.setattr(
        "tasktally.llm.embeddings.links_in_buckets", links_in_buckets_spy
    )
    rng, size = np.random.default_rng(4), 3000
    unit_vectors = vectors_at_cosine(
        np.repeat(random_units(1, rng), size, axis=0), 0.999, rng
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(unit_vectors.tolist())]
    result_df = find_near_duplicate_vectors(embeddings(spark, rows))
    assert collect_sorted(result_df) == [
        (vec_id, size - 1, 0, vec_id == 0) for vec_id in range(size)
    ]
    assert comparison_count.value < size**2 / 20


@pytest.mark.parametrize("vectors", [1000, 10**10])
def test_tuned_hash_meets_target_recall_across_corpus_sizes(vectors):
    rng = np.random.default_rng(2)
    hasher = StableHash.tuned(vectors, 0.98, miss_rate=0.02)
    unit_vectors = random_units(3000, rng)
    query_batches = vectors_at_cosine(unit_vectors, 0.98, rng), random_units(3000, rng)
    near_hits, unrelated_hits = (
        (hasher.cells(unit_vectors) == hasher.cells(batch)).any(axis=1)
        for batch in query_batches
    )
    assert near_hits.mean() > 0.97 and unrelated_hits.mean() < 0.005


def test_fitted_hash_reduces_collisions_and_keeps_recall_on_anisotropic_vectors():
    rng, size = np.random.default_rng(5), 4000
    unit_vectors = vectors_at_cosine(np.full((size, 256), 1 / 16), 0.75, rng)
    sample = pa.table({"space": [0] * 500, "vector": unit_vectors[:500].tolist()})
    baseline = StableHash.tuned(size, 0.98, 0.01)
    fitted = StableHash.fitted(sample, size, 0.98, 0.01)

    def count_collisions(hasher):
        counts = np.unique(hasher.cells(unit_vectors), return_counts=True)[1]
        return counts[counts > 1].sum()

    assert count_collisions(fitted) < count_collisions(baseline) / 10
    near_hits = (
        fitted.cells(unit_vectors)
        == fitted.cells(vectors_at_cosine(unit_vectors, 0.98, rng))
    ).any(axis=1)
    assert near_hits.mean() > 0.98


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings(spark, rows + duplicates))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    assert collect_sorted(result_df) == sort_rows(
        singletons + [(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in duplicates]
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0)]
    result_df = find_near_duplicate_vectors(embeddings(spark, rows), threshold=0.8)
    assert collect_sorted(result_df) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).count() == 0
