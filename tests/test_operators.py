"""Tests for operator correctness against brute force, and partition balance under key skew."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tasktally.operators.graphs import connected_components, resolve_roots
from tasktally.operators.joins import (
    DuplicateKeyError,
    lookup_join,
    require_unique_keys,
    salted_join,
    sorted_lookup_join,
)
from tasktally.operators.neighbours import nearest_neighbours
from tasktally.operators.ranges import expand_ranges
from tasktally.operators.skew import HOT_KEY_SETTING, find_hot_keys
from tasktally.operators.timeline import Timeline
from tasktally.session import materialize
from tests.support.results import to_sorted_rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 60,000 rows: a third have key 7 and a third have a null key."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(60_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 4000 END AS key",
        "nullif(id div 5, 3) AS step",
        "pmod(hash(id), 9) - 4 AS amount",
    )


def largest_task_share(df):
    partition_ids_df = df.select(
        F.spark_partition_id().alias("task"), F.hash(*df.columns)
    )
    partition_sizes = np.bincount(partition_ids_df.toArrow()["task"])
    return partition_sizes.max() / partition_sizes.sum()


def test_find_hot_keys_detects_only_skewed_keys(lopsided):
    hot_keys = find_hot_keys(lopsided, ["key"])
    assert to_sorted_rows(
        lopsided.filter(hot_keys.holds_row()).select("key").distinct()
    ) == [(7,), (None,)]
    assert not find_hot_keys(lopsided, ["id"])


@pytest.mark.parametrize(
    ("nulls_match", "condition"), [(True, "key <=> k"), (False, "key = k")]
)
def test_salted_join_matches_plain_join_with_balanced_partitions(
    lopsided, nulls_match, condition
):
    lookup_df = lopsided.filter("id < 3000").groupBy("key").count()
    unsalted_df = lopsided.join(
        lookup_df.toDF("k", "count"), F.expr(condition), "left"
    ).drop("k")
    salted_df = salted_join(
        lopsided, lookup_df, ["key"], ["id"], nulls_match=nulls_match
    )
    assert to_sorted_rows(salted_df) == to_sorted_rows(unsalted_df)
    assert (
        largest_task_share(salted_df) < 0.22 and largest_task_share(unsalted_df) > 0.33
    )


@pytest.mark.parametrize("first", ["key", "step"])
def test_sorted_lookup_join_matches_global_sort_with_balanced_partitions(
    lopsided, first
):
    lookup_df = lopsided.filter("id < 3000").groupBy("key").count()
    expected_df = lookup_join(lopsided, lookup_df, ["key"]).orderBy(
        F.asc_nulls_last(first), "id"
    )
    joined_df = sorted_lookup_join(lopsided, lookup_df, ["key"], [first, "id"])
    assert joined_df.collect() == expected_df.collect()
    assert largest_task_share(joined_df) < 0.22


def test_aqe_splits_skewed_join_to_aggregate(lopsided):
    conf = lopsided.sparkSession.conf
    conf.set("spark.sql.shuffle.partitions", "32")
    conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    joined_df = lookup_join(lopsided, lopsided.groupBy("key").count(), ["key"])
    assert largest_task_share(joined_df) < 0.22


def test_timeline_matches_window_functions_with_balanced_partitions(lopsided):
    timeline = Timeline.of(lopsided, ["key"], ["step", "id"])
    amount = F.col("amount")
    sparse = F.when(F.col("id") % 1000 == 999, F.hash("id"))
    actual_df = timeline.with_next(timeline.with_previous(lopsided, "amount"))
    actual_df = timeline.with_running_sum(
        timeline.with_group_sum(actual_df, whole=amount), so_far=amount
    )
    actual_df = timeline.with_running_min(
        timeline.with_running_max(actual_df, high=sparse), low=sparse
    )

    window = Window.partitionBy("key").orderBy("step", "id")
    expected_df = lopsided.select(
        "*",
        F.lag(F.struct("step", "id", "amount")).over(window),
        F.lead(F.struct("step", "id")).over(window),
        F.sum(amount).over(Window.partitionBy("key")),
        F.sum(amount).over(window),
        F.max(sparse).over(window),
        F.min(sparse).over(window),
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    assert largest_task_share(actual_df) < 0.25


def test_timeline_drops_only_exact_duplicates_with_balanced_partitions(lopsided):
    df = lopsided.drop("id").union(lopsided.drop("id"))
    df = df.union(df.withColumn("amount", F.lit(None)))
    deduplicated_df = Timeline.of(df, ["key"], ["step"]).distinct(df)
    assert to_sorted_rows(deduplicated_df) == to_sorted_rows(df.distinct())
    assert largest_task_share(deduplicated_df) < 0.22


def test_timeline_splits_on_full_sort_key_and_materializes_only_hot_keys(
    lopsided, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("tasktally.operators.timeline.materialize", materialize_spy)
    df = lopsided.withColumn("step", F.lit(1))
    result_df = Timeline.of(df, ["key"], ["step", "id"]).with_previous(df)
    blocks = materialized_dfs[0].groupBy("key", "_block").count().collect()
    assert {block.key for block in blocks} == {7, None} and result_df.count() == 60_000
    assert max(block["count"] for block in blocks) < 2000


def test_uniqueness_check_includes_unused_and_null_keys(spark):
    require_unique_keys(spark.createDataFrame([(1,), (None,)], "key long"), ["key"])
    for duplicate_key in (5, None):
        with pytest.raises(DuplicateKeyError):
            require_unique_keys(
                spark.createDataFrame([(1,), *[(duplicate_key,)] * 2], "key long"),
                ["key"],
            )


def test_expand_ranges_handles_int64_limits(spark):
    bounds = [
        (5, 5),
        (-3, 4093),
        (0, 4095),
        (2**63 - 5000, 2**63 - 1),
        (-(2**63), 2 - 2**63),
    ]
    expanded_df = expand_ranges(
        spark.createDataFrame(bounds, "a long, b long"), "a", "b", "n"
    )
    assert to_sorted_rows(expanded_df) == sorted(
        (a, b, n) for a, b in bounds for n in range(a, b + 1)
    )


def test_expand_ranges_distributes_large_range_across_partitions(spark):
    end = 70_000_000
    expanded_df = expand_ranges(
        spark.createDataFrame([(1, end)], "a long, b long"), "a", "b", "n"
    )
    partition_stats = (
        expanded_df.groupBy(F.spark_partition_id())
        .agg(F.count("n"), F.sum("n"))
        .collect()
    )
    assert sum(total for _, _, total in partition_stats) == end * (end + 1) // 2
    assert max(size for _, size, _ in partition_stats) < 0.15 * end


def test_connected_components_on_chain_star_and_random_graphs(strained_spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(600)]
        + [(-1, n) for n in range(1000, 1400)]
        + [(9999, 9999)]
    )
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        component_by_node.update(
            dict.fromkeys(
                component_by_node[a] | component_by_node[b],
                component_by_node[a] | component_by_node[b],
            )
        )

    labels_df = connected_components(
        strained_spark.createDataFrame(edges, "a long, b long")
    )
    actual = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == sorted(
        map(sorted, set(component_by_node.values()))
    )
    assert all(component in nodes for component, nodes in actual)


@pytest.mark.parametrize("partitions", [1, 16])
def test_resolve_roots_handles_long_chains_and_cycles(spark, partitions):
    chain = {n: n + 1 for n in range(257)}
    cycle_with_tail = {1000 + n: 1001 + n for n in range(40)} | {1040: 1025, 2000: 2000}
    pointers_df = spark.createDataFrame(
        [*(chain | cycle_with_tail).items()], "node long, target long"
    )
    assert to_sorted_rows(
        resolve_roots(pointers_df.repartition(partitions, "node"))
    ) == [
        *[(node, 257, 257 - node) for node in chain],
        *[(node, None, None) for node in cycle_with_tail],
    ]


def make_clustered_points(rng, count):
    """Yield unit vectors in clusters millimetres to degrees wide, some at the pole or antimeridian."""
    for _ in range(count):
        lat, lng = rng.choice([(0, 0), (0, 0.3), (48, 11), (-20, 180), (90, 0)])
        stddev = rng.choice([0, 1e-8, 1e-4, 0.01, 0.3, 2])
        lat_rad, lng_rad = (
            math.radians(rng.gauss(centre, stddev)) for centre in (lat, lng)
        )
        yield math.cos(lat_rad) * math.cos(lng_rad), math.cos(lat_rad) * math.sin(
            lng_rad
        ), math.sin(lat_rad)


def test_nearest_neighbours_match_brute_force(spark):
    spark = spark.newSession()
    spark.conf.set(HOT_KEY_SETTING, "20")
    rng = random.Random(0)
    query_points = list(make_clustered_points(rng, 300))
    candidates = list(make_clustered_points(rng, 1500))
    expected = {}
    for query_point in query_points:
        chord_lengths = np.linalg.norm(np.subtract(candidates, query_point), axis=1)
        distances_km = 2 * 6371 * np.arcsin(np.minimum(chord_lengths / 2, 1))
        if distances_km.min() <= 50:
            nearest_id = np.flatnonzero(
                distances_km <= min(distances_km.min() + 1e-6, 50)
            )[0]
            expected[query_point] = (
                nearest_id,
                pytest.approx(distances_km[nearest_id], abs=1e-9),
            )

    actual_df = nearest_neighbours(
        spark.createDataFrame(query_points, ["x", "y", "z"]),
        spark.createDataFrame(
            [(n, *point) for n, point in enumerate(candidates)], ["id", "x", "y", "z"]
        ),
        max_km=50,
        few_points=8,
    )
    assert {row[:3]: row[3:] for row in actual_df.collect()} == expected
    assert len(expected) < len(set(query_points))
