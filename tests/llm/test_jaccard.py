"""Tests for the Jaccard similarity join against a brute-force pairwise reference."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tasktally.llm.fragments import Shingler
from tasktally.llm.jaccard import drop_near_duplicates, find_jaccard_groups
from tests.llm.corpus import (
    connected_components,
    documents,
    sort_rows,
    random_words,
    collect_sorted,
    with_conflicting_columns,
)


def brute_force(rows, shingle_size, threshold):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and Fraction(overlap, len(shingle_sets[a] | shingle_sets[b])) >= threshold
    ]
    degree = Counter(itertools.chain(*edges))
    return sort_rows(
        (
            doc_id,
            len(shingle_sets[i]),
            min(rows[member][0] for member in group),
            degree[i],
        )
        for i, ((doc_id, _), group) in enumerate(
            zip(rows, connected_components(len(rows), edges))
        )
    )


def make_overlapping_corpus(seed):
    """Build near-duplicate clusters, templated texts, a similarity chain and a shared footer."""
    rng, texts = random.Random(seed), []
    footer = random_words("footer", 30)
    for cluster_id, size in enumerate([1, 2, 2, 3, 4, 5, 6, 7, 9, 14, 30, 70]):
        members = [
            random_words(cluster_id, rng.randint(20, 120)) + footer * (cluster_id % 2)
        ]
        while len(members) < size:
            edited = list(rng.choice(members))
            for _ in range(rng.randint(0, 2)):
                position = rng.randrange(len(edited))
                edited[position : position + rng.randint(0, 2)] = random_words(
                    rng.random(), rng.randint(0, 2)
                )
            members.append(edited)
        texts += members
    texts += [random_words("form", 60) + [f"field{i}"] for i in range(40)]
    texts += [
        random_words("loose form", 28) + random_words(f"own {i}", 4) for i in range(12)
    ]
    texts += [random_words("loose form", 28), footer] + [
        footer + random_words(i, i) for i in range(9)
    ]
    texts += [
        random_words("chain", 200)[start : start + 50] for start in range(0, 120, 3)
    ]
    texts += [
        random_words(f"tiny {i}", rng.randint(0, 7), vocabulary=2) for i in range(40)
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


@pytest.mark.parametrize("length, threshold", [(4, "0.85"), (2, "0.5")])
def test_groups_and_link_counts_match_brute_force(spark, length, threshold):
    rows = make_overlapping_corpus(length)
    result_df = find_jaccard_groups(documents(spark, rows), length, float(threshold))
    assert collect_sorted(result_df) == brute_force(rows, length, Fraction(threshold))


def test_salted_ngrams_and_split_buckets_match_brute_force(hot_spark):
    rows = make_overlapping_corpus("hot")
    result_df = find_jaccard_groups(documents(hot_spark, rows).repartition(3))
    assert collect_sorted(result_df) == brute_force(rows, 5, Fraction("0.8"))


def test_handles_edge_case_rows(spark):
    long_words = random_words("long", 300_000)
    boundary_words = random_words("tie", 23, vocabulary=10**9)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \t\n")],
        *[
            (5, "Two Words"),
            (5, "Two Words"),
            (None, "two\twords"),
            (6, "two words more"),
        ],
        *[(7, "É"), (8, "é"), (None, "no id at all"), (None, "no id at all")],
        *[(9, " ".join(long_words)), (10, " ".join(long_words[:-9]))],
        *[
            (11, " ".join(boundary_words)),
            (12, " ".join(boundary_words[:20])),
            (13, " ".join(boundary_words[4:])),
        ],
    ]
    actual = collect_sorted(
        find_jaccard_groups(with_conflicting_columns(documents(spark, rows)), 4, 0.85)
    )
    assert actual == sort_rows(
        [
            *[(1, 0, 1, 0), (2, 0, 2, 0), (3, 0, 3, 0), (4, 0, 4, 0)],
            *[(5, 1, 5, 2), (5, 1, 5, 2), (None, 1, 5, 2), (6, 1, 6, 0)],
            *[(7, 1, 7, 0), (8, 1, 8, 0), (None, 1, None, 1), (None, 1, None, 1)],
            *[(9, 299_997, 9, 1), (10, 299_988, 9, 1)],
            *[(11, 20, 11, 1), (12, 17, 11, 1), (13, 16, 13, 0)],
        ]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(random_words(1, 100))
    expected = [
        (1, text),
        (1, "same id, other text"),
        (4, None),
        (5, None),
        (6, ""),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*expected, (1, text), (2, f"{text} more"), (None, text)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_node_id_collision_uses_fallback_id():
    shingler = Shingler(2, 0.8)
    shingle_sets = shingler.sets(pa.array(["a b c", "d e f"]))
    node_ids, fallback_ids = shingler.names(shingle_sets)
    resolved_ids = Shingler(2, 0.8, clashes=(int(node_ids[0]),)).names(shingle_sets)[0]
    assert (
        np.array_equal(resolved_ids, [fallback_ids[0], node_ids[1]])
        and fallback_ids[0] != node_ids[0]
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        find_jaccard_groups(documents(spark, []), threshold=0)
