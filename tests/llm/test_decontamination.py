"""Test tiling and leak detection against a naive, cubic-time greedy string tiling reference."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasktally.llm.decontamination import decontaminate, find_leaks
from tasktally.llm.tiling import greedy_string_tiling
from tasktally.llm.words import mix64
from tests.llm.corpus import (
    documents,
    sort_rows,
    random_words,
    collect_sorted,
    with_conflicting_columns,
)


def reference_tiles(pattern, text, min_match):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, 0)
        for p, t in itertools.product(range(len(pattern)), range(len(text))):
            n = 0
            while (
                p + n < len(pattern)
                and t + n < len(text)
                and pattern[p + n] == text[t + n]
            ):
                n += 1
            best = (p, t, n) if n > best[2] else best
        p, t, n = best
        if n < min_match:
            return tiles
        pattern[p : p + n], text[t : t + n] = ["in a tile"] * n, ["used"] * n
        tiles.append(best)


def benchmark(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


SEQUENCES = st.lists(st.integers(5, 7), max_size=25)


@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_greedy_string_tiling_matches_reference(pattern, text, min_match):
    hashed = [mix64(np.array(words, np.uint64)) for words in (pattern, text)]
    assert greedy_string_tiling(*hashed, min_match) == reference_tiles(
        pattern, text, min_match
    )


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_find_leaks_matches_brute_force_across_block_sizes(hot_spark, block_bytes):
    items = [random_words(f"item {i}", 8 + i, vocabulary=3) for i in range(12)]
    texts = [random_words(i % 50, i % 50, vocabulary=3) for i in range(60)]
    texts += [items[0]] * 30
    expected = []
    for (doc_id, text), (item_id, item) in itertools.product(
        enumerate(texts), enumerate(items)
    ):
        tiles = sorted(reference_tiles(item, text, 4))
        if (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.5:
            expected.append((doc_id, coverage, item_id, tiles))
    doc_rows, item_rows = (
        enumerate(map(" ".join, word_lists)) for word_lists in (texts, items)
    )
    result = find_leaks(
        documents(hot_spark, doc_rows),
        benchmark(hot_spark, item_rows),
        block_bytes=block_bytes,
    )
    rows = result.collect()
    assert len(rows) == len(texts) and len(expected) > 50
    assert sorted((row.doc_id, *leak) for row in rows for leak in row.leaks) == sorted(
        expected
    )


def test_removes_reordered_leaks_and_keeps_clean_edge_cases(spark):
    item = random_words("item", 24)
    filler = " ".join(random_words("filler", 300_000))
    shuffled = ".\n".join(
        " ".join(item[start : start + 6]).upper() for start in (18, 6, 12, 0)
    )
    clean = [
        (1, None),
        (2, ""),
        (3, filler),
        (4, "yes no"),
        (4, "yes no"),
        (None, " ".join(item[:11])),
    ]
    clean += [(5, " ".join(item[:6] * 10))]
    contaminated = [
        (6, shuffled),
        (7, f"{filler} {shuffled}"),
        (None, " ".join(item[:12])),
    ]
    contaminated += [(8, "la " * 200_000)]
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, None),
        (3, ""),
        (4, "yes no"),
        (None, "la " * 50),
    ]
    docs = with_conflicting_columns(documents(spark, clean + contaminated))
    result = decontaminate(docs, with_conflicting_columns(benchmark(spark, items)))
    assert result.dtypes == docs.dtypes
    assert collect_sorted(result.select("doc_id", "text")) == sort_rows(clean)


def test_empty_tables(spark):
    rows = [(1, "one two three four five")]
    assert (
        collect_sorted(decontaminate(documents(spark, rows), benchmark(spark, [])))
        == rows
    )
    assert find_leaks(documents(spark, []), benchmark(spark, rows)).count() == 0
