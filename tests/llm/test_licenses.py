"""Tests for license scanning against exact shingle containment over full documents."""

import itertools
import random
import re

import pyarrow as pa
import pytest

from tasktally.llm.license_templates import NOTICES
from tasktally.llm.licenses import choose_window_config, scan_licenses
from tests.llm.corpus import (
    documents,
    sort_rows,
    random_words,
    table,
    collect_sorted,
    with_conflicting_columns,
)


def make_templates(spark, rows):
    return table(spark, rows, license=pa.string(), text=pa.string())


def test_edited_notices_match_only_when_containment_meets_threshold(spark):
    rng, rows, expected = random.Random(0), [], []
    notices = {
        f"L{size}": random_words(size, size, 10**9)
        for size in (3, 4, 6, 11, 19, 20, 26, 45, 120)
    }
    for doc_id, (name, words) in enumerate(list(notices.items()) * 60):
        edited = list(words)
        for position in rng.sample(
            range(len(words)), rng.randint(0, 1 + len(words) // 8)
        ):
            edited[position] = rng.choice(["changed", "", f"{words[position]} added"])
        text = " ".join(
            random_words(doc_id, doc_id % 13)
            + edited
            + random_words(-doc_id, doc_id % 5)
        )
        rows.append((doc_id, text))
        notice_bigrams = set(itertools.pairwise(words))
        if (
            containment := len(notice_bigrams & set(itertools.pairwise(text.split())))
            / len(notice_bigrams)
        ) >= 0.8:
            expected.append((doc_id, name, containment))
    templates_df = make_templates(
        spark, [(name, " ".join(words)) for name, words in notices.items()]
    )
    result_df = scan_licenses(documents(spark, rows), templates_df)
    assert (
        sum(containment < 1 for *_, containment in expected) > 100
        and len(expected) < len(rows) - 100
    )
    assert collect_sorted(result_df.drop("word")) == expected
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian", result_df._jdf.queryExecution().toString()
    )


@pytest.mark.parametrize("block_words", [100_000, 250])
def test_each_standard_notice_matches_only_its_own_license(spark, block_words):
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows = [
        (doc_id, f"Some words.\n# {text.upper()}\nMore.")
        for doc_id, (_, text) in enumerate(notices)
    ]
    result_df = scan_licenses(documents(spark, rows), block_words=block_words).drop(
        "word"
    )
    assert collect_sorted(result_df) == [
        (doc_id, name, 1.0) for doc_id, (name, _) in enumerate(notices)
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words("long", 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "all"),
        (4, f"all rights {long_text} rights reserved"),
    ]
    rows += [
        (5, f"{long_text} the MIT License"),
        (None, "the MIT License"),
        (6, "CC BY 4.0"),
        (6, "CC BY 4.0"),
    ]
    rows += [(7, "Under the MIT License or the Apache License, Version 2.0")]
    result_df = scan_licenses(with_conflicting_columns(documents(spark, rows))).drop(
        "containment"
    )
    assert collect_sorted(result_df) == sort_rows(
        [
            (5, "MIT", 200_000),
            (None, "MIT", 0),
            (6, "CC-BY-4.0", 0),
            (7, "MIT", 1),
            (7, "Apache-2.0", 6),
        ]
    )


def test_handles_edge_case_templates_and_empty_inputs(spark):
    docs = documents(spark, [(1, "free for all")])
    template_rows = [
        ("A", "free for all"),
        ("A", "free for all"),
        ("B", "Free, for all"),
        ("C", None),
        (None, "a b c"),
    ]
    result_df = scan_licenses(docs, make_templates(spark, template_rows))
    assert collect_sorted(result_df) == [(1, "A", 1.0, 0), (1, "B", 1.0, 0)]
    assert scan_licenses(docs, make_templates(spark, [])).count() == 0
    assert scan_licenses(documents(spark, [])).count() == 0
    for text in ("too short", "too long " * 60_000):
        with pytest.raises(ValueError):
            scan_licenses(docs, make_templates(spark, [("A", text)]))


def test_lower_miss_rate_requires_more_bands():
    assert (
        choose_window_config(100, 0.8, 1e-6).bands
        > choose_window_config(100, 0.8, 1e-3).bands
        > 1
    )
    assert choose_window_config(100, 1.0, 1e-6).bands == 1
    assert all(
        choose_window_config(n_shingles, 0.7, 1e-3).bands < 200
        for n_shingles in range(2, 300)
    )
