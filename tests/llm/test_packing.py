"""Tests that packing preserves all tokens, needs little padding and matches naive first-fit."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tasktally.llm.packing import (
    first_fit_decreasing,
    pack_documents,
    explode_packed_pieces,
)
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    random_words,
    collect_sorted,
    with_conflicting_columns,
)


@given(st.lists(st.integers(1, 20), max_size=60))
@settings(deadline=None)
def test_first_fit_decreasing_matches_linear_scan(sizes):
    remaining, expected = [20] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        expected[item] = next(
            bin_id for bin_id, free in enumerate(remaining) if free >= sizes[item]
        )
        remaining[expected[item]] -= sizes[item]
    assert dict(enumerate(first_fit_decreasing(sizes, 20).tolist())) == expected


def assert_packed(sequences_df, rows, capacity):
    expected = [
        (str(doc_id), start, len(ids), ids[start : start + capacity])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids([text for _, text in rows], 0)
        )
        for start in range(0, len(ids), capacity)
    ]
    actual, token_counts = [], defaultdict(int)
    for piece in sorted(
        explode_packed_pieces(sequences_df).collect(), key=lambda piece: piece.offset
    ):
        assert piece.offset == token_counts[
            piece.sequence_id
        ] and 4 * piece.length == len(piece.ids)
        token_counts[piece.sequence_id] += piece.length
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.append((str(piece.doc_id), piece.start, piece.doc_tokens, ids))
    assert sorted(actual) == sorted(expected) and max(token_counts.values()) <= capacity
    return token_counts


def test_packing_is_dense_and_independent_of_partitioning(spark):
    rows = [
        (doc_id, " ".join(random_words(doc_id, doc_id % 97))) for doc_id in range(1500)
    ]
    docs = documents(spark, rows)
    sequences_df, repartitioned_sequences_df = (
        pack_documents(df, capacity=128, pad_id=9, group_bytes=100_000).cache()
        for df in (docs, docs.repartition(5))
    )
    token_counts = assert_packed(sequences_df, rows, 128)
    assert len({sequence_id >> 32 for sequence_id in token_counts}) > 3
    assert sum(token_counts.values()) > 0.98 * 128 * len(token_counts)
    for sequence in sequences_df.collect():
        padding = np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
        assert sequence.n_tokens == token_counts[sequence.sequence_id]
        assert padding == [9] * (128 - sequence.n_tokens) * (
            sequence.n_tokens.bit_count() > 1
        )
    assert collect_sorted(sequences_df) == collect_sorted(repartitioned_sequences_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " ".join(random_words("long", 200_000))),
    ]
    rows += [(4, "one row again and again")] * 9000
    sequences_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), group_bytes=20_000
    )
    assert_packed(sequences_df, rows, 1024)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).count() == 0
