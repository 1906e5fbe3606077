"""Round-trip tests for the token store, covering ordered reads and key lookups."""

import itertools

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tasktally.llm import perfect_hash
from tasktally.llm.token_store import TokenStore
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    random_words,
    with_conflicting_columns,
)


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000, 100_000])
def test_hash_is_perfect_and_minimal(size):
    keys = np.arange(size, dtype=np.uint64) * np.uint64(3)
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.slots(
        keys, pilots[perfect_hash.bucket_indices(keys, size)], size
    )
    assert np.array_equal(np.sort(slots), np.arange(size))


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        perfect_hash.find_pilots(np.array([5, 5], np.uint64))


def test_round_trip_through_many_shards(hot_spark, tmp_path):
    store_dir = tmp_path / "a store"
    keys = [-(2**63), *range(-40, 200, 3), 2**63 - 1]
    texts = [" ".join(random_words(key, key % 50)) for key in keys]
    expected = dict(zip(keys, reference_token_ids(texts, 2)))
    docs = documents(hot_spark, zip(keys, texts)).repartition(4)
    TokenStore.write(docs, str(store_dir), end_id=2, shard_tokens=100, part_keys=5)

    shards = sorted((store_dir / "tokens").iterdir())
    stored_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 20 and stored_ids.tolist() == sum(expected.values(), [])

    # Simulate a partial shard left by a task attempt whose executor was lost.
    (store_dir / "tokens" / f"{0:013d}-{0:016x}.bin").write_bytes(b"half a shard")
    store = TokenStore.open(hot_spark, str(store_dir))
    starts = itertools.accumulate(map(len, expected.values()), initial=0)
    stored_rows = sorted(store.read(hot_spark).collect())
    assert [
        (row.doc_id, row.start, row.n_tokens, decode_token_ids(row))
        for row in stored_rows
    ] == [
        (key, start, len(ids), ids)
        for (key, ids), start in zip(expected.items(), starts)
    ]
    for key in [*keys, *range(-39, 200, 3)]:
        actual = store.get(key)
        assert (actual if actual is None else actual.tolist()) == expected.get(key)
    lookup_df = documents(hot_spark, [(2, ""), (2, ""), (8, ""), (3, ""), (None, "")])
    fetched = sorted(
        (row.doc_id, decode_token_ids(row)) for row in store.fetch(lookup_df).collect()
    )
    assert fetched == [(2, expected[2]), (8, expected[8])]
    with pytest.raises(AnalysisException):
        TokenStore.write(docs, str(store_dir), end_id=2)


def test_handles_edge_case_rows_and_32_bit_token_ids(spark):
    long_text = " ".join(random_words("long", 300_000))
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    store = TokenStore.write(
        with_conflicting_columns(documents(spark, rows)), end_id=70_000
    )
    stored_rows = sorted(store.read(spark).collect(), key=lambda row: row.start)
    expected = reference_token_ids([text for _, text in rows], 70_000)
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [decode_token_ids(row) for row in stored_rows] == expected
    assert store.id_bytes == 4 and store.get(3).tolist() == expected[3]


def test_empty_store_returns_no_results(spark):
    store = TokenStore.write(documents(spark, []), end_id=2)
    assert store.read(spark).count() == 0 and store.get(1) is None
    assert store.fetch(documents(spark, [(1, "")])).count() == 0
