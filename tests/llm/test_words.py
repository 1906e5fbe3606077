"""Test that token and n-gram hashes are equal if and only if their tokens are equal."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tasktally.llm.batches import Ragged, slice_by_size, iter_text_chunks
from tasktally.llm.words import ngrams, hash_alphanumeric_tokens, hash_whitespace_tokens

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\xa0",
    "\0",
    "x" * 8,
    "y" * 31,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, max_examples=200)
def test_ngrams_and_hashes_map_one_to_one(texts, length):
    expected = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a"))
        starts = range(max(len(words) - length + 1, 1) if words else 0)
        expected.append([tuple(words[start : start + length]) for start in starts])
    actual = ngrams(hash_whitespace_tokens(pa.array(texts)), length)
    assert actual.counts.tolist() == [len(text_ngrams) for text_ngrams in expected]
    pairs = set(zip(actual.values.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({ngram for _, ngram in pairs})
    )


def test_alphanumeric_tokens_ignore_unicode_case_and_punctuation():
    raw_hashes, normalized_hashes = hash_alphanumeric_tokens(
        pa.array(["“Ça VA—bien,\xa0merci!” 你好。", "ça va bien merci 你 好"])
    ).rows()
    assert len(raw_hashes) == 6 and raw_hashes.tolist() == normalized_hashes.tolist()


def test_chunking_preserves_order_without_splitting_texts():
    texts = ["ab", None, "c" * 50, "", "de", "fg"]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), limit=4)]
    assert chunks == [["ab", ""], ["c" * 50], ["", "de", "fg"]]
    assert list(slice_by_size(np.zeros(0, int), 4)) == []


def test_tally_counts_values_per_row():
    distinct, counts = Ragged(np.array([2, 1, 2, 2, 2]), np.array([3, 0, 2])).tally()
    assert [row.tolist() for row in distinct.rows()] == [[1, 2], [], [2]]
    assert counts.tolist() == [1, 2, 2]
