"""Text encoding with the ``tokenizers`` library, caching the token ids of each distinct word.

A byte-level BPE tokenizer never merges across a word boundary, so a text's ids are the
concatenation of its words' ids. Other tokenizer types encode whole texts without the cache.
"""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tasktally.llm.batches import Ragged, prepare_workers, concat_ranges
from tasktally.llm.words import hash_spans

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHE_SLOTS = 1 << 22
_MAX_CACHED_IDS = 1 << 23
_TEXTS_PER_CALL = 4096

_LETTER_MASK = bytes(byte < 128 and chr(byte).isalpha() for byte in range(256))
_DELIMITER_MASK = bytes(byte in b".,\n" for byte in range(256))
# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Broadcast:
    """Broadcast an ``Encoder`` to the executors. The tokenizer file is only needed on the driver.

    Defaults to the byte-level BPE vocabulary in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Encoder(Path(path).read_text(encoding="utf-8")))


class Encoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(
        self,
        tokenizer_json: str,
        cache_slots: int = _CACHE_SLOTS,
        pool_size: int = _MAX_CACHED_IDS,
    ):
        self._arguments = (tokenizer_json, cache_slots, pool_size)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1

        config = json.loads(tokenizer_json)
        self._by_word = _preserves_word_boundaries(config)
        ambiguous_bytes = _UNICODE_SPACE_LEAD_BYTES + bytes(
            t["content"].encode()[0] for t in config["added_tokens"]
        )
        self._word_starts = bytes(
            byte > 32 and byte not in ambiguous_bytes for byte in range(256)
        )

        # Each cache slot holds a word's hash and the packed pool offset and count of its ids.
        self._slots = np.zeros((cache_slots, 2), np.int64)
        self._pool = np.zeros(pool_size, np.uint32)
        self._used = 0

    def __reduce__(self) -> tuple:
        return Encoder, self._arguments

    def encode(self, texts: pa.Array, eos_id: int) -> Ragged:
        """Return each text's token ids followed by ``eos_id``, as unsigned 32-bit integers."""
        ids = self._encode_by_word(texts) if self._by_word else self._ask(texts)
        return Ragged(np.insert(ids.values, ids.offsets()[1:], eos_id), ids.counts + 1)

    def _ask(self, texts: pa.Array) -> Ragged:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.uint32, counts.sum()), counts
        )

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of_bytes(texts)
        data = text_bytes.values
        text_offsets = text_bytes.offsets()
        starts = self._cuts(data, text_offsets)
        lengths = np.diff(starts, append=len(data))
        # Reset the cache if the pool could overflow. A text never has more ids than bytes.
        if self._used + len(data) > len(self._pool):
            self._slots[:], self._used = 0, 0
            self._pool = np.zeros(max(len(self._pool), len(data)), np.uint32)

        hashes = hash_spans(data, starts, lengths).view(np.int64)
        slot_indices = hashes & (len(self._slots) - 1)
        cached_hashes, pool_spans = self._slots.take(slot_indices, axis=0).T
        misses = np.flatnonzero((cached_hashes != hashes) | (pool_spans == 0))
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        words = Ragged(
            data[concat_ranges(starts[unique_misses], lengths[unique_misses])],
            lengths[unique_misses],
        )
        new_ids = self._ask(words.to_binary().cast(pa.string()))
        new_spans = (self._used + new_ids.offsets()[:-1]) << 32 | new_ids.counts
        self._pool[self._used : self._used + len(new_ids.values)] = new_ids.values
        self._used += len(new_ids.values)
        self._slots[slot_indices[unique_misses]] = np.stack(
            [hashes[unique_misses], new_spans], axis=1
        )
        pool_spans[misses] = new_spans[inverse]

        counts = pool_spans & 0xFFFFFFFF
        tokens_per_text = Ragged(
            counts, np.diff(np.searchsorted(starts, text_offsets))
        ).sums()
        return Ragged(
            self._pool.take(concat_ranges(pool_spans >> 32, counts)), tokens_per_text
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets where the byte-level pre-tokenizer splits regardless of context."""
        raw = data.tobytes()
        masks = (_LETTER_MASK, _DELIMITER_MASK, self._word_starts)
        is_letter, is_delimiter, is_word_start = (
            np.frombuffer(raw.translate(mask), bool) for mask in masks
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_word_start[1:]
        is_boundary[1:-1] |= is_letter[:-1] & is_delimiter[1:]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary[:-1])


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        config.get("normalizer") is None
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(set(token["content"]).isdisjoint(" .,\n") for token in added_tokens)
    )
