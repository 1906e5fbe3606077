"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tasktally.llm.batches import Ragged, counts_to_offsets, concat_ranges

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_LENGTH = 32

_NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span of ``data``, reading eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    first_chunk = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(first_chunk + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_LENGTH, 8):
        remaining = lengths[pending] - offset
        chunk = windows[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for span in pending.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(
            padded[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split each text on ASCII whitespace and hash the tokens."""
    return _hash_words(pc.ascii_lower(texts), _NON_WHITESPACE_MASK)


def hash_alphanumeric_tokens(texts: pa.Array) -> Ragged:
    """Hash each text's alphanumeric tokens in any script, ignoring case and punctuation.

    Chinese and Japanese are written without spaces, so each of their characters is a token.
    """
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    return _hash_words(texts, _ALPHANUMERIC_MASK)


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Compute the Rabin-Karp hash of each ``length``-word window, in constant time per window."""
    num_windows = len(words) - length + 1
    if num_windows <= 0:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(len(words), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(num_windows, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(words * powers))
    return (prefix_sums[length:] - prefix_sums[:num_windows]) * inverse_powers


def ngrams(words: Ragged, length: int) -> Ragged:
    """Hash each row's n-grams in order. A short row yields one n-gram, and an empty row none."""
    counts = np.where(words.counts > 0, np.maximum(words.counts - length + 1, 1), 0)
    offsets = counts_to_offsets(np.maximum(words.counts, length))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.values
    return Ragged(
        mix64(rolling_hashes(padded, length)[concat_ranges(offsets[:-1], counts)]),
        counts,
    )


def _hash_words(texts: pa.Array, word_byte_mask: bytes) -> Ragged:
    text_bytes = Ragged.of_bytes(texts)
    text_offsets = text_bytes.offsets()
    in_word = np.frombuffer(
        b"\0" + text_bytes.values.tobytes().translate(word_byte_mask) + b"\0", bool
    )
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    hashes = hash_spans(text_bytes.values, starts, ends - starts)
    return Ragged(hashes, np.diff(np.searchsorted(starts, text_offsets)))
