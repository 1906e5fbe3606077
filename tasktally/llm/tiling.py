"""Greedy string tiling of two word hash sequences, using Running Karp-Rabin (Wise, 1993)."""

from typing import NamedTuple

import numpy as np

from tasktally.llm.words import rolling_hashes

# Sentinels that replace tiled words. They differ so that later matches cannot include a tiled word.
_MARKED_IN_PATTERN = np.uint64(1)
MARKED_IN_TEXT = np.uint64(2)


class Tile(NamedTuple):
    """A contiguous run of words common to both sequences."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked words, down to length ``min_match``.

    Tiles never overlap. Ties are broken by the earliest position in the pattern, then the earliest
    position in the text.
    """
    pattern = pattern.copy()
    text = text.copy()
    tiles = []
    max_length = min(len(pattern), len(text))
    while length := _find_longest_match(pattern, text, min_match, max_length):
        tiles += _mark_matches(pattern, text, length)
        max_length = min(length - 1, np.count_nonzero(pattern != _MARKED_IN_PATTERN))
    return tiles


def _find_longest_match(
    pattern: np.ndarray, text: np.ndarray, min_length: int, max_length: int
) -> int:
    """Binary search for the longest match length in the given range, or return 0 if none matches.

    Matching pairs are never enumerated, so repetitive text adds no cost.
    """
    best_length, length = 0, max_length
    while min_length <= max_length:
        if np.isin(rolling_hashes(pattern, length), rolling_hashes(text, length)).any():
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return int(best_length)


def _mark_matches(pattern: np.ndarray, text: np.ndarray, length: int) -> list[Tile]:
    pattern_hashes = rolling_hashes(pattern, length)
    text_hashes = rolling_hashes(text, length)
    starts_by_hash, tiles = {}, []
    for start in np.flatnonzero(np.isin(text_hashes, pattern_hashes))[::-1].tolist():
        starts_by_hash.setdefault(text_hashes[start], []).append(start)
    for start in np.flatnonzero(np.isin(pattern_hashes, text_hashes)).tolist():
        run = pattern[start : start + length]
        candidates = starts_by_hash[pattern_hashes[start]]
        while candidates and _MARKED_IN_PATTERN not in run:
            text_start = candidates.pop()
            if np.array_equal(run, text[text_start : text_start + length]):
                run[:], text[text_start : text_start + length] = (
                    _MARKED_IN_PATTERN,
                    MARKED_IN_TEXT,
                )
                tiles.append(Tile(start, text_start, length))
    return tiles
