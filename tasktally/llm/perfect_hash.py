"""Minimal perfect hashing of 64-bit keys using hash and displace (Belazzougui et al., 2009).

Keys are hashed into small buckets. In decreasing order of size, each bucket is assigned the first
*pilot* that maps its keys to free slots. A lookup reads one pilot, so it takes constant time.
"""

import numpy as np

from tasktally.llm.batches import counts_to_offsets
from tasktally.llm.words import GOLDEN_RATIO_64, mix64

_KEYS_PER_BUCKET = 2


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots such that ``slots`` maps n distinct unsigned keys onto 0 to n - 1."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("a perfect hash needs distinct keys")
    pilots = np.zeros(bucket_count(len(keys)), "<i4")
    occupied = np.zeros(len(keys), bool)
    bucket_idx = bucket_indices(keys, len(keys))
    bucket_sizes = np.bincount(bucket_idx, minlength=len(pilots))
    keys_by_bucket = keys[np.argsort(bucket_idx)]
    starts = counts_to_offsets(bucket_sizes)
    for size in range(bucket_sizes.max(), 1, -1):
        # Try the next pilot for all pending buckets of this size in one vectorized step.
        pending = np.flatnonzero(bucket_sizes == size)
        while len(pending):
            bucket_keys = keys_by_bucket[starts[pending, None] + np.arange(size)]
            candidate_slots = slots(bucket_keys, pilots[pending, None], len(keys))
            eligible = np.flatnonzero(~occupied[candidate_slots].any(axis=1))
            is_first_occurrence = np.zeros((len(eligible), size), bool)
            is_first_occurrence.flat[
                np.unique(candidate_slots[eligible], return_index=True)[1]
            ] = True
            assigned = eligible[is_first_occurrence.all(axis=1)]
            occupied[candidate_slots[assigned]] = True
            pending = np.delete(pending, assigned)
            pilots[pending] += 1
    # Single-key buckets need no search: a negative pilot encodes the slot directly.
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for a hash of ``num_keys`` keys."""
    return num_keys // _KEYS_PER_BUCKET + 1


def bucket_indices(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's bucket (pilot) index in a hash of ``num_keys`` keys."""
    return (mix64(keys) % np.uint64(bucket_count(num_keys))).astype(np.int64)


def slots(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's slot given its pilot. An unknown key maps to another key's slot."""
    displaced = mix64(
        keys + (pilots.astype(np.uint64) + np.uint64(1)) * GOLDEN_RATIO_64
    ) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))
