"""Array-backed cuckoo filters (Fan et al., 2014): approximate set membership with deletion and no false negatives.

A filter has ``BUCKETS`` rows of four 16-bit fingerprints, where 0 marks an empty slot. The false positive rate is
at most about 1 in 8,000. Keys must be uniformly distributed 64-bit integers.
"""

from __future__ import annotations

import random

import numpy as np

BUCKETS, SLOTS = 4096, 4
FILTER_BYTES = BUCKETS * SLOTS * 2

# Number of keys a filter can safely hold. Insertions start to fail at a load factor of about 95%.
CAPACITY = BUCKETS * SLOTS * 9 // 10

_MAX_EVICTIONS = 500


class FilterFullError(Exception):
    """Raised when an insertion finds no free slot. The filter has lost a fingerprint and must be rebuilt."""


def load(content: bytes | None = None) -> np.ndarray:
    """Deserialize a filter from bytes, or create an empty filter if none are given."""
    return (
        np.frombuffer(content or bytes(FILTER_BYTES), "<u2")
        .reshape(BUCKETS, SLOTS)
        .copy()
    )


def contains(
    filters: np.ndarray, shards: np.ndarray | int, keys: np.ndarray
) -> np.ndarray:
    """Return whether each key may be present in its shard of the stacked ``filters``."""
    fingerprints, primary, alternate = _fingerprints_and_buckets(keys)
    expected = fingerprints[:, None]
    return (
        (filters[shards, primary] == expected)
        | (filters[shards, alternate] == expected)
    ).any(axis=1)


def insert(table: np.ndarray, keys: np.ndarray) -> None:
    """Insert keys, evicting fingerprints to their alternate bucket when both of a key's buckets are full."""
    rng = random.Random(0)
    for fingerprint, primary, alternate in zip(
        *(array.tolist() for array in _fingerprints_and_buckets(keys))
    ):
        bucket = alternate if table[primary].all() else primary
        for _ in range(_MAX_EVICTIONS):
            slots = table[bucket].tolist()
            slot = slots.index(0) if 0 in slots else rng.randrange(SLOTS)
            table[bucket, slot], fingerprint = fingerprint, slots[slot]
            if not fingerprint:
                break
            bucket = _alternate_bucket(bucket, fingerprint)
        else:
            raise FilterFullError


def delete(table: np.ndarray, keys: np.ndarray) -> None:
    """Delete previously inserted keys. Deleting any other key could remove the fingerprint of a colliding key."""
    for fingerprint, primary, alternate in zip(
        *(array.tolist() for array in _fingerprints_and_buckets(keys))
    ):
        bucket = primary if fingerprint in table[primary] else alternate
        table[bucket, table[bucket].tolist().index(fingerprint)] = 0


def _fingerprints_and_buckets(
    keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fingerprints = (keys >> 32) % 0xFFFF + 1
    primary = keys & (BUCKETS - 1)
    return fingerprints, primary, _alternate_bucket(primary, fingerprints)


def _alternate_bucket(
    bucket: np.ndarray | int, fingerprint: np.ndarray | int
) -> np.ndarray | int:
    return bucket ^ ((fingerprint * 0x5BD1E995 >> 16) & (BUCKETS - 1))
