"""Shared executor-side array helpers: batch chunking, word tokenization and Rabin-Karp hashing of word spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 1024 * 1024

# The bases of two independent polynomial hashes. They are odd, so they have inverses modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


def iter_chunks(
    batches: Batches, target_bytes: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``target_bytes`` in ``column`` to bound memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in iter_runs((np.cumsum(sizes) - sizes) // target_bytes):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, and offsets such that text ``i`` has ``words[offsets[i]:offsets[i + 1]]``."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` indices of each run of equal values. Values must be non-negative."""
    return pairwise(
        [*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def digests(strings: pa.Array) -> np.ndarray:
    """Return the 128-bit digest of each string as a row of two 64-bit integers."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, byte_strings)), "<i8"
    ).reshape(-1, 2)


class SpanHasher:
    """Computes Rabin-Karp hashes of arbitrary spans of a word sequence, each in constant time using prefix sums."""

    def __init__(self, words: pa.Array) -> None:
        encoded = words.dictionary_encode()
        self._digests = digests(encoded.dictionary).view(np.uint64)
        self._codes = encoded.indices.to_numpy()

    def hashes(
        self, starts: np.ndarray, stops: np.ndarray, lane: int = 0
    ) -> np.ndarray:
        """Hash each span as ``sum(digest(word[start + k]) * base ** k)`` modulo 2**64. Lanes 0 and 1 are independent."""
        base = _HASH_BASES[lane]
        num_words = len(self._codes)
        powers = np.cumprod(np.full(num_words, base, np.uint64))
        inverse_powers = np.cumprod(np.full(num_words, pow(base, -1, 2**64), np.uint64))
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(self._digests[:, lane][self._codes] * powers, out=prefix_sums[1:])
        hashes = (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
        # The low bits of the sum barely depend on word order, so XOR the high bits into them.
        return (hashes ^ (hashes >> np.uint64(32))).view(np.int64)
