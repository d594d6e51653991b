"""Document shingle sets, and the compact profiles that the similarity join uses for candidate generation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from episeries.llm.execution import map_batches
from episeries.llm.kernels import (
    Batches,
    SpanHasher,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    ranges,
    split_words,
)
from episeries.runtime.sizing import estimated_bytes

BITMAP_WORDS = 16

_PROFILE_SCHEMA = (
    "size bigint, digest binary, prefix array<bigint>, bitmap array<bigint>"
)

# Minimum and maximum number of 32-bit counters in the frequency sketch, which caps its size at 32 MB.
_FEWEST_CELLS, _MOST_CELLS = 2**16, 2**23
_SKETCH_SLICES = 1024


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lower-casing.

    A text with fewer than ``width`` words forms a single shingle, and a text with no words has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = ranges(offsets[:-1], shingle_counts)
    hashes = SpanHasher(words).hashes(
        starts, starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
    )
    return [
        _sorted_unique(doc_hashes)
        for doc_hashes in np.split(hashes, np.cumsum(shingle_counts))[:-1]
    ]


def with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Map rows of ``set_id`` and ``text`` to ``set_id`` and ``shingles``."""
    return map_batches(
        df,
        _compute_shingle_batches,
        "set_id bigint, shingles array<bigint>",
        width=width,
    )


def profile_shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Replace ``text`` with a profile of its shingle set.

    - ``size`` and ``digest`` identify the set.
    - ``prefix`` holds its rarest shingles for prefix filtering, enough that two sets at ``percent`` similarity
      share two of them.
    - ``bitmap`` is an XOR bitmap in which each shingle toggles the bit it hashes to. The Hamming distance between two
      bitmaps is a lower bound on the size of their sets' symmetric difference (Sandes et al., 2020).
    """
    frequencies = texts.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(texts.select("text"), width)
    )
    schema = f"{texts.drop('text').schema.toDDL()}, {_PROFILE_SCHEMA}"
    return map_batches(
        texts,
        _compute_profiles,
        schema,
        width=width,
        percent=percent,
        frequencies=frequencies,
    )


def _build_frequency_sketch(texts: DataFrame, width: int) -> np.ndarray:
    """Estimate the document frequency of shingles with a table of hashed counters.

    The sketch is only used to order shingles, and any ordering yields the same matches. Ordering by frequency keeps
    boilerplate out of the prefixes.
    """
    cells = min(
        max(2 ** estimated_bytes(texts).bit_length() // 8, _FEWEST_CELLS), _MOST_CELLS
    )
    schema = "slice int, counts binary"
    partial_counts = map_batches(
        texts, _count_shingles, schema, width=width, cells=cells
    )
    sketch = np.zeros((_SKETCH_SLICES, cells // _SKETCH_SLICES), np.uint32)
    for row in map_batches(
        partial_counts.repartition("slice"), _sum_sketch_slices, schema
    ).collect():
        sketch[row.slice] = _decompress_counts(row.counts)
    return sketch.ravel()


def _count_shingles(
    batches: Batches, width: int, cells: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(cells, np.uint32)
    for chunk in iter_chunks(batches):
        np.add.at(
            counts,
            np.concatenate(compute_shingle_sets(chunk["text"], width)) & (cells - 1),
            np.uint32(1),
        )
    yield _slices_to_batch(
        {
            slice_id: slice_counts
            for slice_id, slice_counts in enumerate(counts.reshape(_SKETCH_SLICES, -1))
            if slice_counts.any()
        }
    )


def _sum_sketch_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, counts in zip(
            batch["slice"].to_pylist(), batch["counts"].to_pylist()
        ):
            totals[slice_id] = totals.get(slice_id, 0) + _decompress_counts(counts)
    yield _slices_to_batch(totals)


def _slices_to_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressor = zstandard.ZstdCompressor(level=1)
    compressed = [
        compressor.compress(counts.astype("<u4").tobytes())
        for counts in slices.values()
    ]
    return pa.record_batch(
        {
            "slice": pa.array(list(slices), pa.int32()),
            "counts": pa.array(compressed, pa.binary()),
        }
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), "<u4")


def _compute_profiles(
    batches: Batches, width: int, percent: int, frequencies: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingle_sets = compute_shingle_sets(chunk["text"], width)
        profile = {
            "size": pa.array([len(shingles) for shingles in shingle_sets], pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            "prefix": _arrays_to_list_array(
                [
                    _select_prefix(shingles, percent, frequencies.value)
                    for shingles in shingle_sets
                ]
            ),
            "bitmap": _arrays_to_list_array(
                [_parity_bitmap(shingles) for shingles in shingle_sets]
            ),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in chunk.schema.names if name != "text"}
            | profile
        )


def _select_prefix(
    shingles: np.ndarray, percent: int, frequencies: np.ndarray
) -> np.ndarray:
    max_mismatches = len(shingles) * (100 - percent) // 100
    # Pack frequency into the high bits and index into the low bits, so one sort orders by frequency, then by hash.
    sort_keys = frequencies[shingles & (len(frequencies) - 1)].astype(
        np.int64
    ) << 31 | np.arange(len(shingles))
    return shingles[np.sort(sort_keys)[: max_mismatches + 2] & 0x7FFFFFFF]


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * BITMAP_WORDS
    return np.packbits(
        np.bincount(shingles & (n_bits - 1), minlength=n_bits).astype(np.uint8) & 1
    ).view(np.int64)


def _compute_shingle_batches(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield pa.record_batch(
            {
                "set_id": chunk["set_id"],
                "shingles": _arrays_to_list_array(
                    compute_shingle_sets(chunk["text"], width)
                ),
            }
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def _arrays_to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(arrays),
        lengths_to_offsets(np.array([len(values) for values in arrays])),
    )
