"""Substring deduplication: remove passages that already appear in an earlier document.

Each sliding window of words gets a Rabin-Karp fingerprint, and Spark counts the fingerprints. Windows that also occur
in a document with a smaller id are merged into maximal intervals and removed.

Fingerprints are 95 bits, so the probability of any collision among 10**13 windows is about one in a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    collect_set,
    count,
    flatten,
    isnotnull,
)

from episeries.llm.execution import map_batches, materialize_if_needed
from episeries.llm.kernels import (
    Batches,
    SpanHasher,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    ranges,
    split_words,
)
from episeries.llm.tables import select_by_name
from episeries.runtime.workspace import materialize

_WINDOWS_SCHEMA = "hash bigint, check int, doc_id bigint"
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, passes: int = 2
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words``,
    ``n_removed`` and ``removed`` (maximal intervals of word positions, with ``stop`` exclusive). Duplicates are
    detected on the original input, and a passage repeated only within one document is kept.

    Fingerprints are split into ``passes`` hash buckets, which are counted sequentially. More passes mean more scans
    of the text but less shuffle disk usage; the result is the same.

    Null or blank text has no words and is returned as an empty string; long text is not truncated. Rows with the same
    id are not deduplicated against each other. Rows with a null id have no ordering, so they neither lose passages
    nor cause removals elsewhere. Other columns are ignored, and empty input produces an empty result.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be at least 1.")
    annotated = texts = materialize_if_needed(select_by_name(docs, "doc_id", "text"))
    for share in range(passes):
        repeats = materialize(
            _find_repeated_windows(texts, window, share, passes), "repeated-windows"
        )
        annotated = annotated.join(
            repeats.withColumnRenamed("repeats", f"repeats_{share}"), "doc_id", "left"
        )
    repeats_by_pass = array_compact(
        array(*(f"repeats_{share}" for share in range(passes)))
    )
    annotated = annotated.select(
        "doc_id", "text", flatten(repeats_by_pass).alias("repeats")
    )
    return map_batches(annotated, _remove_repeated_spans, _RESULT_SCHEMA, window=window)


def merge_windows(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into maximal intervals. ``starts`` must be in ascending order."""
    groups = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(group[0]), int(group[-1]) + window) for group in groups if len(group)]


def _find_repeated_windows(
    texts: DataFrame, window: int, share: int, passes: int
) -> DataFrame:
    """Return each document's window hashes that also occur in an earlier document, within hash bucket ``share``."""
    texts_with_id = texts.filter(isnotnull("doc_id"))
    fingerprints = map_batches(
        texts_with_id,
        _fingerprint_windows,
        _WINDOWS_SCHEMA,
        window=window,
        share=share,
        passes=passes,
    )
    by_fingerprint = Window.partitionBy("hash", "check")
    counted = fingerprints.withColumns(
        {
            "copies": count("*").over(by_fingerprint),
            "first": F.min("doc_id").over(by_fingerprint),
        }
    )
    duplicates = counted.filter("check < 0 or copies > 1 and doc_id > first")
    # Repartition first so each document's hashes are aggregated once, not partially in every task that holds one.
    return (
        duplicates.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_set("hash").alias("repeats"))
    )


def _fingerprint_windows(
    batches: Batches, window: int, share: int, passes: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint each chunk's windows, with a map-side combine so a chunk emits each fingerprint for counting once.

    That row belongs to the chunk's first document with the fingerprint. Occurrences in later documents are known
    duplicates, and get a negative ``check`` derived from ``doc_id``. This salts the key, so common passages do not
    cause skew.
    """
    for chunk in iter_chunks(batches):
        chunk = chunk.sort_by("doc_id")
        words, offsets = split_words(chunk["text"])
        window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
        starts = ranges(offsets[:-1], window_counts)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), window_counts)
        hasher = SpanHasher(words)
        hashes = hasher.hashes(starts, starts + window)
        bucket_indices = np.flatnonzero(hashes % passes == share)
        hashes = hashes[bucket_indices]
        starts = starts[bucket_indices]
        doc_ids = doc_ids[bucket_indices]
        check_hashes = hasher.hashes(starts, starts + window, lane=1) & 0x7FFFFFFF

        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        first_indices = np.flatnonzero(
            np.diff(np.maximum.accumulate(codes), prepend=-1)
        )[codes]
        is_duplicate = (first_indices < np.arange(len(codes))) & (
            check_hashes == check_hashes[first_indices]
        )
        is_cross_doc_duplicate = is_duplicate & (doc_ids > doc_ids[first_indices])
        check_hashes = np.where(
            is_cross_doc_duplicate, ~(doc_ids % 0x7FFFFFFF), check_hashes
        ).astype(np.int32)
        yield pa.record_batch(
            {"hash": hashes, "check": check_hashes, "doc_id": doc_ids}
        ).filter(is_cross_doc_duplicate | ~is_duplicate)


def _remove_repeated_spans(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words, offsets = split_words(chunk["text"])
        repeated_hashes = chunk["repeats"].to_numpy(zero_copy_only=False)
        has_repeats = pc.list_value_length(chunk["repeats"]).to_numpy() > 0
        window_counts = np.maximum(np.diff(offsets) - window + 1, 0) * has_repeats
        starts = ranges(offsets[:-1], window_counts)
        hashes = np.split(
            SpanHasher(words).hashes(starts, starts + window), np.cumsum(window_counts)
        )

        keep_mask = np.ones(len(words), bool)
        intervals = [[] for _ in range(len(chunk))]
        for row in np.flatnonzero(window_counts):
            intervals[row] = merge_windows(
                np.flatnonzero(_isin_sorted(hashes[row], repeated_hashes[row])), window
            )
            for start, stop in intervals[row]:
                keep_mask[offsets[row] + start : offsets[row] + stop] = False
        output_offsets = lengths_to_offsets(keep_mask)[offsets]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.binary_join(
                    to_list_array(words.filter(keep_mask), output_offsets),
                    pa.scalar(" ", words.type),
                ),
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets) - np.diff(output_offsets),
                "removed": pa.array(
                    intervals,
                    pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
                ),
            }
        )


def _isin_sorted(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    members = np.sort(members)
    return members.take(members.searchsorted(values), mode="clip") == values
