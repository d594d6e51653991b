"""Store a corpus as a single stream of token ids, in files of patched frame-of-reference blocks (see ``pfor``).

The output directory has two parts:

- ``segments``: the data files, range-partitioned by ``doc_id``. A segment holds a few hundred consecutive documents:
  their ids and lengths, their token blocks, and an index of block offsets. Parquet is used as an uncompressed
  container, so that Spark can commit the files safely on any storage system and skip those a read does not need.
- ``manifest``: the offset of each file in the stream. It is written last and marks the directory as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from episeries.llm import pfor
from episeries.llm.execution import map_batches, materialize_if_needed
from episeries.llm.kernels import Batches, lengths_to_offsets, iter_chunks, iter_runs
from episeries.llm.tables import select_by_name, replace_invalid_utf8
from episeries.llm.text_encoder import CHUNK_BYTES, shared_encoder
from episeries.llm.token_ids import broadcast_vocabulary, pack_ids
from episeries.operators.joins import join_materialized_lookup
from episeries.runtime.sizing import shuffle_partitions
from episeries.runtime.workspace import releasing_shuffles

SEGMENT_TOKENS = 2**18

_SEGMENTS_SCHEMA = (
    "file int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block_starts binary, blocks binary"
)
_MANIFEST_SCHEMA = "file int, file_start bigint, file_tokens bigint"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, percentile: float = 90
) -> None:
    """Encode full texts with a ``tokenizers`` file, append ``end_id`` to each, and write them in ``doc_id`` order.

    ``path`` must not already exist. Each block's bit width is chosen to fit ``percentile`` percent of its values. A
    null or empty text is encoded as just ``end_id``. Every row is written: null ids sort last, and duplicate ids are
    ordered by a hash of their text. Other columns are ignored, and empty input gives a directory with no tokens.
    """
    if not (0 <= end_id < 2**32 and 0 <= percentile <= 100):
        raise ValueError(
            "end_id must fit 32 unsigned bits, and percentile lie between 0 and 100."
        )
    spark = docs.sparkSession
    sort_keys = (asc_nulls_last("doc_id"), "tie")
    texts_df = materialize_if_needed(select_by_name(docs, "doc_id", "text")).withColumn(
        "tie", xxhash64("text")
    )
    sorted_df = texts_df.repartitionByRange(
        shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    segments_df = map_batches(
        replace_invalid_utf8(sorted_df).select(
            spark_partition_id().alias("file"), "doc_id", "text"
        ),
        _encode_segments,
        _SEGMENTS_SCHEMA,
        vocabulary=broadcast_vocabulary(spark, tokenizer_path),
        end_id=end_id,
        percentile=percentile,
    )
    with releasing_shuffles(spark):
        segments_df.write.option("parquet.enable.dictionary", False).parquet(
            f"{path}/segments", compression="none"
        )

    file_sizes_df = (
        _read_segments(spark, path)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("file_tokens"))
    )
    # An unpartitioned window is safe here because there is only one row per file.
    file_start = F.sum("file_tokens").over(Window.orderBy("file")) - col("file_tokens")
    file_sizes_df.select(
        "file", file_start.alias("file_start"), "file_tokens"
    ).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its offset in the stream) and ``ids``, including the end id."""
    segments_df = _with_global_offsets(
        _read_segments(spark, path), _read_manifest(spark, path)
    )
    return map_batches(
        segments_df, _unpack_documents, "doc_id bigint, start bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping segment.

    Files outside the range are skipped, and only the blocks within it are decoded.
    """
    manifest_df = _read_manifest(spark, path)
    overlapping_files_df = manifest_df.filter(
        (col("file_start") < stop) & (col("file_start") + col("file_tokens") > start)
    )
    first_file, last_file = overlapping_files_df.agg(
        F.min("file"), F.max("file")
    ).first()
    segments_df = _with_global_offsets(
        _read_segments(spark, path).filter(
            col("file").between(lit(first_file), lit(last_file))
        ),
        manifest_df,
    )
    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    return map_batches(
        segments_df.filter(overlaps_range),
        _unpack_token_range,
        "start bigint, ids binary",
        start=start,
        stop=stop,
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def _with_global_offsets(segments_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    return join_materialized_lookup(
        segments_df, manifest_df, "file", "inner"
    ).withColumn("start", col("file_start") + col("offset"))


def _encode_segments(
    batches: Batches, vocabulary: Broadcast, end_id: int, percentile: float
) -> Iterator[pa.RecordBatch]:
    segment_offset = 0
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        ids, doc_offsets = shared_encoder(vocabulary.value).encode(chunk["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id)
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        for start, stop in iter_runs(doc_offsets[:-1] // SEGMENT_TOKENS):
            tokens = ids[doc_offsets[start] : doc_offsets[stop]]
            blocks, block_starts = pfor.pack(tokens, percentile)
            yield pa.record_batch(
                {
                    "file": chunk["file"][:1],
                    "offset": [segment_offset],
                    "n_tokens": [len(tokens)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, stop - start], chunk["doc_id"][start:stop]
                    ),
                    "lengths": [np.diff(doc_offsets[start : stop + 1])],
                    "block_starts": [block_starts.astype("<u4").tobytes()],
                    "blocks": [blocks],
                }
            )
            segment_offset += len(tokens)


def _iter_segments(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            [segment] = batch.slice(row_index, 1).to_pylist()
            yield segment | {
                "block_starts": np.frombuffer(segment["block_starts"], "<u4").astype(
                    np.int64
                )
            }


def _unpack_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
    for segment in _iter_segments(batches):
        doc_offsets = lengths_to_offsets(np.array(segment["lengths"]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + doc_offsets[:-1],
                "ids": pack_ids(
                    pfor.unpack(segment["blocks"], segment["block_starts"]), doc_offsets
                ),
            }
        )


def _unpack_token_range(
    batches: Batches, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for segment in _iter_segments(batches):
        local_start = max(start - segment["start"], 0)
        local_stop = min(stop - segment["start"], segment["n_tokens"])
        ids = pfor.unpack_range(
            segment["blocks"], segment["block_starts"], local_start, local_stop
        )
        yield pa.record_batch(
            {
                "start": [segment["start"] + local_start],
                "ids": pack_ids(ids, np.array([0, len(ids)])),
            }
        )
