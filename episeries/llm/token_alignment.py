"""Align two tokenizations of a corpus to learn which token ids of one tokenizer correspond to which of the other.

A text is split into *groups* at the byte offsets where both an A token and a B token end, and each A token is *linked*
to every B token in its group. Documents are deduplicated by full text, so each distinct text is tokenized and aligned
once. Its id pairs are weighted by its number of copies, and its metrics are joined back to the document ids.
Duplicates are combined before the shuffle, so even a text that makes up a third of the corpus causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    sha2,
)

from episeries.llm.execution import map_batches, materialize_if_needed
from episeries.llm.kernels import Batches, to_list_array, iter_chunks, ranges, iter_runs
from episeries.llm.tables import select_by_name
from episeries.llm.token_groups import TokenGroups, TokenizerPair, shared_pair
from episeries.llm.token_ids import broadcast_vocabulary, read_vocabulary
from episeries.operators.joins import join_materialized_lookup
from episeries.runtime.workspace import materialize

# Broadcast the pair counts up to this many id pairs (about 50 MB). Above it, use a shuffle join with hot keys salted.
BROADCAST_PAIRS = 1_000_000

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# Each distinct word is encoded once per chunk of this many bytes. Links are then counted in batches of this many words.
_CHUNK_BYTES = 8 * 1024 * 1024
_WORDS_AT_ONCE = 100_000

_ALIGNED = (
    "digest string, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "a_id array<int>, b_id array<int>, repeats array<int>"
)


@dataclass(frozen=True)
class AlignmentResult:
    """The output of ``align_tokenizers``.

    Attributes:
        pairs: One row per linked ``a_id`` and ``b_id``, with ``n_documents`` (the number of documents that link them)
            and ``is_best`` (true if no pair with that ``a_id`` has a higher count).
        documents: One row per input row, with its ``doc_id``, its token, group and link counts (``n_a``, ``n_b``,
            ``n_groups``, ``n_links``), ``n_best`` (the number of links whose pair is best), ``count_sum`` (the sum of
            ``n_documents`` over its links) and its ``groups`` of ids, serialized as ``a1,a2|b1;a3|b2,b3``.
    """

    pairs: DataFrame
    documents: DataFrame


def align_tokenizers(
    docs: DataFrame,
    byte_tokenizer: str,
    piece_model: str,
    keep_groups_as: Callable[[Column], Column] = lambda groups: groups,
) -> AlignmentResult:
    """Align full texts, given the paths of a byte-level tokenizer (A) and a SentencePiece model (B).

    Both encode the text with a leading space and treat special token strings as plain text. The serialized groups are
    several times longer than the text, so ``keep_groups_as`` can reduce them (e.g. to a hash) before they are stored.

    A text gets no tokens, zero metrics and null ``groups`` if it is null, empty or invalid UTF-8, or if it does not
    round-trip byte for byte through both tokenizers. Tied pairs are all marked best. Every row counts as a document,
    even if its id is null or duplicated. Other columns are ignored, and empty input gives empty results.
    """
    spark = docs.sparkSession
    docs_df = materialize_if_needed(select_by_name(docs, "doc_id", "text"))
    digest = sha2("text", 256).alias("digest")
    distinct_texts_df = (
        docs_df.filter("text != '' and is_valid_utf8(text)")
        .groupBy("text")
        .agg(count("*").alias("copies"))
    )
    aligned_df = map_batches(
        distinct_texts_df.select(digest, "copies", "text"),
        _align_texts,
        _ALIGNED,
        byte_definition=broadcast_vocabulary(spark, byte_tokenizer),
        piece_model=spark.sparkContext.broadcast(read_vocabulary(spark, piece_model)),
    )
    derived_cols = {
        "groups": keep_groups_as(col("groups")),
        "text_id": monotonically_increasing_id(),
    }
    aligned_df = materialize(aligned_df.withColumns(derived_cols), "aligned-texts")

    links_df = aligned_df.select(
        "text_id", "copies", inline(arrays_zip("a_id", "b_id", "repeats"))
    )
    pairs_df = _count_pairs(links_df)
    metrics_df = aligned_df.drop("a_id", "b_id", "repeats").join(
        _compute_link_scores(links_df, pairs_df), "text_id"
    )
    digests_df = materialize(docs_df.select("doc_id", digest), "digests")
    joined_df = join_materialized_lookup(
        digests_df, materialize(metrics_df, "measures"), "digest"
    )
    return AlignmentResult(
        pairs_df, joined_df.select("doc_id", *MEASURES, "groups").fillna(0, MEASURES)
    )


def _count_pairs(links_df: DataFrame) -> DataFrame:
    counts_df = materialize(
        links_df.groupBy("a_id", "b_id").agg(F.sum("copies").alias("n_documents")),
        "pairs",
    )
    max_counts_df = materialize(
        counts_df.groupBy("a_id").agg(F.max("n_documents").alias("highest")), "pairs"
    )
    pairs_df = join_materialized_lookup(counts_df, max_counts_df, "a_id").selectExpr(
        *counts_df.columns, "n_documents = highest as is_best"
    )
    return materialize(pairs_df, "pairs")


def _compute_link_scores(links_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    join_keys = ["a_id", "b_id"]
    can_broadcast = pairs_df.count() <= BROADCAST_PAIRS
    joined_df = (
        links_df.join(broadcast(pairs_df), join_keys)
        if can_broadcast
        else join_materialized_lookup(links_df, pairs_df, join_keys)
    )
    return joined_df.groupBy("text_id").agg(
        expr("sum(if(is_best, repeats, 0)) as n_best"),
        expr("sum(repeats * n_documents) as count_sum"),
    )


def _align_texts(
    batches: Batches, byte_definition: Broadcast, piece_model: Broadcast
) -> Iterator[pa.RecordBatch]:
    tokenizers = shared_pair(byte_definition.value, piece_model.value)
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        segments, offsets = tokenizers.segments(chunk["text"])
        dict_array = segments.dictionary_encode()
        groups = tokenizers.align(dict_array.dictionary)
        indices = dict_array.indices.to_numpy()
        for start, stop in iter_runs(offsets[:-1] // _WORDS_AT_ONCE):
            batch_indices = indices[offsets[start] : offsets[stop]]
            batch_offsets = offsets[start : stop + 1] - offsets[start]
            columns = {name: chunk[name][start:stop] for name in ("digest", "copies")}
            columns |= _concatenate_segments(
                groups, batch_indices, batch_offsets, tokenizers
            )
            yield pa.RecordBatch.from_pydict(columns).filter(
                np.minimum.reduceat(groups.is_exact[batch_indices], batch_offsets[:-1])
            )


def _concatenate_segments(
    groups: TokenGroups,
    indices: np.ndarray,
    offsets: np.ndarray,
    tokenizers: TokenizerPair,
) -> dict:
    """Build the output columns, where text ``i`` consists of segments ``indices[offsets[i]:offsets[i + 1]]`` of ``groups``."""
    counts = np.add.reduceat(groups.counts[:, indices], offsets[:-1], axis=1)
    serialized = pc.binary_join(
        to_list_array(groups.written.take(indices), offsets), ""
    )

    n_links = groups.counts[-1]
    text_keys = np.arange(len(offsets)) * tokenizers.pair_count
    links = groups.links[
        ranges((np.cumsum(n_links) - n_links)[indices], n_links[indices])
    ]
    unique_keys, repeats = np.unique(
        links + np.repeat(text_keys[:-1], counts[-1]), return_counts=True
    )
    a_id, b_id = np.divmod(unique_keys % tokenizers.pair_count, tokenizers.b_size)
    list_columns = {"a_id": a_id, "b_id": b_id, "repeats": repeats}
    list_offsets = np.searchsorted(unique_keys, text_keys)
    return {
        **dict(zip(MEASURES, counts)),
        "groups": pc.ascii_rtrim(serialized, ";"),
        **{
            name: to_list_array(values.astype(np.int32), list_offsets)
            for name, values in list_columns.items()
        },
    }
