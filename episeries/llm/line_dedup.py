"""Incremental, reversible deduplication of lines shared by many documents, such as menus and licence notices.

A ``LineIndex`` stores exact reference counts of lines, and sharded cuckoo filters of the frequent ones. Documents
can be inserted and deleted without reading any other document's text, and a deletion leaves the index as if those
documents had never been inserted. The filters let a task rule out nearly all of its lines locally; filter hits
are then verified against the exact counts.

A line's *key* is the 128-bit digest of the line after ASCII whitespace trimming and ASCII lowercasing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    split,
    transform,
    when,
)

from episeries.llm import cuckoo
from episeries.llm.execution import (
    map_batches,
    materialize_if_needed,
    distribute_library,
)
from episeries.llm.expressions import index_range, let, null_to_empty
from episeries.llm.kernels import Batches, iter_chunks, digests, iter_runs
from episeries.llm.tables import (
    ROW_KEY,
    alias_columns_by_position,
    join_document_results,
    select_by_name,
    restored,
    with_row_key,
)
from episeries.operators.columns import create_local_df
from episeries.operators.joins import join_materialized_lookup
from episeries.runtime.files import Folder
from episeries.runtime.workspace import materialize

# Filters are broadcast up to this total size. Above it, keys are shuffled to their shards instead.
BROADCAST_BYTES = 64 * 1024 * 1024

_KEY = ["high", "low"]
_FILTERS = "shard bigint, slots binary"
_TABLES = ("holders", "counts", "filters")
_SETTINGS = ("shards", "min_chars", "min_docs")


@dataclass(frozen=True)
class LineIndex:
    """Inverted index from line keys to the documents that contain them.

    Only lines with at least ``min_chars`` code points after trimming are indexed. A key is frequent if it occurs
    in at least ``min_docs`` documents.

    ``holders`` has one row per key and document, ``counts`` has each key's ``n_docs`` and largest id (``keeper``),
    and ``filters`` has one row per shard. Every update returns a new index and leaves this one usable.
    """

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_docs: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_chars: int = 40, min_docs: int = 5
    ) -> LineIndex:
        """Index documents. Rows with the same id count as one document, and rows with a null id are skipped."""
        holders = materialize(_build_line_postings(docs, min_chars), "line-holders")
        counts = materialize(_count_docs_per_key(holders), "line-counts")
        return cls(
            holders,
            counts,
            *_build_filters(_filter_frequent_keys(counts, min_docs)),
            min_chars,
            min_docs,
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents. Insertion is idempotent; to replace a document's text, delete it first."""
        new_postings = _build_line_postings(docs, self.min_chars).join(
            self.holders, [*_KEY, "doc_id"], "left_anti"
        )
        new_postings = materialize(new_postings, "line-holders")
        counts = self.counts.unionByName(_count_docs_per_key(new_postings)).groupBy(
            *_KEY
        )
        counts = counts.agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )
        return self._advanced(self.holders.unionByName(new_postings), counts)

    def delete(self, ids: DataFrame) -> LineIndex:
        """Remove the documents whose ``doc_id`` is in ``ids``. Unknown ids are ignored."""
        deleted_ids = materialize(
            select_by_name(ids, "doc_id").distinct(), "deleted-ids"
        )
        affected_keys = materialize(
            self.holders.join(deleted_ids, "doc_id").select(*_KEY).distinct(),
            "touched-lines",
        )
        holders = materialize(
            self.holders.join(deleted_ids, "doc_id", "left_anti"), "line-holders"
        )
        updated_counts = _count_docs_per_key(
            join_materialized_lookup(holders, affected_keys, _KEY, "left_semi")
        )
        return self._advanced(
            holders,
            self.counts.join(affected_keys, _KEY, "left_anti").unionByName(
                updated_counts
            ),
        )

    def save(self, path: str) -> None:
        """Write the index to a new folder. Settings are written last, so a partial write cannot be loaded."""
        folder = Folder(self.counts.sparkSession, path)
        for name in _TABLES:
            getattr(self, name).write.parquet(folder.path_of(name))
        folder.create_json(
            "index.json", {name: getattr(self, name) for name in _SETTINGS}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        folder = Folder(spark, path)
        return cls(
            *(spark.read.parquet(folder.path_of(name)) for name in _TABLES),
            **folder.read_json("index.json"),
        )

    def surplus_lines(self, texts: DataFrame) -> DataFrame:
        """Return the ``dropped`` line numbers of each affected row: frequent lines whose ``keeper`` is another id."""
        frequent_keys = _filter_frequent_keys(self.counts, self.min_docs)
        broadcast_filters = None
        if self.shards * cuckoo.FILTER_BYTES <= BROADCAST_BYTES:
            slots_by_shard = {row.shard: row.slots for row in self.filters.collect()}
            stacked_filters = np.stack(
                [cuckoo.load(slots_by_shard.get(shard)) for shard in range(self.shards)]
            )
            broadcast_filters = texts.sparkSession.sparkContext.broadcast(
                stacked_filters
            )
        lines = materialize(
            _explode_line_keys(with_row_key(texts), self.min_chars, broadcast_filters),
            "lines",
        )
        if broadcast_filters is None:
            frequent_keys = frequent_keys.join(
                self._probed_at_shards(lines.select(*_KEY).distinct()),
                _KEY,
                "left_semi",
            )
        frequent_lines = join_materialized_lookup(
            lines, materialize(frequent_keys, "frequent-lines"), _KEY, "inner"
        )
        duplicate_lines = frequent_lines.filter("doc_id is distinct from keeper")
        return duplicate_lines.groupBy(*ROW_KEY).agg(
            collect_set("line").alias("dropped")
        )

    def _probed_at_shards(self, keys: DataFrame) -> DataFrame:
        keys_and_filters = keys.withColumn("shard", _shard_id(self.shards)).unionByName(
            self.filters, allowMissingColumns=True
        )
        sorted_by_shard = keys_and_filters.repartition("shard").sortWithinPartitions(
            "shard", isnull("slots")
        )
        return map_batches(
            sorted_by_shard, _probe_shard_filters, "high bigint, low bigint"
        )

    def _advanced(self, holders: DataFrame, counts: DataFrame) -> LineIndex:
        """Return a new index with the given tables. Only keys that crossed ``min_docs`` enter or leave the filters."""
        counts = materialize(counts, "line-counts")
        old_frequent = _filter_frequent_keys(self.counts, self.min_docs)
        new_frequent = _filter_frequent_keys(counts, self.min_docs)
        filters, shards = None, self.shards
        if new_frequent.count() <= shards * cuckoo.CAPACITY:
            deltas = new_frequent.select(*_KEY, lit(1).alias("change")).union(
                old_frequent.select(*_KEY, lit(-1))
            )
            changes = (
                deltas.groupBy(*_KEY)
                .agg(F.sum("change").alias("change"))
                .filter("change != 0")
            )
            filters = _update_filters(self.filters, changes, shards)
        if filters is None:
            filters, shards = _build_filters(new_frequent)
        return replace(
            self, holders=holders, counts=counts, filters=filters, shards=shards
        )


def dedup_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """Drop each frequent line from all documents except the one with the largest ``doc_id`` that contains it.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining lines, joined by newlines), ``n_lines``
    before dropping and ``n_dropped``. If ``index`` is omitted, one is built from ``docs`` with default settings.

    A null or empty text counts as one empty line and is returned empty, as is a text whose lines are all dropped.
    Long texts are processed in full. Rows with the same id count as one document, and each is cleaned. A row with
    a null id is excluded from the counts and has all frequent lines dropped. Other columns are ignored, and empty
    input gives an empty result.
    """
    n_lines = regexp_count(null_to_empty("text"), lit("\n")) + 1
    return _remove_duplicate_lines(
        select_by_name(docs, "doc_id", "text"), index
    ).select(
        "doc_id",
        null_to_empty("kept").alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
    )


def drop_frequent_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """Clean ``text`` as ``dedup_lines`` does, preserving all rows and columns. A null text stays null.

    If there is an ``n_chars`` column, it is recomputed for rows that had lines dropped.
    """
    cleaned = _remove_duplicate_lines(
        alias_columns_by_position(docs, "doc_id", "text"), index
    )
    updated_columns = {"text": col("kept")}
    if "n_chars" in docs.columns:
        original_n_chars = col(
            alias_columns_by_position(docs).columns[docs.columns.index("n_chars")]
        )
        updated_columns["n_chars"] = when(
            isnull("dropped"), original_n_chars
        ).otherwise(length("kept"))
    return restored(cleaned, docs, **updated_columns)


def _remove_duplicate_lines(rows: DataFrame, index: LineIndex | None) -> DataFrame:
    """Add the ``dropped`` line numbers (null if there are none) and the cleaned text, ``kept``, to each row."""

    def join_remaining_lines(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(index_range(size(lines)), "dropped"), lambda i: lines[i]
            ),
            "\n",
        )

    texts = materialize_if_needed(rows.select("doc_id", "text"))
    with_dropped = join_document_results(
        with_row_key(rows), (index or LineIndex.build(texts)).surplus_lines(texts)
    )
    cleaned_text = when(isnull("dropped"), col("text")).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )
    return with_dropped.withColumn("kept", cleaned_text)


def _build_line_postings(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = select_by_name(docs, "doc_id", "text").filter(isnotnull("doc_id"))
    return _explode_line_keys(texts, min_chars).select(*_KEY, "doc_id").distinct()


def _count_docs_per_key(holders: DataFrame) -> DataFrame:
    return holders.groupBy(*_KEY).agg(
        count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )


def _filter_frequent_keys(counts: DataFrame, min_docs: int) -> DataFrame:
    return counts.filter(col("n_docs") >= min_docs).select(*_KEY, "keeper")


def _shard_id(shards: int) -> Column:
    return pmod("high", lit(shards))


def _build_filters(frequent_keys: DataFrame) -> tuple[DataFrame, int]:
    """Build filters with capacity for twice the given keys, and return them with the shard count."""
    shards = max(1, math.ceil(2 * frequent_keys.count() / cuckoo.CAPACITY))
    inserts = frequent_keys.select(*_KEY, lit(1).alias("change"))
    empty_filters = create_local_df(frequent_keys.sparkSession, _FILTERS)
    while (filters := _update_filters(empty_filters, inserts, shards)) is None:
        shards *= 2
    return filters, shards


def _update_filters(
    filters: DataFrame, changes: DataFrame, shards: int
) -> DataFrame | None:
    """Insert keys with a positive ``change`` and delete the others. Return the new filters, or None on overflow."""
    distribute_library(filters.sparkSession)
    by_shard = (
        changes.withColumn("shard", _shard_id(shards))
        .groupBy("shard")
        .cogroup(filters.groupBy("shard"))
    )
    updated_filters = materialize(
        by_shard.applyInArrow(_update_shard_filter, _FILTERS), "line-filters"
    )
    return (
        updated_filters if updated_filters.filter(isnull("slots")).isEmpty() else None
    )


def _update_shard_filter(
    shard: tuple[pa.Scalar], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    shard_filter = cuckoo.load(*stored["slots"].to_pylist())
    changes = changes.sort_by("low")
    keys = changes["low"].to_numpy()
    is_insert = changes["change"].to_numpy() > 0
    cuckoo.delete(shard_filter, keys[~is_insert])
    try:
        cuckoo.insert(shard_filter, keys[is_insert])
        slots = shard_filter.tobytes()
    except cuckoo.FilterFullError:
        slots = None
    return pa.table(
        {"shard": pa.array(shard, pa.int64()), "slots": pa.array([slots], pa.binary())}
    )


def _explode_line_keys(
    texts: DataFrame, min_chars: int, filters: Broadcast | None = None
) -> DataFrame:
    """Explode ``text`` into the line number and key of each line that meets ``min_chars`` and passes ``filters``."""
    schema = f"{texts.drop('text').schema.toDDL()}, line int, high bigint, low bigint"
    return map_batches(
        texts, _compute_line_keys, schema, min_chars=min_chars, filters=filters
    )


def _compute_line_keys(
    batches: Batches, min_chars: int, filters: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"].fill_null("")), "\n")
        normalized_lines = pc.ascii_trim_whitespace(lines.flatten())
        line_indices = np.flatnonzero(
            pc.utf8_length(normalized_lines).to_numpy() >= min_chars
        )
        high, low = digests(normalized_lines.take(line_indices)).T
        if filters is not None:
            in_filter = cuckoo.contains(filters.value, high % len(filters.value), low)
            line_indices = line_indices[in_filter]
            high = high[in_filter]
            low = low[in_filter]
        row_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
        line_columns = {
            "line": (line_indices - lines.offsets.to_numpy()[row_indices]).astype(
                np.int32
            ),
            "high": high,
            "low": low,
        }
        yield pa.record_batch(
            {
                name: chunk[name].take(row_indices)
                for name in chunk.schema.names
                if name != "text"
            }
            | line_columns
        )


def _probe_shard_filters(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the keys that pass their shard's filter. Each filter row must immediately precede its shard's keys."""
    current_shard, shard_filter = None, None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, stop in iter_runs(shard_ids):
            if shard_ids[start] != current_shard:
                current_shard = shard_ids[start]
                shard_filter = cuckoo.load(batch["slots"][start].as_py())
            keys = batch.slice(start, stop - start).select(_KEY).drop_null()
            yield keys.filter(
                cuckoo.contains(shard_filter[None], 0, keys["low"].to_numpy())
            )
