"""Helpers for reading corpus tables, selecting their columns and keying their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    xxhash64,
)

from episeries.runtime.sizing import estimated_bytes, is_scan
from episeries.runtime.workspace import materialize
from episeries.sources.tables import table_path

# The input columns that operators read, and the types they are cast to.
COLUMN_TYPES = {
    "doc_id": "bigint",
    "item_id": "bigint",
    "page_id": "bigint",
    "conv_id": "bigint",
    "turn": "bigint",
    "quality": "int",
    "text": "string",
    "lang": "string",
    "source": "string",
    "role": "string",
    "url": "string",
    "html": "string",
    "bad": "boolean",
    "ids": "binary",
}

# Join key that works even if doc_id is null or duplicated. Rows with the same id and text share a key and a result.
ROW_KEY = ["row_id", "row_text"]

# Results up to this stored size (at most two million rows) are broadcast regardless of the session's broadcast
# threshold, because the alternative is to shuffle the whole corpus.
BROADCAST_BYTES = 16 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def alias_columns_by_position(rows: DataFrame, *names: str) -> DataFrame:
    """Rename all columns by position to avoid name collisions, then append the named ones, cast to ``COLUMN_TYPES``."""
    if missing := [name for name in names if name not in rows.columns]:
        raise ValueError(
            f"Missing {', '.join(missing)} among the columns {', '.join(rows.columns)}."
        )
    typed_cols = (
        col(f"_c{rows.columns.index(name)}").cast(COLUMN_TYPES[name]).alias(name)
        for name in names
    )
    return rows.toDF(*(f"_c{index}" for index in range(len(rows.columns)))).select(
        "*", *typed_cols
    )


def restored(
    rows: DataFrame, original_df: DataFrame, **replacements: Column
) -> DataFrame:
    """Undo ``alias_columns_by_position``, casting any ``replacements`` to their column types in ``original_df``."""
    columns = [col(f"_c{index}") for index in range(len(original_df.columns))]
    for name, value in replacements.items():
        index = original_df.columns.index(name)
        columns[index] = value.cast(original_df.schema[index].dataType)
    return rows.select(*columns).toDF(*original_df.columns)


def select_by_name(rows: DataFrame, *names: str) -> DataFrame:
    """Select and cast the named columns, regardless of how the other columns are named."""
    return alias_columns_by_position(rows, *names).select(*names)


def replace_invalid_utf8(rows: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 in ``text`` with U+FFFD. Spark allows it in strings, but Python cannot decode it."""
    return rows.withColumn("text", make_valid_utf8("text"))


def with_row_key(docs: DataFrame, *also: Column) -> DataFrame:
    """Add the ``ROW_KEY`` columns, derived from the id, the text and any columns in ``also`` that affect the result."""
    row_hash = xxhash64(isnull("doc_id"), isnull("text"), "text", *also)
    return docs.withColumns(
        {"row_id": coalesce("doc_id", lit(0)), "row_text": row_hash}
    )


def join_document_results(
    keyed_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join results for a subset of documents, unique by ``ROW_KEY``, back to the full corpus.

    The results are materialized first so that their size is known. Above ``BROADCAST_BYTES`` this falls back to a
    shuffle join, in which Spark splits any partition skewed by duplicate rows.
    """
    lookup_df = (
        results_df if is_scan(results_df) else materialize(results_df, "findings")
    )
    return keyed_df.join(
        (
            broadcast(lookup_df)
            if estimated_bytes(lookup_df) <= BROADCAST_BYTES
            else lookup_df
        ),
        ROW_KEY,
        how,
    )
