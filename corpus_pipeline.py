"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the previous stage's output, and all but the last preserve the document schema. See each
operator's docstring for how it handles nulls, empty texts, duplicate rows and extra columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from episeries.llm.bpe import encode_documents
from episeries.llm.decontamination import drop_contaminated
from episeries.llm.jaccard_join import drop_near_duplicates
from episeries.llm.line_dedup import drop_frequent_lines
from episeries.llm.quality_rules import filter_by_quality
from episeries.llm.queries import BYTE_TOKENIZER
from episeries.llm.tables import read_corpus_table
from episeries.llm.token_ids import resolve_tokenizer_path
from episeries.runtime.workspace import materialize
from episeries.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive or outliers for their language and source."""
    return filter_by_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last of them. No rows are dropped."""
    return drop_frequent_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id in each cluster.

    Rows without words are kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian 32-bit integers) for each row.

    Null and empty texts produce no tokens.
    """
    encoded = encode_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    return encoded.selectExpr("doc_id", "octet_length(ids) div 4 as n_tokens", "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared work directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args(argv)
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
