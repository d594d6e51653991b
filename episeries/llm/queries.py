"""Predefined queries that run the corpus operators on the full tables in a data directory.

Each returns one row per input row, with hashes in place of text and token ids so results are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, sha2

from episeries.llm.bpe import encode_documents
from episeries.llm.decontamination import find_contamination
from episeries.llm.expressions import null_to_empty
from episeries.llm.jaccard_join import find_near_duplicate_groups
from episeries.llm.line_dedup import dedup_lines
from episeries.llm.quality_classifier import CompressionClassifier
from episeries.llm.quality_rules import evaluate_quality
from episeries.llm.sharding import ShardLayout, document_size, read_shards, write_shards
from episeries.llm.substring_dedup import remove_repeated_passages
from episeries.llm.tables import select_by_name, read_corpus_table
from episeries.llm.token_alignment import align_tokenizers
from episeries.llm.token_files import read_token_files, write_token_files
from episeries.llm.token_ids import resolve_tokenizer_path
from episeries.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    label_by_content,
)
from episeries.runtime.workspace import new_work_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 90% Jaccard similarity of three-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), width=3, percent=90
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of its token ids and decoded text."""
    encoded = encode_documents(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        decode=True,
    )
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("text", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", _token_count(), *digests)


def packed_token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token files, then read back each document's offset, length and checksum."""
    path = new_work_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", _token_count(), crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's path templates.

    The templates are learned from page labels predicted by a quality classifier fitted on the labelled documents.
    """
    classifier = CompressionClassifier.fit(
        _read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return filter_urls(
        label_by_content(read_corpus_table(spark, data_dir, "pages"), classifier),
        URL_RULES,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source thresholds."""
    return evaluate_quality(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A third of the labels are held out for evaluation."""
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1, lit(False)
    )
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = CompressionClassifier.fit(
        docs, select_by_name(labels, "doc_id", "quality").filter(~is_held_out)
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "margin",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and return each document's line counts and text hash."""
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", _kept_text_digest()
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents, and return each document's word counts and text hash."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", _kept_text_digest())


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how common the links are in the corpus."""
    tokenizer_paths = resolve_tokenizer_path(BYTE_TOKENIZER), resolve_tokenizer_path(
        PIECE_TOKENIZER
    )
    aligned = align_tokenizers(
        _read_documents(spark, data_dir),
        *tokenizer_paths,
        keep_groups_as=lambda groups: sha2(groups, 256),
    )
    return aligned.documents.fillna("", ["groups"]).withColumnRenamed(
        "groups", "groups_sha256"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 16 shards clustered by language, source and length, then read back their assignments."""
    path = new_work_path(spark, "shards")
    layout = ShardLayout(shards=16)
    write_shards(_read_documents(spark, data_dir), path, layout)
    return read_shards(spark, path).select(
        "doc_id",
        document_size("text").alias("size"),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        lit(layout.law).alias("law"),
        "shard",
        "slot",
        # Adding a shard shifts every range boundary on the curve, so no assignment is guaranteed for that case.
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _token_count() -> Column:
    return expr("octet_length(ids) div 4 as n_tokens")


def _kept_text_digest() -> Column:
    return sha2("text", 256).alias("kept_sha256")
