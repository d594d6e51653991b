"""End-to-end tests for the corpus pipeline. All documents are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import reference_token_ids
from tests.support import assert_rows_equal, make_df

NOTICE = "All rights reserved by the publisher of these pages."
ITEM = text(99, 20)


def make_corpus_dir(data_dir: Path, rows: list[tuple]) -> str:
    make_documents_df(rows).selectExpr("*", "1 as kept", "'x' as row_id").write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df("item_id bigint, text string", [(1, ITEM)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_docs = {n: text(n, 120) for n in range(10, 30)} | {
        None: text(30, 120),
        31: text(31, 50_000),
    }
    docs_with_notice = {n: f"{clean_docs[n]}\n{NOTICE}" for n in range(10, 15)}
    rows = [
        *(clean_docs | docs_with_notice).items(),
        *enumerate(EDGE_CASE_TEXTS),
        (20, clean_docs[20]),
    ]
    rows += [
        (40, "### ".join(generate_words(40, 120))),
        (41, f"{clean_docs[21]} again"),
        (42, f"{text(42, 100)} {ITEM}"),
    ]
    expected = {
        doc_id: reference_token_ids(content)
        for doc_id, content in (clean_docs | {14: docs_with_notice[14]}).items()
    }
    corpus_pipeline.main([make_corpus_dir(tmp_path, rows), str(tmp_path / "tokens")])
    result = spark.read.parquet(str(tmp_path / "tokens"))
    assert_rows_equal(
        result, [(doc_id, len(ids) // 4, ids) for doc_id, ids in expected.items()]
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, [1, 1, 2, None]),
        (corpus_pipeline.remove_boilerplate, [1, 1, 2, 3, 4, 5, None, None]),
        (corpus_pipeline.remove_near_duplicates, [1, 2, 3, 4, 5, None]),
        (corpus_pipeline.remove_benchmark_leaks, [1, 1, 3, 4, 5, None, None]),
        (corpus_pipeline.tokenize, [1, 1, 2, 3, 4, 5, None, None]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, kept):
    documents_df = make_documents_df(
        [
            *[(1, text(1, 60))] * 2,
            (None, text(1, 60)),
            (2, f"{text(2, 30_000)} {ITEM}"),
            (3, ""),
            (4,),
            (),
        ]
    )
    # This last text is deliberately invalid UTF-8.
    documents_df = documents_df.union(
        make_documents_df([(5,)]).withColumn("text", lit(b"cut \xc3").cast("string"))
    )
    input_df = with_conflicting_columns(documents_df).withColumn("nothing", lit(None))
    result = stage(spark, input_df, make_corpus_dir(tmp_path, []))
    assert result.dtypes == input_df.dtypes or stage is corpus_pipeline.tokenize
    assert_rows_equal(result.select("doc_id"), [(doc_id,) for doc_id in kept])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, tmp_path, stage):
    result = stage(spark, make_documents_df(), make_corpus_dir(tmp_path, []))
    assert result.collect() == []
    assert (
        result.dtypes == make_documents_df().dtypes or stage is corpus_pipeline.tokenize
    )
