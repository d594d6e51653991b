"""The ready-made corpus queries on whole tables, each against SQL, a plain reading or held-out labels."""

from __future__ import annotations

import re
import zlib
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, expr

from episeries.llm import queries, queries_sql
from episeries.llm.chat_format import digest_conversations, format_conversations
from episeries.llm.quality_classifier import CompressionClassifier
from episeries.llm.tables import read_corpus_table
from episeries.llm.url_filter import label_by_content
from episeries.runtime.workspace import run_in_parallel
from tests.llm import test_bpe, test_token_files
from tests.llm.support import assert_matches_corpus_sql, sha256
from tests.llm.test_chat_format import digests
from tests.llm.test_quality_rules import reference_base_counts, reference_verdicts
from tests.llm.test_sharding import assert_contiguous
from tests.llm.test_token_alignment import reference_alignment
from tests.llm.test_url_filter import reference_tree_verdicts
from tests.support import assert_rows_equal, read_table_rows, collect_sorted


def texts(data_dir: str) -> list[tuple[int, str]]:
    return sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.similar_documents,
        queries.deduplicated_lines,
        queries.deduplicated_passages,
    ],
)
def test_query_matches_sql(spark, medium_dir, query):
    assert_matches_corpus_sql(
        query(spark, medium_dir),
        getattr(queries_sql, query.__name__.upper()),
        medium_dir,
    )


def test_encoded_documents(spark, medium_dir):
    encoded = [
        (doc_id, test_bpe.reference_token_ids(text), text)
        for doc_id, text in texts(medium_dir)
    ]
    expected = [
        (doc_id, len(ids) // 4, sha256(ids), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert_rows_equal(queries.encoded_documents(spark, medium_dir), expected)


def test_packed_token_stream(spark, medium_dir):
    ids = {
        doc_id: np.array([*test_token_files.library_ids(text), 1], "<u4")
        for doc_id, text in texts(medium_dir)
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(run), zlib.crc32(run))
        for (doc_id, run), start in zip(ids.items(), starts)
    ]
    assert_rows_equal(queries.packed_token_stream(spark, medium_dir), expected)


def test_formatted_conversations_read_back_as_they_were(spark, medium_dir):
    in_order = sorted(
        read_table_rows(medium_dir, "conversations"), key=itemgetter("conv_id", "turn")
    )
    turns = groupby(in_order, itemgetter("conv_id"))
    expected = [
        digests(conv_id, [(row["role"], row["text"]) for row in rows])
        for conv_id, rows in turns
    ]
    result = digest_conversations(
        format_conversations(read_corpus_table(spark, medium_dir, "conversations"))
    )
    assert_rows_equal(result.drop("formatted_chars", "rewrites_history"), expected)
    markers = {
        "system": "<<SYS>>\n\n<</SYS>>\n",
        "user": "[INST]  [/INST]",
        "assistant": " </s>",
    }
    turns = groupby(in_order, itemgetter("conv_id"))
    lengths = [
        (conv_id, 3 + sum(len(markers[row["role"]] + row["text"]) for row in rows))
        for conv_id, rows in turns
    ]
    assert_rows_equal(result.select("conv_id", "formatted_chars"), lengths)


def test_url_verdicts(spark, medium_dir):
    expected = []
    for page in read_table_rows(medium_dir, "pages"):
        host, slash, path = re.split("[?#]", page["url"].split("://", 1)[1])[
            0
        ].partition("/")
        host, path = host.lower(), slash + path
        fitting = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(fitting, key=lambda rule: len(rule.name), default=None)
        expected.append(
            (page["page_id"], host, path, rule and rule.name, rule and rule.verdict)
        )
    pages, *labelled = (
        read_corpus_table(spark, medium_dir, name)
        for name in ("pages", "documents", "labels")
    )
    is_bad = dict(
        collect_sorted(
            label_by_content(pages, CompressionClassifier.fit(*labelled)).drop("url")
        )
    )
    judged = reference_tree_verdicts(
        [
            (*row[1:3], row[4] == "block" if row[4] else is_bad[row[0]])
            for row in expected
        ]
    )
    rows = [
        (*row[:4], row[4] or verdict, *rest)
        for row, (verdict, *rest) in zip(expected, judged)
    ]
    assert_rows_equal(queries.url_verdicts(spark, medium_dir), rows)


def test_quality_verdicts_keep_the_good_and_reject_the_bad(spark, medium_dir):
    judged = queries.quality_verdicts(spark, medium_dir)
    assert_rows_equal(
        judged.select(judged.columns[:7]),
        [(doc_id, *reference_base_counts(text)) for doc_id, text in texts(medium_dir)],
    )
    rows = [tuple(row.values())[:4] for row in read_table_rows(medium_dir, "documents")]
    assert_rows_equal(judged.select("doc_id", "kept"), reference_verdicts(rows))
    labelled = judged.filter("not base_failed").join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    kept = dict(
        collect_sorted(labelled.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_quality_scores_are_accurate_on_labels_that_they_never_saw(
    spark, medium_dir, tmp_path
):
    scored = queries.quality_scores(spark, medium_dir)
    labels = read_corpus_table(spark, medium_dir, "labels")
    rows = collect_sorted(scored)
    assert [row[1] for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, _ in texts(medium_dir)
    ]
    held_out = scored.filter("held_out").join(labels, "doc_id")
    said_good = dict(collect_sorted(held_out.groupBy("quality").avg("predicted")))
    assert said_good[1] > 0.95 and said_good[0] < 0.15

    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    flipped = expr("if(crc32(binary(string(doc_id))) % 3 = 1, 1 - quality, quality)")
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted(queries.quality_scores(spark, str(tmp_path))) == rows


def test_benchmark_leaks_are_the_documents_that_quote_an_item(spark, medium_dir):
    def plain(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [plain(row["text"]) for row in read_table_rows(medium_dir, "benchmark")]
    expected = [
        (doc_id, sum(map(plain(text).__contains__, items)))
        for doc_id, text in texts(medium_dir)
    ]
    assert sum(n_items for _, n_items in expected) > 10
    assert_rows_equal(
        queries.benchmark_leaks(spark, medium_dir).select("doc_id", "n_items"), expected
    )


def test_aligned_tokens(spark, small_dir):
    expected = [
        (*row[:-1], sha256(row[-1])) for row in reference_alignment(texts(small_dir))[1]
    ]
    assert_rows_equal(queries.aligned_tokens(spark, small_dir), expected)


def test_sharded_documents(spark, medium_dir):
    sharded = queries.sharded_documents(spark, medium_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts(medium_dir)
    ]
    assert_rows_equal(sharded.select("doc_id", "size", "text_crc32"), expected)
    counts = assert_contiguous(collect_sorted(sharded.select("shard", "slot")))
    assert (
        sorted(counts) == list(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_empty_tables_give_empty_results(spark, small_dir, tmp_path):
    for name in ("documents", "pages", "labels", "benchmark", "conversations"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )

    def conversations(session, data_dir):
        return digest_conversations(
            format_conversations(read_corpus_table(session, data_dir, "conversations"))
        )

    ready_made = [
        query
        for query in vars(queries).values()
        if getattr(query, "__module__", "") == queries.__name__
    ]
    every = [conversations, *(query for query in ready_made if query.__doc__)]
    assert (
        run_in_parallel(
            spark, lambda query: query(spark, str(tmp_path)).collect(), every
        )
        == [[]] * 12
    )
