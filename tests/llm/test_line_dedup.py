"""Tests for line deduplication and index inserts and deletes, against a brute-force count. All lines are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from episeries.llm import cuckoo, line_dedup, tables
from episeries.llm.line_dedup import LineIndex, dedup_lines, drop_frequent_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_sorted

BOILERPLATE_LINE = "Home | Products | Pricing | About us | Contact"


def brute_force_line_dedup(
    rows: list[tuple], indexed_rows: list[tuple] | None = None
) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, content in rows if indexed_rows is None else indexed_rows:
        for line in (content or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    retained_id_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    expected = []
    for doc_id, content in rows:
        lines = (content or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if retained_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return expected


def make_overlapping_documents(doc_ids: range) -> list[tuple]:
    return [
        (
            n,
            "\n".join(
                text(seed, 10) for seed in random.Random(n).choices(range(30), k=5)
            ),
        )
        for n in doc_ids
    ]


def get_fingerprints(index: LineIndex) -> list[int]:
    return sorted(
        value
        for _, slots in collect_sorted(index.filters)
        for value in cuckoo.load(slots).flat
        if value
    )


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, cuckoo.CAPACITY + 100_000)
    stored_keys = keys[: cuckoo.CAPACITY]
    absent_keys = keys[cuckoo.CAPACITY :]
    table = cuckoo.load()
    cuckoo.insert(table, stored_keys)
    assert cuckoo.contains(table[None], 0, absent_keys).sum() < 30
    cuckoo.delete(table, stored_keys[::2])
    assert cuckoo.contains(table[None], 0, stored_keys[1::2]).all()
    cuckoo.delete(table, stored_keys[1::2])
    assert not table.any()
    with pytest.raises(cuckoo.FilterFullError):
        cuckoo.insert(table, keys)


def test_handles_edge_case_rows():
    min_length_line = "é" * 40
    too_short_line = "é" * 39
    line_in_four_docs = text(1, 10)
    case_variants = enumerate(
        [
            BOILERPLATE_LINE,
            BOILERPLATE_LINE.upper(),
            BOILERPLATE_LINE,
            BOILERPLATE_LINE.upper(),
            BOILERPLATE_LINE,
        ],
        start=10,
    )
    rows = [
        (
            n,
            f"{min_length_line}\n{too_short_line}\n\n \t{variant}\r\n{BOILERPLATE_LINE}\n",
        )
        for n, variant in case_variants
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (7, BOILERPLATE_LINE),
        (8, f"{BOILERPLATE_LINE}\nown\n" * 20_000),
        (9, "É" * 40),
        (None, BOILERPLATE_LINE),
    ]
    rows += [(n, line_in_four_docs) for n in (20, 21, 22, 23, 23, None)] + [
        (14, f"other\n{BOILERPLATE_LINE}"),
        (7, f"other\n{BOILERPLATE_LINE}"),
    ]
    assert_rows_equal(
        dedup_lines(with_conflicting_columns(make_documents_df(rows))),
        brute_force_line_dedup(rows),
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    first_batch = make_overlapping_documents(range(20))
    second_batch = make_overlapping_documents(range(20, 40))
    original_index = LineIndex.build(make_documents_df(first_batch))
    original_index.insert(make_documents_df(second_batch + first_batch[:3])).save(
        str(tmp_path)
    )
    updated_index = LineIndex.load(spark, str(tmp_path))
    assert_rows_equal(
        dedup_lines(make_documents_df(first_batch + second_batch), updated_index),
        brute_force_line_dedup(first_batch + second_batch),
    )

    reverted_index = updated_index.delete(
        make_df("doc_id bigint", [(n,) for n in (*range(20, 45), None)])
    )
    assert collect_sorted(reverted_index.counts) == collect_sorted(
        original_index.counts
    )
    assert (
        get_fingerprints(reverted_index)
        == get_fingerprints(original_index)
        != get_fingerprints(updated_index)
    )
    assert_rows_equal(
        dedup_lines(make_documents_df(first_batch), reverted_index),
        brute_force_line_dedup(first_batch),
    )


@pytest.mark.parametrize("broadcast_bytes", [line_dedup.BROADCAST_BYTES, -1])
def test_index_adds_shards_and_works_with_or_without_broadcast(
    monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(cuckoo, "CAPACITY", 8)
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", str(broadcast_bytes))
    rows = make_overlapping_documents(range(40))
    index = LineIndex.build(make_documents_df()).insert(make_documents_df(rows))
    assert index.shards > 3
    assert_rows_equal(
        dedup_lines(make_documents_df(rows), index), brute_force_line_dedup(rows)
    )


def test_drop_frequent_lines_preserves_schema_and_updates_n_chars():
    rows = [
        *((n, f"{BOILERPLATE_LINE}\nown", "en", None, 99) for n in range(5)),
        (5, None, None, None, None),
    ]
    input_df = with_conflicting_columns(make_documents_df(rows))
    cleaned_df = drop_frequent_lines(input_df)
    assert cleaned_df.dtypes == input_df.dtypes
    assert sorted(row[:5] for row in cleaned_df.collect()) == [
        *((n, "own", "en", None, 3) for n in range(4)),
        *rows[4:],
    ]
