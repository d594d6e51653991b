"""Test substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import random

import pytest

from episeries.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def sliding_windows(content: str | None) -> list[str]:
        words = split_words(content)
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_id: dict[str, int] = {}
    for doc_id, content in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id |= dict.fromkeys(sliding_windows(content), doc_id)
    expected = []
    for doc_id, content in rows:
        starts = [
            n
            for n, passage in enumerate(sliding_windows(content))
            if doc_id is not None and min_doc_id[passage] < doc_id
        ]
        removed_positions = {start + n for start in starts for n in range(window)}
        remaining_words = [
            word
            for n, word in enumerate(split_words(content))
            if n not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                " ".join(remaining_words),
                len(remaining_words) + len(removed_positions),
                len(removed_positions),
            )
        )
    return expected


@pytest.mark.parametrize(("window", "passes"), [(1, 1), (7, 3)])
def test_matches_brute_force_on_small_vocabulary(window, passes):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("aAb", k=rng.randrange(60))))
        for n in rng.sample(range(-50, 50), 80)
    ]
    assert_rows_equal(
        remove_repeated_passages(make_documents_df(rows), window, passes).drop(
            "removed"
        ),
        brute_force_substring_dedup(rows, window),
    )


def test_matches_brute_force_on_edge_cases():
    passage, other_passage = text(1, 50), text(2, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (10, f"{passage} x {passage}"),
        (10, f"y {passage}"),
    ]
    rows += [
        (11, passage.replace(" ", "\n\t")),
        (12, text(1, 49)),
        (13, passage.upper()),
        *[(14, other_passage)] * 2,
    ]
    rows += [
        (2**63 - 1, f"{text(3, 100_000)} {passage}"),
        (15, f"a {other_passage}"),
        (15, f"{passage} b"),
        (-(2**63), other_passage),
    ]
    result = remove_repeated_passages(with_conflicting_columns(make_documents_df(rows)))
    assert_rows_equal(result.drop("removed"), brute_force_substring_dedup(rows, 50))


def test_merges_overlapping_and_adjacent_windows_into_one_interval():
    result = remove_repeated_passages(
        make_documents_df([(1, "a b c d"), (2, "x y z"), (3, "a b c d x y z - a b c")]),
        window=3,
    )
    assert result.filter("doc_id = 3").first().removed == [(0, 7), (8, 11)]
