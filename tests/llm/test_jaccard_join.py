"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from episeries.llm import jaccard_join, tables
from episeries.llm.components import connected_components
from episeries.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_words,
    text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, make_df, collect_sorted


def brute_force_jaccard_join(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    for _, content in rows:
        words = split_words(ascii_lower(content))
        shingle_sets.append(
            {
                tuple(words[n : n + shingle_size])
                for n in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    min_ids = (
        min((rows[n][0] for n in group if rows[n][0] is not None), default=None)
        for group in groups
    )
    return [
        (row[0], len(shingles), min_id, len(group))
        for row, shingles, min_id, group in zip(rows, shingle_sets, min_ids, groups)
    ]


def make_near_duplicate_groups(
    group_specs: list[tuple[int, int]], most_edits: int
) -> list[tuple]:
    """Generate one group of texts per (word count, group size), a few edits apart so many pairs are near a threshold."""
    rng, texts = random.Random(7), []
    for seed, (length, group_size) in enumerate(group_specs):
        group = [generate_words(seed, length)]
        while len(group) < group_size:
            words = list(rng.choice(group[:6]))
            for _ in range(rng.randint(0, most_edits)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 1)] = rng.choices(
                    "xyz", k=rng.randint(0, 1)
                )
            group.append(words)
        texts += map(" ".join, group)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(3, 90, None), (5, 80, 0), (1, 60, 10_000), (2, 75, 30)],
)
def test_groups_match_brute_force_for_any_size_boundary(width, percent, boundary):
    rows = make_near_duplicate_groups(
        [(length, 12) for length in (1, 2, 3, 5, 8, 13, 27, 30, 33, 60, 120, 250)],
        most_edits=4,
    )
    expected = brute_force_jaccard_join(rows, width, percent)
    assert len({row[2] for row in expected}) in range(13, 130)
    assert_rows_equal(
        find_near_duplicate_groups(make_documents_df(rows), width, percent, boundary),
        expected,
    )


def test_large_sparse_groups_lose_no_edges_in_long_posting_lists(
    monkeypatch, configure
):
    monkeypatch.setattr(jaccard_join, "SHORT_LIST", 6)
    monkeypatch.setattr(jaccard_join, "_TILE", 16)
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = make_near_duplicate_groups([(90, 150), (40, 60)], most_edits=3)
    assert_rows_equal(
        find_near_duplicate_groups(make_documents_df(rows), 3, 90),
        brute_force_jaccard_join(rows, 3, 90),
    )


def test_handles_edge_case_rows():
    long_text = text(1, 60_000)
    threshold_words = generate_words(2, 12)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[
            (20, long_text),
            (21, f"{long_text} more"),
            (22, f"{long_text[:200_000]} {text(3, 30_000)}"),
        ],
        *[
            (23, " ".join(threshold_words)),
            (24, " ".join(threshold_words[:-1]).upper()),
            (25, "É b"),
            (26, "é B"),
            (27, "É\nB"),
        ],
        *[(30, text(4, 20))] * 3,
        *[
            (30, text(5, 20)),
            (None, text(5, 20)),
            (None, text(6, 20)),
            (None, text(6, 20)),
            (None, None),
        ],
    ]
    result = collect_sorted(
        find_near_duplicate_groups(
            with_conflicting_columns(make_documents_df(rows)), 3, 90
        )
    )
    assert (24, 9, 23, 2) in result
    assert_rows_equal(
        make_df("a bigint, b bigint, c bigint, d bigint", result),
        brute_force_jaccard_join(rows, 3, 90),
    )


def test_keeps_one_row_per_group_and_preserves_schema():
    original = text(1, 200)
    rows = [
        (5, original, "en"),
        (3, f"{original} tail", "en"),
        (3, f"{original} tail", "en"),
        (None, original),
    ]
    rows += [(7, text(2, 200), "fr"), (8, None), (9, "")]
    input_df = with_conflicting_columns(make_documents_df(rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted(row[0] for row in deduplicated_df.collect()) == [3, 7, 8, 9]


def test_size_boundary_depends_on_estimated_cost():
    def compute_boundary(set_specs: list[tuple[int, int, int]]) -> int:
        entries = [
            (n, size, length)
            for n, (size, num_lists, length) in enumerate(set_specs)
            for _ in range(num_lists)
        ]
        return choose_size_boundary(
            make_df("set_id bigint, size bigint, length bigint", entries), 90
        )

    assert 10 < compute_boundary([(10, 3, 16), (500, 50, 2)]) < 500
    assert compute_boundary([(10, 3, 2), (500, 50, 2)]) == 0


def test_connected_components_of_shuffled_chain_and_star():
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((9, leaf) for leaf in range(3, 30)), (50, 50)]
    expected = [*((n, 100) for n in range(101, 140)), *((n, 3) for n in range(4, 30))]
    assert_rows_equal(
        connected_components(make_df("a bigint, b bigint", edges)), expected
    )


def test_rejects_threshold_of_50_percent_or_less():
    with pytest.raises(ValueError, match="above 50"):
        find_near_duplicate_groups(make_documents_df(), percent=50)
