"""Tests for conversation repair, using an exhaustive edit search as the reference. All chat turns are synthetic."""

from __future__ import annotations

import heapq
import random
import re
from collections.abc import Iterable, Sequence
from itertools import pairwise

import pytest

from episeries.llm.conversation_repair import (
    repair_conversations,
    repaired_turns,
    summarize_repairs,
)
from episeries.llm.survivors import ViterbiDecoder
from episeries.llm.turn_grammar import START, EditCosts, final_transition, turn_moves
from tests.llm.support import sha256, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_sorted

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def find_first_fault(
    role: str, text: str, previous_turns: Sequence[tuple[str, str]]
) -> str | None:
    if not (stripped := text.strip(" \t\n\v\f\r")):
        return "blank"
    if (role, text) in previous_turns:
        return "duplicate"
    return None if stripped[-1] in ".!?" else "truncated"


def find_min_cost_repair(
    turns: Sequence[tuple[str, str]], faults: Sequence[str | None], costs: EditCosts
) -> tuple:
    """Search edit scripts by cost, breaking ties lexicographically, until one yields a well-formed conversation."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, sha256("\n".join(map(":".join, repaired)))
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials[-1:]) in visited
        ):
            continue
        visited.add((position, role_initials[-1:]))
        edits = [
            (costs.insert, "I", position, [(role, "")])
            for role in ("user", "assistant")
        ]
        if position < len(turns):
            edits.append((costs.delete, "D", position + 1, []))
        if position < len(turns) and faults[position] in (None, "truncated"):
            penalty, (role, text) = (
                costs.truncated * bool(faults[position]),
                turns[position],
            )
            edits.append((penalty, "K", position + 1, [(role, text)]))
            edits += [
                (penalty + costs.rerole, "R", position + 1, [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        for edit_cost, edit_code, next_position, added_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + edit_code,
                    next_position,
                    (*repaired, *added_turns),
                ),
            )


def reference_report(rows: Iterable[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Compute the expected repair report from one conversation's (turn, role, text) rows."""
    filled_rows = [(turn, role or "", text or "") for turn, role, text in rows]
    turns = [
        row[1:]
        for row in sorted(
            filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
        )
    ]
    faults = [
        find_first_fault(*turn, turns[:index]) for index, turn in enumerate(turns)
    ]
    turn_numbers = {turn for turn, _, _ in filled_rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (role, _), (next_role, _) in pairwise(turns)
    )
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        *find_min_cost_repair(turns, faults, costs),
    )


def reference_reports(
    rows: Sequence[tuple], costs: EditCosts = EditCosts()
) -> list[tuple]:
    conv_ids = {row[0] for row in rows}
    return [
        (
            conv_id,
            *reference_report([row[1:] for row in rows if row[0] == conv_id], costs),
        )
        for conv_id in conv_ids
    ]


def random_turns(conv_id: int | None, length: int) -> list[tuple]:
    rng = random.Random(str(conv_id))
    roles = [*["user", "assistant"] * 4, "system", "system", "sage", "tool", "", None]

    def random_text() -> str | None:
        word = f"é{rng.randrange(3 * length)}"
        return rng.choice(
            [
                *[f"{word}."] * 6,
                f"{word}?\n",
                f"{word}! ",
                word,
                word,
                "\xa0",
                " \t",
                None,
            ]
        )

    turn_numbers = [None, *range(-2, 2 * length)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), random_text())
        for _ in range(length)
    ]


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(rerole=2, delete=3, insert=1, truncated=1),
        EditCosts(1, 1, 1, 0),
    ],
)
def test_selects_min_cost_repair_with_lexicographic_tie_break(costs):
    rows = [
        row for conv_id in range(500) for row in random_turns(conv_id, 1 + conv_id % 12)
    ]
    assert_rows_equal(
        summarize_repairs(repair_conversations(make_df(TURNS_SCHEMA, rows), costs)),
        reference_reports(rows, costs),
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=3, insert=1, truncated=1)]
)
def test_chunking_long_conversations_does_not_change_edits(costs, configure):
    if costs != EditCosts():
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        row
        for conv_id in (None, *range(12))
        for row in random_turns(conv_id, 10 + 9 * (conv_id or 5))
    ]
    # In conversation 20, whether the first turn is deleted depends on the turn count. In 21, all turns are identical.
    rows += [(20, index, "user", f"{index}.") for index in range(101)] + [
        (21, 0, "user", "again.")
    ] * 200
    edits_df = repair_conversations(
        make_df(TURNS_SCHEMA, rows), costs, stretch_turns=25
    )
    assert_rows_equal(summarize_repairs(edits_df), reference_reports(rows, costs))
    assert (
        max(
            size
            for *_, size in collect_sorted(
                edits_df.filter("edit != 'Insert'")
                .groupBy("conv_id", "stretch")
                .count()
            )
        )
        < 50
    )


def test_conversations_are_not_split_across_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [row for conv_id in range(40) for row in random_turns(conv_id, 10)]
    assert_rows_equal(
        summarize_repairs(repair_conversations(make_df(TURNS_SCHEMA, rows))),
        reference_reports(rows),
    )


def test_emits_one_row_per_edit_with_repaired_turn():
    turns = [
        ("system", "Be kind."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And"),
    ]
    turns_df = make_df(
        TURNS_SCHEMA, [(7, 2 * index, *turn) for index, turn in enumerate(turns)]
    )
    edits_df = repair_conversations(
        with_conflicting_columns(turns_df), EditCosts(delete=9, insert=2, truncated=3)
    ).orderBy("step")
    assert [
        tuple(row) for row in edits_df.drop("conv_id", "stretch", "step").collect()
    ] == [
        ("Keep", 0, "system", "Be kind.", 0, "system", None, 0, False),
        ("Keep", 0, "user", "Hi!", 2, "user", None, 1, False),
        ("Delete", 9, None, None, 4, "user", "duplicate", 1, True),
        ("Insert", 2, "assistant", "", None, None, None, None, None),
        ("Keep", 0, "user", "Hello.", 6, "user", None, 1, True),
        ("Rerole", 4, "assistant", "And", 8, "user", "truncated", 1, True),
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_repaired_turns_match_reference_and_are_numbered_consecutively(
    broadcast, configure
):
    if not broadcast:
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        row
        for conv_id in (None, *range(8))
        for row in random_turns(conv_id, 3 + 9 * (conv_id or 5))
    ]
    rows += [(20, 0, "user", " "), (20, 1, None, None)]
    repaired_df = repaired_turns(
        repair_conversations(
            with_conflicting_columns(make_df(TURNS_SCHEMA, rows)), stretch_turns=25
        )
    )
    assert repaired_df.dtypes == make_df(TURNS_SCHEMA).dtypes
    turns = repaired_df.orderBy("turn").collect()
    for conv_id, *_, digest in reference_reports(rows):
        conv_turns = [turn for turn in turns if turn.conv_id == conv_id]
        assert [turn.turn for turn in conv_turns] == list(range(len(conv_turns)))
        assert (
            sha256("\n".join(f"{turn.role}:{turn.text}" for turn in conv_turns))
            == digest
        )


def test_handles_very_long_texts_and_empty_input():
    rows = [
        (1, 0, "user", "word " * 300_000 + "?"),
        (1, 1, "assistant", "word " * 300_000 + "end."),
    ]
    assert_rows_equal(
        summarize_repairs(repair_conversations(make_df(TURNS_SCHEMA, rows))),
        reference_reports(rows),
    )
    assert summarize_repairs(repair_conversations(make_df(TURNS_SCHEMA))).isEmpty()
    assert repaired_turns(repair_conversations(make_df(TURNS_SCHEMA))).isEmpty()


def finalized_edits_per_turn(role_initials: str) -> list[str]:
    costs, finalized = EditCosts(), []
    decoder = ViterbiDecoder(START, costs.handicap)
    for role_initial in role_initials:
        finalized.append(
            decoder.advance(lambda state: turn_moves(state, role_initial, False, costs))
        )
    finalized.append(decoder.advance(lambda state: [final_transition(state, costs)]))
    return [
        "".join(edit.name[0] for edits in labels for edit in edits)
        for labels in finalized
    ]


def test_decoder_emits_edits_with_short_lag():
    finalized = finalized_edits_per_turn("s" + "uauauauauuauaua" * 500)
    assert max(map(len, finalized)) < 20
    assert "".join(finalized) == "K" + "KKKKKKKKDKKKKKK" * 500


def test_tie_unresolved_until_end_of_input_is_broken_by_earliest_edit():
    finalized = finalized_edits_per_turn("u" * 20_001)
    assert finalized[-1] == "D" + "KR" * 10_000


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError, match="cost more"):
        EditCosts(insert=0)
