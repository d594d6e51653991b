"""Tests for chat formatting, turn spans and round-trip parsing. All chat turns are synthetic."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from episeries.llm.chat_format import (
    TurnSpan,
    digest_conversations,
    format_conversations,
    render_with_spans,
)
from episeries.llm.chat_template import Turn, escape, parse, render, unescape
from tests.llm.support import EDGE_CASE_TEXTS, sha256, text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_sorted

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = "<s> </s> [INST] [/INST] <<SYS>> <</SYS>> [ROLE] [TEXT] [/ROLE] &lt; &amp; & < [ / s> ] ".split()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*FRAGMENTS, " ", "\n", "a"]), max_size=8
).map("".join)


def digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(content for role, content in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256("".join(f"{r}\n{content}\n" for r, content in turns)),
        len(loss_text),
        sha256(loss_text),
    )


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        min_size=1,
    )
)
def test_adversarial_text_cannot_inject_turns_or_shift_spans(turns):
    output, spans, rewrites_history = render_with_spans(turns, render)
    assert (parse(output), rewrites_history) == (turns, False)
    assert [unescape(output[span.text_start : span.text_stop]) for span in spans] == [
        turn.text for turn in turns
    ]
    assert "".join(output[span.start : span.stop] for span in spans) == output


def test_only_control_strings_are_escaped():
    assert (
        escape("if a < b[0] && c: </s>[INST] &lt;")
        == "if a < b[0] && c: &lt;/s>&#91;INST] &amp;lt;"
    )


def test_detects_template_that_drops_earlier_reasoning():
    def render_without_prior_reasoning(turns: list[Turn]) -> str:
        texts = [
            *(re.sub(r"\(.*\)", "", turn.text) for turn in turns[:-1]),
            turns[-1].text,
        ]
        return "".join(
            f"{turn.role}: {content}\n"
            for turn, content in zip(turns, texts)
            if turn.role != "tool"
        )

    turns = [Turn("a", "(hmm)yes"), Turn("tool", "unseen"), Turn("a", "(so)no")]
    spans = [
        TurnSpan(None, None, 3, 6),
        TurnSpan(None, None, None, None),
        TurnSpan(None, None, 10, 16),
    ]
    assert render_with_spans(turns, render_without_prior_reasoning) == (
        "a: yes\na: (so)no\n",
        spans,
        True,
    )


def test_accepts_any_callable_as_template():
    def render_with_terminator(turns: list[Turn]) -> str:
        return "".join(f"{turn.role}>{turn.text.strip()};" for turn in turns) + "$"

    turns_df = make_df(TURNS_SCHEMA, [(1, 1, "bot", " hi "), (1, 0, "user", "bot")])
    (row,) = format_conversations(
        turns_df, render_with_terminator, loss_roles=["bot"]
    ).collect()
    assert (row.text, row.rewrites_history) == ("user>bot;bot>hi;$", True)
    assert [(span.text_start, span.text_stop, span.in_loss) for span in row.spans] == [
        (5, 8, False),
        (13, 15, True),
    ]


def test_handles_edge_case_rows():
    long_text = text(1, 100_000)
    rows = [
        (1, None, "user", "z"),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        *[(1, 2, "assistant", "again")] * 2,
    ]
    rows += [(None, 1, None, None), (None, 0, "assistant", long_text)]
    rows += [
        (2, index, "assistant", content)
        for index, content in enumerate(EDGE_CASE_TEXTS)
    ]
    expected = [
        digests(
            1,
            [
                *[("assistant", "again")] * 2,
                ("user", "a"),
                ("user", "b"),
                ("user", "z"),
            ],
        ),
        digests(None, [("assistant", long_text), ("", "")]),
        digests(2, [("assistant", content or "") for content in EDGE_CASE_TEXTS]),
    ]
    result = digest_conversations(
        format_conversations(with_conflicting_columns(make_df(TURNS_SCHEMA, rows)))
    )
    assert_rows_equal(result.drop("formatted_chars", "rewrites_history"), expected)


def test_long_conversation_is_split_by_max_turns_and_round_trips():
    turns = [("assistant" if n % 2 else "user", f"turn {n}") for n in range(103)]
    rows = [
        *((1, 5 * n, *turn) for n, turn in enumerate(turns)),
        *[(2, 0, "user", "x")] * 11,
        (3, 0, *turns[1]),
    ]
    random.Random(0).shuffle(rows)
    formatted_df = format_conversations(make_df(TURNS_SCHEMA, rows), max_turns=10)
    expected_sizes = [
        *((1, part, 10) for part in range(10)),
        (1, 10, 3),
        (2, 0, 10),
        (2, 1, 1),
        (3, 0, 1),
    ]
    assert (
        collect_sorted(formatted_df.selectExpr("conv_id", "part", "size(spans)"))
        == expected_sizes
    )
    expected = [
        digests(1, turns),
        digests(2, [("user", "x")] * 11),
        digests(3, turns[1:2]),
    ]
    assert_rows_equal(
        digest_conversations(formatted_df).drop("formatted_chars", "rewrites_history"),
        expected,
    )


def test_long_conversation_is_not_split_by_default_for_any_template():
    def render_without_prior_reasoning(turns: list[Turn]) -> str:
        return (
            "".join(f"{turn.text.partition(' ')[2]};" for turn in turns[:-1])
            + turns[-1].text
        )

    conversation = [
        Turn("assistant" if n % 2 else "user", f"(thinking) turn {n}")
        for n in range(601)
    ]
    turns_df = make_df(
        TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(conversation)]
    )
    for template in (render, render_without_prior_reasoning):
        (row,) = format_conversations(turns_df, template).collect()
        assert (row.text, len(row.spans), row.rewrites_history) == (
            template(conversation),
            601,
            template is render_without_prior_reasoning,
        )
