"""Chat formatting with loss masks, treating the template as a black-box callable.

Each prefix of a conversation is rendered, and a turn's span is whatever its output appends to the previous output.
Rendering again with a placeholder for the turn's text locates that text within the span. If an output does not
start with the previous one, the template rewrites history, for example by dropping earlier reasoning. Earlier
offsets are then invalid, so each turn's text is located in the final output using only its placeholder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    monotonically_increasing_id,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from episeries.llm import chat_template
from episeries.llm.chat_template import Turn
from episeries.llm.execution import map_rows
from episeries.llm.expressions import null_to_empty
from episeries.llm.tables import select_by_name, replace_invalid_utf8
from episeries.operators.joins import join_materialized_lookup
from episeries.runtime.workspace import materialize

Template = Callable[[Sequence[Turn]], str]

_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, is_whole boolean, text string, rewrites_history boolean, "
    "spans array<struct<role: string, start: int, stop: int, text_start: int, text_stop: int, in_loss: boolean>>"
)
_PARSED_SCHEMA = (
    "conv_id bigint, part bigint, is_whole boolean, n_turns bigint, transcript string, loss_chars bigint, "
    "loss_text string, formatted_chars bigint, rewrites_history boolean"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)
_DIGEST_COLUMNS = {"transcript": "turns_sha256", "loss_text": "loss_sha256"}


class TurnSpan(NamedTuple):
    """End-exclusive code point offsets of a turn and its text in the rendered output, or None if unknown."""

    start: int | None
    stop: int | None
    text_start: int | None
    text_stop: int | None


def format_conversations(
    turns_df: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``part``, ``is_whole``, ``text``, ``rewrites_history`` and ``spans``, which holds each
    turn's role, its ``TurnSpan``, and whether its text is included in the loss. A template may depend on the whole
    conversation, so each is rendered in full, at a cost quadratic in the number of turns. If ``max_turns`` is set,
    longer conversations are split into consecutive parts that are rendered as separate conversations.

    A null text or role is treated as an empty string. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input returns an empty result.
    """
    sort_cols = (
        isnull("turn").alias("is_last"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    rows = replace_invalid_utf8(
        select_by_name(turns_df, "conv_id", "turn", "role", "text")
    ).select(
        "conv_id",
        null_to_empty(col("conv_id").cast("string")).alias("conversation"),
        struct(*sort_cols).alias("said"),
    )
    parts_df = (
        _split_into_parts(rows, max_turns) if max_turns else _as_single_part(rows)
    )
    grouped_df = parts_df.groupBy("conv_id", "part", "is_whole").agg(
        sort_array(collect_list("said")).alias("turns")
    )
    return map_rows(
        grouped_df,
        _render_parts,
        _FORMATTED_SCHEMA,
        template=template,
        loss_roles=frozenset(loss_roles),
    )


def render_with_spans(
    turns: Sequence[Turn], template: Template
) -> tuple[str, list[TurnSpan], bool]:
    """Return the rendered conversation, the span of each turn, and whether the template rewrote history."""
    spans, previous = [], ""
    for count in range(1, len(turns) + 1):
        output = template(turns[:count])
        if not output.startswith(previous):
            output = template(turns)
            return (
                output,
                [
                    TurnSpan(None, None, *_find_text_span(turns, n, output, template))
                    for n in range(len(turns))
                ],
                True,
            )
        spans.append(
            TurnSpan(
                len(previous),
                len(output),
                *_find_text_span(turns[:count], count - 1, output, template),
            )
        )
        previous = output
    return previous, spans, False


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse and hash the default template's output, for verifying that formatting neither lost nor added content.

    Returns one row per conversation with ``n_turns``, ``turns_sha256`` (over each turn's role and text, both
    newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped text included in the loss),
    ``formatted_chars`` and ``rewrites_history``. Text is shuffled only for multi-part conversations, which are
    hashed incrementally.
    """
    prehashed_cols = {
        name: when(col("is_whole"), sha2(name, 256)).otherwise(col(name))
        for name in _DIGEST_COLUMNS
    }
    parts_df = map_rows(
        formatted_df, _parse_formatted_parts, _PARSED_SCHEMA
    ).withColumns(prehashed_cols)
    return map_rows(
        parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _digest_parts,
        _DIGEST_SCHEMA,
    )


def _as_single_part(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("conv_id", "said", "0L as part", "true as is_whole")


def _split_into_parts(rows: DataFrame, max_turns: int) -> DataFrame:
    long_keys_df = (
        rows.groupBy("conversation")
        .count()
        .filter(col("count") > max_turns)
        .select("conversation")
    )
    long_keys_df = materialize(long_keys_df, "long-conversations")
    short_df, long_df = (
        join_materialized_lookup(rows, long_keys_df, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    return _as_single_part(short_df).union(
        _numbered(long_df).selectExpr(
            "conv_id", "said", f"number div {max_turns}", "false"
        )
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``number``, each turn's zero-based index in its conversation. A conversation may span many partitions."""
    sorted_df = rows.repartitionByRange("conversation", "said").sortWithinPartitions(
        "conversation", "said"
    )
    indexed_df = sorted_df.withColumns(
        {"range": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    indexed_df = materialize(indexed_df, "long-conversations")
    sizes_df = indexed_df.groupBy("conversation", "range").agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("conversation").orderBy("range")
    ) - col("size")
    offsets_df = materialize(
        sizes_df.select(
            "conversation", "range", (preceding_count - col("first")).alias("shift")
        ),
        "shifts",
    )
    return join_materialized_lookup(
        indexed_df, offsets_df, ["conversation", "range"]
    ).withColumn("number", col("place") + col("shift"))


def _find_text_span(
    turns: Sequence[Turn], index: int, output: str, template: Template
) -> tuple[int | None, int | None]:
    """Find the offsets of one turn's text in ``output`` by re-rendering with a placeholder in its place."""
    placeholder = ""
    while placeholder in output:
        placeholder += "" * len(placeholder)
    probe = template(
        [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
    )
    prefix, found, suffix = probe.partition(placeholder)
    if found and output.startswith(prefix) and output.endswith(suffix, len(prefix)):
        return len(prefix), len(output) - len(suffix)
    return None, None


def _render_parts(
    rows: Iterable[dict], template: Template, loss_roles: frozenset[str]
) -> Iterator[dict]:
    for row in rows:
        turns = [Turn(message["role"], message["text"]) for message in row.pop("turns")]
        text, spans, rewrites_history = render_with_spans(turns, template)
        labeled_spans = [
            (turn.role, *span, turn.role in loss_roles and span.text_start is not None)
            for turn, span in zip(turns, spans)
        ]
        yield row | {
            "text": text,
            "rewrites_history": rewrites_history,
            "spans": labeled_spans,
        }


def _parse_formatted_parts(rows: Iterable[dict]) -> Iterator[dict]:
    for row in rows:
        text, turns = row["text"], chat_template.parse(row["text"])
        loss_segments = (
            text[span["text_start"] : span["text_stop"]]
            for span in row["spans"]
            if span["in_loss"]
        )
        loss_text = "".join(map(chat_template.unescape, loss_segments))
        yield row | {
            "n_turns": len(turns),
            "transcript": "".join(f"{turn.role}\n{turn.text}\n" for turn in turns),
            "loss_chars": len(loss_text),
            "loss_text": loss_text,
            "formatted_chars": len(text),
        }


def _digest_parts(rows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
            "rewrites_history": False,
        }
        hashers = {source_col: hashlib.sha256() for source_col in _DIGEST_COLUMNS}
        for part in parts:
            totals |= {
                name: totals[name] + part[name]
                for name in ("n_turns", "loss_chars", "formatted_chars")
            }
            totals["rewrites_history"] |= part["rewrites_history"]
            for source_col, digest_col in _DIGEST_COLUMNS.items():
                hashers[source_col].update(part[source_col].encode())
                totals[digest_col] = (
                    part[source_col]
                    if part["is_whole"]
                    else hashers[source_col].hexdigest()
                )
        yield totals
