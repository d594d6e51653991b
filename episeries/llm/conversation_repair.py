"""Repair conversation structure with the minimum-cost edits that produce a valid role sequence.

Spark sorts the turns and flags their faults, then streams them through a Viterbi decoder that emits each edit as
soon as it is final. A conversation too long for one task is split into *segments* (the ``stretch`` column). Each
segment's cost is computed for every entry state, the same decoder uses those costs to choose the boundary states,
and each segment is then repaired between them. The edits are identical to those from decoding without splitting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    to_json,
    when,
    zeroifnull,
)

from episeries.llm.execution import map_rows
from episeries.llm.expressions import null_to_empty
from episeries.llm.survivors import Transition, ViterbiDecoder
from episeries.llm.tables import select_by_name
from episeries.llm.turn_grammar import (
    START,
    STATES,
    EditCosts,
    Edit,
    final_transition,
    turn_moves,
)
from episeries.operators.columns import union_all
from episeries.operators.joins import join_materialized_lookup
from episeries.runtime.workspace import materialize

SEGMENT_TURNS = 20_000
FAULT_TYPES = ("blank", "duplicate", "truncated")

_ALWAYS_DELETED_FAULTS = ("blank", "duplicate")
_SEGMENT_KEY = ["conversation", "stretch"]
_COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_EDITS_SCHEMA = (
    "conv_id bigint, stretch int, step bigint, edit string, cost bigint, role string, text string, "
    "turn bigint, original_role string, fault string, gap bigint, illegal boolean"
)
_TURN_TYPE = "struct<turn: bigint, role: string>"
_SEGMENT_COSTS_SCHEMA = f"conversation string, stretch int, last {_TURN_TYPE}, routes array<struct<entry: int, exit: int, cost: bigint>>"
_SEGMENT_STATES_SCHEMA = (
    f"conversation string, stretch int, entry int, exit int, previous {_TURN_TYPE}"
)
_REPORT_SCHEMA = f"conv_id bigint, {' bigint, '.join(_COUNT_COLUMNS)} bigint, audit string, repaired_sha256 string"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Find the minimum-cost repair of turns (``conv_id``, ``turn``, ``role``, ``text``) and return one row per edit.

    ``stretch`` (0 for an unsplit conversation) and ``step`` order a conversation's rows. Each row has its ``edit``
    and ``cost``, and the repaired ``role`` and ``text``, which are null for a deleted turn. Rows other than insertions
    also have ``turn``, ``original_role``, ``gap`` (the count of missing turn numbers before it), ``illegal`` (whether
    the role transition from the previous turn was invalid), and the first applicable ``fault``:

    - ``blank``: the text contains only ASCII whitespace. Always deleted.
    - ``duplicate``: the same role and text occurred earlier in the conversation. Always deleted.
    - ``truncated``: the text does not end in ``.``, ``!`` or ``?``.

    Ties between equal-cost repairs are broken by the alphabetical order of their edits. ``stretch_turns`` limits the
    turns of one conversation per task and does not affect the edits. Texts are read in full. A null role or text is
    treated as empty, null turn numbers sort first, and ties are ordered by role and text, so a repeated row is a
    duplicate. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input returns
    an empty result.
    """
    rows = select_by_name(turns, "conv_id", "turn", "role", "text").select(
        "conv_id",
        _conversation_join_key(),
        "turn",
        *(
            make_valid_utf8(null_to_empty(name)).alias(name)
            for name in ("role", "text")
        ),
    )
    turn_counts = rows.groupBy("conversation").count()
    long_conversations = materialize(
        turn_counts.filter(col("count") > stretch_turns), "long-conversations"
    )
    unsplit = join_materialized_lookup(
        rows, long_conversations, "conversation", "left_anti"
    )
    prepared_dfs = [
        _with_faults(
            unsplit.withColumns({"stretch": lit(0), "said_before": lit(False)}),
            "conversation",
        )
    ]
    if long_turn_count := long_conversations.agg(F.sum("count")).first()[0]:
        segmented = _split_into_segments(
            join_materialized_lookup(
                rows, long_conversations, "conversation", "left_semi"
            ),
            long_turn_count // stretch_turns + 1,
        )
        flagged = materialize(_with_faults(segmented, *_SEGMENT_KEY), "stretches")
        prepared_dfs.append(
            join_materialized_lookup(
                flagged, _resolve_segment_states(flagged, costs), _SEGMENT_KEY
            ).repartition(*_SEGMENT_KEY)
        )
    return union_all(
        map_rows(
            _sort_within_segments(df), _repair_segments, _EDITS_SCHEMA, costs=costs
        )
        for df in prepared_dfs
    )


def repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired ``conv_id``, ``turn``, ``role`` and ``text`` from the output of ``repair_conversations``.

    Turns are renumbered consecutively from 0. Each segment is numbered separately, offset by the sizes of the preceding
    segments, so no task holds an entire long conversation. A conversation whose turns are all deleted produces no rows,
    as does empty input.
    """
    retained = edits.filter("edit != 'Delete'").select(
        "conv_id", _conversation_join_key(), "stretch", "step", "role", "text"
    )
    retained = materialize(retained, "repaired-turns")
    segment_sizes = retained.filter("stretch > 0").groupBy(*_SEGMENT_KEY).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("conversation").orderBy("stretch")
    ) - col("count")
    segment_offsets = materialize(
        segment_sizes.select(*_SEGMENT_KEY, preceding_count.alias("start")),
        "stretch-starts",
    )
    turn = (
        zeroifnull("start")
        + row_number().over(Window.partitionBy(*_SEGMENT_KEY).orderBy("step"))
        - 1
    )
    return join_materialized_lookup(retained, segment_offsets, _SEGMENT_KEY).select(
        "conv_id", turn.alias("turn"), "role", "text"
    )


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` by ``conv_id``.

    Returns the counts ``gaps``, ``blank``, ``duplicate``, ``truncated`` and ``illegal``, the total ``cost``, the first
    letter of each edit as ``audit``, and ``repaired_sha256``, the digest of the repaired turns as ``role:text`` lines.
    Each segment is aggregated separately. The digest must be computed sequentially, so all segments of a split
    conversation stream through one task.
    """
    ordered_edits = sort_array(
        collect_list(
            expr("struct(step, left(edit, 1) as mark, role || ':' || text as line)")
        )
    )
    segment_totals = edits.groupBy("conv_id", "stretch").agg(
        F.sum("gap").alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULT_TYPES),
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        ordered_edits.alias("edits"),
    )
    lines = array_join("edits.line", "\n")
    segment_reports = segment_totals.select(
        "conv_id",
        "stretch",
        *_COUNT_COLUMNS,
        array_join("edits.mark", "").alias("audit"),
        when(col("stretch") == 0, sha2(lines, 256)).alias("repaired_sha256"),
        when(col("stretch") > 0, lines).alias("lines"),
    )
    return map_rows(
        segment_reports.repartition("conv_id").sortWithinPartitions(
            "conv_id", "stretch"
        ),
        _merge_segment_reports,
        _REPORT_SCHEMA,
    )


def _conversation_join_key() -> Column:
    """Return a null-safe join key derived from ``conv_id``."""
    return null_to_empty(col("conv_id").cast("string")).alias("conversation")


def _split_into_segments(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition the rows into segments and flag duplicates of turns in earlier segments as ``said_before``."""
    # A retried task reads materialized rows in the same order, so the row ID is a stable tiebreaker for identical rows.
    with_row_ids = materialize(rows, "long-conversations").withColumn(
        "number", monotonically_increasing_id()
    )
    partitioned = with_row_ids.repartitionByRange(
        num_partitions, "conversation", "turn", "role", "text", "number"
    )
    content_hash = sha2(to_json(array("conversation", "role", "text")), 256)
    segmented = materialize(
        partitioned.withColumns(
            {"stretch": spark_partition_id() + 1, "saying": content_hash}
        ),
        "stretches",
    )
    segment_ranges = segmented.groupBy("saying").agg(
        F.min("stretch").alias("first"), F.max("stretch").alias("last")
    )
    with_ranges = join_materialized_lookup(
        segmented,
        materialize(segment_ranges.filter("first < last"), "recurring-turns"),
        "saying",
    )
    return with_ranges.selectExpr(
        *rows.columns, "stretch", "coalesce(first < stretch, false) as said_before"
    )


def _with_faults(rows: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition by ``partition_keys``, which identify a segment, and add the ``fault`` column.

    No key may be a constant: Spark would drop it from the window spec only, then shuffle again by role and text.
    """
    duplicate_window = Window.partitionBy(*partition_keys, "role", "text").orderBy(
        "turn"
    )
    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(
            col("said_before") | (row_number().over(duplicate_window) > 1), "duplicate"
        )
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    return (
        rows.repartition(*partition_keys).withColumn("fault", fault).drop("said_before")
    )


def _sort_within_segments(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions(
        *_SEGMENT_KEY, "turn", "role", "text", col("fault").eqNullSafe("duplicate")
    )


def _resolve_segment_states(flagged: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's ``entry`` state, ``exit`` state (null for the last segment) and ``previous`` turn."""
    turns = _sort_within_segments(flagged.repartition(*_SEGMENT_KEY)).drop("text")
    segment_costs = map_rows(
        turns, _compute_segment_costs, _SEGMENT_COSTS_SCHEMA, costs=costs
    )
    ordered_costs = segment_costs.repartition("conversation").sortWithinPartitions(
        *_SEGMENT_KEY
    )
    return materialize(
        map_rows(
            ordered_costs, _decode_segment_states, _SEGMENT_STATES_SCHEMA, costs=costs
        ),
        "routes",
    )


def _repair_segments(rows: Iterable[dict], costs: EditCosts) -> Iterator[dict]:
    for _, turns in groupby(rows, itemgetter(*_SEGMENT_KEY)):
        first_turn = next(turns)
        key_fields = {
            "conv_id": first_turn["conv_id"],
            "stretch": first_turn["stretch"],
        }
        indexed_turns = enumerate(
            _annotate_discontinuities(
                chain([first_turn], turns), first_turn.get("previous")
            )
        )
        for index, turn, edits in _decode_edits(
            indexed_turns, first_turn.get("entry", START), first_turn.get("exit"), costs
        ):
            for step, edit in enumerate(edits, start=2 * index):
                yield key_fields | {
                    "step": step,
                    "edit": edit.name,
                    "cost": edit.cost,
                } | _apply_edit(edit, turn)


def _decode_edits(
    indexed_turns: Iterable[tuple[int, dict]],
    entry_state: int,
    exit_state: int | None,
    costs: EditCosts,
) -> Iterator[tuple[int, dict | None, tuple[Edit, ...]]]:
    """Yield each indexed turn with its edits as soon as they are final, followed by any trailing insertions."""

    def get_turn_transitions(state: int) -> list[Transition]:
        return [
            Transition(target, cost, (index, turn, edits))
            for target, cost, edits in _candidate_transitions(turn, state, costs)
        ]

    def get_exit_transitions(state: int) -> list[Transition]:
        target, cost, edits = (
            final_transition(state, costs) if exit_state is None else (state, 0, ())
        )
        return (
            [Transition(target, cost, (index + 1, None, edits))]
            if exit_state in (None, state)
            else []
        )

    decoder = ViterbiDecoder(entry_state, costs.handicap)
    for index, turn in indexed_turns:
        if turn["fault"] in _ALWAYS_DELETED_FAULTS:
            yield index, turn, (Edit("Delete", costs.delete),)
        else:
            yield from decoder.advance(get_turn_transitions)
    yield from decoder.advance(get_exit_transitions)


def _candidate_transitions(
    turn: dict, state: int, costs: EditCosts
) -> tuple[Transition, ...]:
    return turn_moves(state, turn["role"][:1], turn["fault"] == "truncated", costs)


def _annotate_discontinuities(
    turns: Iterable[dict], previous: dict | None
) -> Iterator[dict]:
    for turn in turns:
        has_previous_number = previous and previous["turn"] is not None
        turn["gap"] = (
            max(turn["turn"] - previous["turn"] - 1, 0) if has_previous_number else 0
        )
        turn["illegal"] = bool(previous) and previous["role"][:1] + turn["role"][
            :1
        ] not in ("su", "ua", "au")
        yield (previous := turn)


def _apply_edit(edit: Edit, turn: dict | None) -> dict:
    if edit.name == "Insert":
        return {"role": edit.role, "text": ""}
    updates = (
        {"role": None, "text": None}
        if edit.name == "Delete"
        else {"role": edit.role or turn["role"]}
    )
    return turn | {"original_role": turn["role"]} | updates


def _compute_segment_costs(rows: Iterable[dict], costs: EditCosts) -> Iterator[dict]:
    for _, turns in groupby(rows, itemgetter(*_SEGMENT_KEY)):
        decoders = [
            ViterbiDecoder(entry_state, costs.handicap) for entry_state in STATES
        ]
        for turn in turns:
            for decoder in (
                decoders if turn["fault"] not in _ALWAYS_DELETED_FAULTS else ()
            ):
                decoder.advance(
                    lambda state: _candidate_transitions(turn, state, costs)
                )
        routes = [
            (entry_state, *exit_and_cost)
            for entry_state in STATES
            for exit_and_cost in decoders[entry_state].costs().items()
        ]
        yield turn | {"last": (turn["turn"], turn["role"]), "routes": routes}


def _decode_segment_states(rows: Iterable[dict], costs: EditCosts) -> Iterator[dict]:
    def get_segment_transitions(state: int) -> Iterator[Transition]:
        for route in segment["routes"]:
            if route["entry"] == state and next_segment:
                yield Transition(route["exit"], route["cost"], segment | route)
            elif route["entry"] == state:
                end_transition = final_transition(route["exit"], costs)
                yield Transition(
                    end_transition.target,
                    route["cost"] + end_transition.cost,
                    segment | {"entry": state},
                )

    for _, segments in groupby(rows, itemgetter("conversation")):
        decoder, segment = ViterbiDecoder(START, costs.handicap), next(segments)
        while segment:
            next_segment = next(segments, None)
            yield from decoder.advance(get_segment_transitions)
            segment = next_segment and next_segment | {"previous": segment["last"]}


def _merge_segment_reports(rows: Iterable[dict]) -> Iterator[dict]:
    for _, segments in groupby(rows, itemgetter("conv_id")):
        totals, audit, digest, separator = (
            dict.fromkeys(_COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for segment in segments:
            totals = {name: total + segment[name] for name, total in totals.items()}
            audit.append(segment["audit"])
            if segment["lines"]:
                digest.update(separator + segment["lines"].encode())
                separator = b"\n"
        merged_fields = {
            "audit": "".join(audit),
            "repaired_sha256": segment["repaired_sha256"] or digest.hexdigest(),
        }
        yield segment | totals | merged_fields
