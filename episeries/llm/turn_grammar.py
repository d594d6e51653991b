"""State machine for the role order of a valid conversation, and the edits that repair an invalid one.

A valid conversation is either empty, or an optional system turn followed by pairs of user and assistant turns.
Roles are identified by their first letter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

from episeries.llm.survivors import Transition

START, PROMPTED, ASKED, ANSWERED = STATES = range(4)

_NEXT_STATE = {
    (START, "s"): PROMPTED,
    (START, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}


class Edit(NamedTuple):
    """An edit operation (``Delete``, ``Insert``, ``Keep`` or ``Rerole``), with its cost and the role it assigns, if any."""

    name: str
    cost: int
    role: str | None = None


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, but a truncated turn adds the ``truncated`` penalty unless deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("Every edit must cost more than keeping a turn.")

    def handicap(self, state: int, other: int) -> int:
        """Return an upper bound on how much more any remaining turns can cost from ``state`` than from ``other``."""
        if state == other:
            return 0
        if ASKED in (state, other):
            n_inserts = 1
        else:
            n_inserts = 2 if state == PROMPTED else 0
        # A system turn can only be kept at the start of a conversation.
        return n_inserts * self.insert + (self.delete if other == START else 0)


@lru_cache(maxsize=1024)
def turn_moves(
    state: int, initial: str, truncated: bool, costs: EditCosts
) -> tuple[Transition, ...]:
    """Return the transitions that consume one turn, labelled with their edits and ordered alphabetically by them.

    An insertion never precedes a deletion, because inserting afterwards costs the same and sorts first.
    """
    penalty = costs.truncated * truncated
    expected_role = _expected_role(state)
    candidates = [(state, (Edit("Delete", costs.delete),))]
    for from_state, prefix_edits in (
        (
            _NEXT_STATE[state, expected_role[0]],
            (Edit("Insert", costs.insert, expected_role),),
        ),
        (state, ()),
    ):
        if (from_state, initial) in _NEXT_STATE:
            candidates.append(
                (
                    _NEXT_STATE[from_state, initial],
                    (*prefix_edits, Edit("Keep", penalty)),
                )
            )
        if initial != (role := _expected_role(from_state))[0]:
            candidates.append(
                (
                    _NEXT_STATE[from_state, role[0]],
                    (*prefix_edits, Edit("Rerole", costs.rerole + penalty, role)),
                )
            )
    return tuple(
        Transition(target, sum(edit.cost for edit in edits), edits)
        for target, edits in candidates
    )


def final_transition(state: int, costs: EditCosts) -> Transition:
    """Return the transition that inserts the turns needed to complete a conversation ending in ``state``."""
    missing_roles = {PROMPTED: ("user", "assistant"), ASKED: ("assistant",)}.get(
        state, ()
    )
    return Transition(
        ANSWERED,
        costs.insert * len(missing_roles),
        tuple(Edit("Insert", costs.insert, role) for role in missing_roles),
    )


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"
