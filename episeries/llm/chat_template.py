"""An instruction-style chat template whose output can be parsed back losslessly."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


BOS_TOKEN = "<s>"

# Opening and closing markers for the standard roles. Other roles use the fallback template, which names the role.
ROLE_MARKERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
}
FALLBACK_ROLE_TEMPLATE = "[ROLE] {role} [TEXT] {text} [/ROLE]"

# Control sequences and existing entities in the text are escaped by replacing their first character with an entity.
_CHAR_TO_ENTITY = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
_ESCAPE_PATTERN = re.compile(
    r"&(?=amp;|lt;|#91;)|<(?=/?s>|</?SYS>>)|\[(?=/?INST\]|/?ROLE\]|TEXT\])"
)
_ENTITY_TO_CHAR = {entity: character for character, entity in _CHAR_TO_ENTITY.items()}
_ENTITY_PATTERN = re.compile("|".join(_ENTITY_TO_CHAR))

_TURN_PATTERN = re.compile(
    "|".join(
        f"{re.escape(opening)}(?P<{role}>.*?){re.escape(closing)}"
        for role, (opening, closing) in ROLE_MARKERS.items()
    )
    + r"|\[ROLE\] (?P<role>.*?) \[TEXT\] (?P<other>.*?) \[/ROLE\]",
    re.DOTALL,
)


def escape(text: str) -> str:
    """Escape control sequences and existing entities, leaving all other text unchanged."""
    return _ESCAPE_PATTERN.sub(lambda match: _CHAR_TO_ENTITY[match[0]], text)


def unescape(text: str) -> str:
    return _ENTITY_PATTERN.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def render(turns: Sequence[Turn]) -> str:
    return "".join([BOS_TOKEN, *map(_render_turn, turns)])


def parse(formatted: str) -> list[Turn]:
    """Parse the output of ``render`` back into the original turns."""
    if not formatted.startswith(BOS_TOKEN):
        raise ValueError(f"A conversation starts with {BOS_TOKEN}.")
    turns, position = [], len(BOS_TOKEN)
    while position < len(formatted):
        if not (match := _TURN_PATTERN.match(formatted, position)):
            raise ValueError(f"No turn starts at character {position}.")
        role = (
            unescape(match["role"]) if match.lastgroup == "other" else match.lastgroup
        )
        turns.append(Turn(role, unescape(match[match.lastgroup])))
        position = match.end()
    return turns


# Cached because rendering each prefix of a conversation repeats the same turns.
@lru_cache(maxsize=8192)
def _render_turn(turn: Turn) -> str:
    if turn.role not in ROLE_MARKERS:
        return FALLBACK_ROLE_TEMPLATE.format(
            role=escape(turn.role), text=escape(turn.text)
        )
    opening, closing = ROLE_MARKERS[turn.role]
    return opening + escape(turn.text) + closing
