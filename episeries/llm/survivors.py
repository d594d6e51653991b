"""Streaming Viterbi decoder that keeps only unresolved decisions in memory.

The lowest-cost path into each state, its *survivor path*, ends in a leaf of a backpointer tree. Nodes are reference
counted, so a pruned path is freed immediately. Once all survivor paths share an ancestor, no later input can change
the transitions up to that node, so their labels are emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A transition to the state ``target``. The decoder emits its ``label`` if it is on the best path."""

    target: int
    cost: int
    label: Any


class _PathNode:
    """A node of the backpointer tree. ``references`` counts its children and any survivor path that ends in it."""

    __slots__ = ("parent", "label", "children", "references")

    def __init__(self, parent: _PathNode | None, label: Any) -> None:
        self.parent = parent
        self.label = label
        self.children = []
        self.references = 1
        if parent:
            parent.children.append(self)
            parent.references += 1

    def release(self) -> None:
        node = self
        node.references -= 1
        while not node.references:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1


class ViterbiDecoder:
    """Incremental decoder that tracks the survivor paths from the initial state ``start``.

    Ties between equal-cost paths go to the one that takes the earlier listed transition where they first diverge,
    however far back that is. Survivor paths are kept sorted by their full unresolved suffixes, so ties are broken by
    position, without traversing the suffixes again.

    ``max_cost_gap(state, other)`` is an upper bound on how much more any continuation can cost from ``state`` than
    from ``other``. A path that trails by more can never win or tie, and is pruned so that it does not block output.
    """

    def __init__(self, start: int, max_cost_gap: Callable[[int, int], int]) -> None:
        self._root = _PathNode(None, None)
        self._handicap = max_cost_gap
        self._paths = {start: (0, self._root)}

    def costs(self) -> dict[int, int]:
        """Return the cost of each survivor path, keyed by state, in tie-breaking order."""
        return {state: cost for state, (cost, _) in self._paths.items()}

    def advance(
        self, get_transitions: Callable[[int], Iterable[Transition]]
    ) -> list[Any]:
        """Advance one step and return the labels of the transitions that are now final."""
        best: dict[int, tuple[int, _PathNode, Any]] = {}
        for state, (path_cost, node) in self._paths.items():
            for target, cost, label in get_transitions(state):
                if target not in best or path_cost + cost < best[target][0]:
                    best.pop(
                        target, None
                    )  # Reinsert so that dict order matches suffix order
                    best[target] = path_cost + cost, node, label
        min_cost, best_state = min(
            (cost, state) for state, (cost, _, _) in best.items()
        )
        previous_paths = self._paths
        self._paths = {
            state: (cost, _PathNode(parent, label))
            for state, (cost, parent, label) in best.items()
            if cost <= min_cost + self._handicap(best_state, state)
        }
        for _, node in previous_paths.values():
            node.release()
        return self._coalesced()

    def _coalesced(self) -> list[Any]:
        labels = []
        while self._root.references == 1 and self._root.children:
            (self._root,) = self._root.children
            self._root.parent = None
            labels.append(self._root.label)
        return labels
