"""Compute a point's Hilbert curve index as a column expression (Hamilton, 2006).

The curve visits the half-size subcubes of a cube in Gray code order, each with its own orientation. A small state
transition table over those orientations builds the index, consuming one bit of every coordinate per step.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, bit_get, expr, lit, struct

# The transition table has ``n * 4**n`` entries for n dimensions, and per-dimension locality degrades as n grows.
MAX_DIMENSIONS = 5


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the point at ``coordinates``, each of which must be less than ``2**bits``.

    Points with consecutive indexes are adjacent, and every aligned cube maps to a contiguous index range.
    """
    if (
        not 0 < len(coordinates) <= MAX_DIMENSIONS
        or not 0 < len(coordinates) * bits < 63
    ):
        raise ValueError(
            f"A curve has 1 to {MAX_DIMENSIONS} dimensions, and at most 62 bits in all."
        )
    num_corners = 2 ** len(coordinates)
    transitions = expr(f"array({', '.join(map(str, _steps(len(coordinates))))})")

    def get_corner(level: int) -> Column:
        return sum(
            bit_get(coordinate, lit(level)) * 2**axis
            for axis, coordinate in enumerate(coordinates)
        )

    def apply_transition(acc: Column, corner: Column) -> Column:
        transition = transitions[acc.row + corner]
        return struct(
            (acc.index * num_corners + transition % num_corners).alias("index"),
            (transition - transition % num_corners).alias("row"),
        )

    initial_state = struct(lit(0).cast("bigint").alias("index"), lit(0).alias("row"))
    return aggregate(
        array(*map(get_corner, reversed(range(bits)))), initial_state, apply_transition
    ).index


def _steps(dimensions: int) -> list[int]:
    """Build the flattened state transition table, indexed by orientation and corner.

    Each value is the row offset of the subcube's orientation plus the corner's rank in the traversal order.
    """
    num_corners = 2**dimensions

    def rotate_left(corner: int, shift: int) -> int:
        return (
            corner << shift % dimensions | corner >> dimensions - shift % dimensions
        ) % num_corners

    transitions = [0] * (dimensions * num_corners * num_corners)
    for axis, entry, rank in product(
        range(dimensions), range(num_corners), range(num_corners)
    ):
        subcube_entry = entry ^ rotate_left(_gray_code(max(rank - 1, 0) & ~1), axis + 1)
        # Find the axis along which the Gray code changes after the most recent odd rank.
        odd_rank = (rank - 1 | 1) if rank else 0
        subcube_axis = (
            axis + (_gray_code(odd_rank) ^ _gray_code(odd_rank + 1)).bit_length()
        ) % dimensions
        corner = entry ^ rotate_left(_gray_code(rank), axis + 1)
        transitions[(axis * num_corners + entry) * num_corners + corner] = (
            subcube_axis * num_corners + subcube_entry
        ) * num_corners + rank
    return transitions


def _gray_code(number: int) -> int:
    return number ^ number >> 1
