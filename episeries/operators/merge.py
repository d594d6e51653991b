"""Deciding between rows that share a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    broadcast,
    col,
    expr,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from episeries.runtime.sizing import estimated_bytes, fits_broadcast

# What makes a row a *change*: the number of its write, and a bit for each column that it leaves as it was.
CHANGE_COLUMNS = "_version int, _kept bigint"

# Scanning a base twice is cheaper than shuffling it only if it is this many times as large as its changes.
_SMALL_CHANGESET_FACTOR = 4


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep each key's first row in ``order``, whole."""
    values = struct(*(name for name in rows.columns if name not in key))
    return (
        rows.groupBy(*key)
        .agg(min_by(values, struct(*order)).alias("_row"))
        .select(*key, "_row.*")
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep each key's last row in ``order``, whole."""
    values = struct(*(name for name in rows.columns if name not in key))
    return (
        rows.groupBy(*key)
        .agg(max_by(values, struct(*order)).alias("_row"))
        .select(*key, "_row.*")
    )


def collapse_updates(
    updates: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    keep_known: Sequence[str] = (),
) -> DataFrame:
    """The one update per key that has the effect of applying all its updates in ``order``.

    A later value replaces an earlier one, except that a null does not in the ``keep_known`` columns.
    """
    # A single number as the rank keeps the aggregate hash-based.
    rank = struct(*order) if len(order) > 1 else col(order[0])
    values = [name for name in updates.columns if name not in (*key, *order)]
    ranks = {
        name: when(isnotnull(name), rank) if name in keep_known else rank
        for name in values
    }
    return updates.groupBy(*key).agg(
        *(max_by(name, ranks[name]).alias(name) for name in values)
    )


def add_change_columns(
    rows: DataFrame, key: Sequence[str], version: int, keep_known: Sequence[str] = ()
) -> DataFrame:
    """Add ``CHANGE_COLUMNS`` to rows that replace what came before, except by a null in a ``keep_known`` column."""
    bits = [
        f"if({name} is null, {bit}L, 0)"
        for name, bit in _value_column_bitmasks(rows, key).items()
        if name in keep_known
    ]
    return rows.selectExpr(
        "*", f"{version} as _version", f"{' + '.join(bits) or '0L'} as _kept"
    )


def compact_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The one change per key that has the effect of all its changes, which may have been folded before."""
    values = (
        expr(f"max_by({name}, if(_kept & {bit}L = 0, _version, null)) as {name}")
        for name, bit in _value_column_bitmasks(changes, key).items()
    )
    return changes.groupBy(*key).agg(
        *values, F.max("_version").alias("_version"), bit_and("_kept").alias("_kept")
    )


def apply_changes(base: DataFrame, later: DataFrame, key: Sequence[str]) -> DataFrame:
    """``fold_changes`` of a base with one row per key and stored later changes. Few of those spare it the shuffle."""
    changed = later.select(*key)
    if not fits_broadcast(changed) or estimated_bytes(
        base
    ) < _SMALL_CHANGESET_FACTOR * estimated_bytes(later):
        return compact_changes(base.unionByName(later), key)
    untouched, touched = (
        base.join(broadcast(changed), list(key), how)
        for how in ("left_anti", "left_semi")
    )
    return untouched.unionByName(compact_changes(touched.unionByName(later), key))


def _value_column_bitmasks(rows: DataFrame, key: Sequence[str]) -> dict[str, int]:
    values = [name for name in rows.columns if name not in (*key, "_version", "_kept")]
    return {name: 1 << number for number, name in enumerate(values)}
