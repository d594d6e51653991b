"""Column and schema helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown. Use for expensive filter or join columns.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would re-parse
    every value for each condition. It does not push predicates through the generator used here.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).selectExpr(
        *other_columns, f"inline(array(struct({', '.join(columns)})))"
    )


def conform(
    rows: DataFrame,
    schema: StructType,
    required: Iterable[str] = (),
    fallbacks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast rows to a schema. A missing column is read from its fallback column if present, and is null otherwise."""
    present = set(rows.columns)
    if missing := [name for name in required if name not in present]:
        raise MissingColumnsError(
            f"Missing {', '.join(missing)} among the columns {', '.join(rows.columns)}."
        )

    def resolve_source(name: str) -> str:
        return next(
            (
                candidate
                for candidate in (name, (fallbacks or {}).get(name))
                if candidate in present
            ),
            "null",
        )

    return rows.selectExpr(
        *(
            f"cast({resolve_source(f.name)} as {f.dataType.simpleString()}) as {f.name}"
            for f in schema
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping[str, Any]] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literal rows, as a relation whose size the planner knows."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
