"""Not-null, foreign-key and unique constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit

from episeries.operators.joins import join_lookup


@dataclass(frozen=True)
class NotNull:
    """Requires the column to be non-null."""

    name: str
    column: str

    def check(self, df: DataFrame, batch: DataFrame) -> DataFrame:
        return df.withColumn(self.name, isnull(self.column))


@dataclass(frozen=True)
class ForeignKey:
    """Requires the column to be null or present in ``allowed``, a single-column DataFrame of distinct values."""

    name: str
    column: str
    allowed: DataFrame

    def check(self, df: DataFrame, batch: DataFrame) -> DataFrame:
        joined = join_lookup(
            df,
            self.allowed.toDF(self.column).withColumn("_found", lit(True)),
            self.column,
        )
        return joined.withColumn(
            self.name, expr(f"{self.column} is not null and _found is null")
        ).drop("_found")


@dataclass(frozen=True)
class Unique:
    """Requires ``columns`` to be unique, flagging duplicates after the first in ``order``. Nulls never conflict."""

    name: str
    columns: tuple[str, ...]
    order: str

    def check(self, df: DataFrame, batch: DataFrame) -> DataFrame:
        # Duplicates of one row can dominate a batch, so count them map-side instead of using a window.
        groups = batch.groupBy(*self.columns).agg(
            F.min(self.order).alias("_first"), count("*").alias("_copies")
        )
        joined = join_lookup(
            df, groups.filter("_copies > 1").drop("_copies"), self.columns
        )
        return joined.withColumn(self.name, expr(f"{self.order} > _first")).drop(
            "_first"
        )


Constraint = NotNull | ForeignKey | Unique


def with_violations(batch: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Add a ``violations`` column listing the names of the constraints that each row violates."""
    checked = batch
    for constraint in constraints:
        checked = constraint.check(checked, batch)
    violations_sql = ", ".join(
        f"if({constraint.name}, '{constraint.name}', '')" for constraint in constraints
    )
    return checked.selectExpr(
        *batch.columns, f"array_remove(array({violations_sql}), '') as violations"
    )
