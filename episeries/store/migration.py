"""Migrate weekly data written with older schemas into a table with the current schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from episeries.operators.columns import union_all
from episeries.operators.merge import last_per_key
from episeries.store.table import Table, TableSpec, read_stored_table


def migrate(
    spark: SparkSession, legacy_paths: Sequence[str], path: str, spec: TableSpec
) -> Table:
    """Create or upgrade the table at ``path`` and insert missing rows from ``legacy_paths``, given oldest first.

    Each legacy dataset's schema is inferred from its files. A missing column is filled from its fallback column or
    with null; existing columns are preserved, including their nulls. The migration is idempotent.
    """
    table = Table(spark, path, spec).ensure()
    if legacy_paths:
        # Read each dataset separately: a single mergeSchema scan cannot distinguish a missing column from a null.
        legacy_df = union_all(
            spec.conform(read_stored_table(spark, legacy_path)).withColumn(
                "generation", lit(generation)
            )
            for generation, legacy_path in enumerate(legacy_paths)
        )
        table.insert_absent(last_per_key(legacy_df, spec.key, ["generation"]))
    return table
