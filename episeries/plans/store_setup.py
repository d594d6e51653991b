"""Create a store and populate its tables, enforcing their constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from episeries.operators.columns import create_local_df, union_all
from episeries.operators.constraints import ForeignKey, NotNull, with_violations
from episeries.operators.merge import first_per_key
from episeries.plans.result import JobResult, write_reports
from episeries.runtime.workspace import run_in_parallel
from episeries.store.schemas import DIMENSIONS, FACTS, open_table
from episeries.store.table import Table
from episeries.store.views import open_store

_REJECTED_SCHEMA = "table_name string, row string, violations array<string>"


def set_up_store(
    spark: SparkSession, store_path: str, seed_data: Mapping[str, DataFrame]
) -> JobResult:
    """Create missing tables, insert new rows from ``seed_data`` and define the two views.

    The job is idempotent: a rerun, even after an interruption, only adds what is missing. The output lists
    every table and view with its ``row_count``. Reports ``refused_rows``.
    """
    tables = {name: open_table(spark, store_path, name) for name in DIMENSIONS | FACTS}
    if unknown_tables := seed_data.keys() - tables.keys():
        raise ValueError(
            f"A store has no table named {', '.join(sorted(unknown_tables))}."
        )
    for table in tables.values():
        table.ensure()

    def load_table(name: str) -> DataFrame:
        return validate_and_insert(tables[name], seed_data[name], tables).withColumn(
            "table_name", lit(name)
        )

    rejected_dfs = [create_local_df(spark, _REJECTED_SCHEMA)]
    for layer in (DIMENSIONS, FACTS):
        rejected_dfs += run_in_parallel(
            spark, load_table, [name for name in layer if name in seed_data]
        )
    reports = write_reports(spark, store_path, refused_rows=union_all(rejected_dfs))

    table_dfs = {name: table.read() for name, table in tables.items()}
    row_count_dfs = (
        df.selectExpr(f"'{name}' as name", f"'{kind}' as kind", "count(*) as row_count")
        for kind, relations in (
            ("table", table_dfs),
            ("view", open_store(spark, store_path)),
        )
        for name, df in relations.items()
    )
    return JobResult(union_all(row_count_dfs), reports)


def validate_and_insert(
    table: Table, df: DataFrame, dimensions: Mapping[str, Table]
) -> DataFrame:
    """Insert new rows that satisfy the table's constraints. Return the rejected rows as JSON, with their violations."""
    spec = table.spec
    constraints = [
        NotNull(f"{name}_not_null", name) for name in (*spec.key, *spec.not_null)
    ] + [
        ForeignKey(f"{name}_reference", name, dimensions[ref_table].read().select("id"))
        for name, ref_table in spec.foreign_keys.items()
    ]
    typed_df = spec.conform(df)
    checked_df = with_violations(typed_df, constraints)
    # There is no arrival order here, so order by all columns to make deduplication deterministic.
    valid_df = first_per_key(
        checked_df.filter("size(violations) = 0").drop("violations"),
        spec.key,
        typed_df.columns,
    )
    if spec.unique:
        valid_df = first_per_key(valid_df, [spec.unique], spec.key).join(
            table.read(), spec.unique, "left_anti"
        )
    table.insert_absent(valid_df)
    return checked_df.filter("size(violations) > 0").select(
        to_json(struct(*typed_df.columns)).alias("row"), "violations"
    )
