"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from episeries.operators.columns import create_local_df
from episeries.sources.tables import SCHEMAS

MONDAY = dt.date(2024, 1, 1)
NOON = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def week(offset: int) -> dt.date:
    """Return the Monday `offset` weeks after 2024-01-01."""
    return MONDAY + dt.timedelta(weeks=offset)


def hours_after_noon(hours: int) -> dt.datetime:
    return NOON + dt.timedelta(hours=hours)


def make_df(schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a DataFrame whose schema is given as DDL or a table name. Missing trailing values in a row become null."""
    ddl = SCHEMAS.get(schema, schema)
    names = StructType.fromDDL(ddl).names
    return create_local_df(
        SparkSession.active(), ddl, [dict(zip(names, row)) for row in rows]
    )


def write_table(path: Path, table_name: str, rows: Iterable[tuple] = ()) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def make_data_dir(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Create a data directory with the given rows per table. All other tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def unpack_landed_files(data_dir: str, landing_dir: Path) -> Path:
    """Extract the `landed_files` table into `landing_dir`, setting each file's modification time to `landed_at`."""
    for file in read_table_rows(data_dir, "landed_files"):
        path = landing_dir / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
        os.utime(path, (file["landed_at"].timestamp(),) * 2)
    return landing_dir


def count_rows_on_disk(table_dir: Path) -> int:
    """Count the rows in all of a table's data files, including those of older versions."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in (table_dir / "data").rglob("*.parquet")
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def column(df: DataFrame, name: str, order_by: str = "date") -> list:
    return df.orderBy(order_by).select(name).toArrow()[name].to_pylist()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"create view {table_name} as select * from '{data_dir}/{table_name}.parquet'"
            )
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has the expected rows, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual = collect_sorted(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    assert_rows_equal(df, expected_rows)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def to_utc(value: Any) -> Any:
        if not isinstance(value, dt.datetime):
            return value
        return (
            value.astimezone(dt.timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=dt.timezone.utc)
        )

    def sort_key(row: tuple) -> list:
        return [(value is None, _null_safe_sort_key(value)) for value in row]

    return sorted((tuple(map(to_utc, row)) for row in rows), key=sort_key)


def _null_safe_sort_key(value: Any) -> Any:
    if isinstance(value, list):
        return (
            repr(value)
            if all(item is None or isinstance(item, str) for item in value)
            else ""
        )
    if isinstance(value, float):
        return math.inf if math.isnan(value) else round(value, 6)
    return 0 if value is None else value


def _is_close(got: Any, wanted: Any) -> bool:
    if got == wanted:
        return True
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return False
