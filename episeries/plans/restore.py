"""Restore a store's raw cases from CSV backups."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from episeries.functions.dates import parse_date
from episeries.functions.names import zero_pad_code
from episeries.functions.numbers import parse_integer, parse_truncated_integer
from episeries.functions.text import has_text
from episeries.operators.columns import union_all
from episeries.operators.extracts import summarize
from episeries.operators.joins import join_lookup
from episeries.operators.merge import first_per_key
from episeries.plans.result import JobResult, finalize_load
from episeries.runtime.files import resolve_path_pattern
from episeries.runtime.workspace import materialize
from episeries.sources.header_csv import read_header_csv
from episeries.store.schemas import RAW_CASES, open_table

COUNT_COLUMNS = ("dengue", "zika", "chik", "other")

# Only the date column is required. Alert backups identify places by geocode, other backups by name.
_OPTIONAL_COLUMNS = ("municipality", "geocode", "se", *COUNT_COLUMNS, "chikungunya")


def parse_backup_timestamp(path: str) -> dt.datetime:
    """Parse the UTC timestamp from a backup name such as ``alerts_20251002_060000``."""
    if not (matches := re.findall(r"\d{8}_\d{6}", path.rstrip("/").rpartition("/")[2])):
        raise ValueError(
            f"The name of {path} has no time stamp of the form 20251002_060000."
        )
    return dt.datetime.strptime(matches[0], "%Y%m%d_%H%M%S").replace(
        tzinfo=dt.timezone.utc
    )


def restore_raw_cases(
    spark: SparkSession, store_path: str, backup_paths: Sequence[str]
) -> JobResult:
    """Insert missing keys into the raw case table from backup files or folders with timestamped names.

    Rows are deduplicated by key, keeping the entire first line from the oldest backup, with that backup's timestamp
    as ``ingested_at``. Chikungunya counts may be in ``chik``, ``chikungunya`` or both, in which case they are summed.
    A line matches one city by exact, unambiguous name, or every city with its geocode. All backups are inserted in
    one atomic write. Reports ``rejected_lines`` with a reason, and a ``summary`` of the inserted rows.
    """
    if missing_paths := [
        path for path in backup_paths if not resolve_path_pattern(spark, path)
    ]:
        raise FileNotFoundError(f"There is no backup at {missing_paths[0]}.")
    raw_table = open_table(spark, store_path, "raw_cases")
    cities_df = open_table(spark, store_path, "cities").read()
    lines_df = materialize(
        _resolve_city_ids(
            union_all(_read_backup(spark, path) for path in backup_paths), cities_df
        ),
        "backup-lines",
    )
    deduped_df = first_per_key(
        lines_df.filter("reason is null"),
        RAW_CASES.key,
        ["ingested_at", "se", "arrival"],
    )
    inserted_df = raw_table.insert_absent(deduped_df)
    rejected_df = lines_df.filter("reason is not null").select(
        "arrival.location", "date", "municipality", "geocode", "reason"
    )
    return finalize_load(
        raw_table,
        rejected_lines=rejected_df,
        summary=summarize(inserted_df, "city_id", COUNT_COLUMNS),
    )


def _read_backup(spark: SparkSession, path: str) -> DataFrame:
    column_aliases = {name: [name] for name in ("date", *_OPTIONAL_COLUMNS)}
    raw_df = read_header_csv(
        spark, [path], column_aliases, optional=_OPTIONAL_COLUMNS, ordered=True
    ).rows
    typed_df = raw_df.withColumns(
        {
            name: parse_truncated_integer(name)
            for name in (*COUNT_COLUMNS, "chikungunya")
        }
    )
    return typed_df.withColumns(
        {
            "date": parse_date("date"),
            "geocode": when(isnull("municipality"), zero_pad_code("geocode")),
            # Alert backups are unordered, so the lowest week number breaks ties between rows for the same date.
            "se": when(isnull("municipality"), parse_integer("se")),
            "chik": coalesce(col("chik") + col("chikungunya"), "chik", "chikungunya"),
            "ingested_at": lit(parse_backup_timestamp(path)),
        }
    )


def _resolve_city_ids(lines_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Add each line's ``city_id``, and a rejection ``reason`` if it cannot be restored."""
    name_lookup = cities_df.groupBy(col("name").alias("municipality"))
    name_lookup = name_lookup.agg(
        F.min("id").alias("named"), count("*").alias("namesakes")
    )
    geocode_lookup = cities_df.select(
        zero_pad_code("ibge_code").alias("geocode"), col("id").alias("coded")
    )
    joined_df = join_lookup(
        join_lookup(lines_df, name_lookup, "municipality"), geocode_lookup, "geocode"
    )
    reason = (
        when(
            isnull("geocode") & ~coalesce(has_text("municipality"), lit(False)),
            "blank_place",
        )
        .when(isnull("city_id"), "unknown_place")
        .when(col("namesakes") > 1, "shared_name")
        .when(isnull("date"), "invalid_date")
    )
    return joined_df.withColumn("city_id", coalesce("named", "coded")).withColumn(
        "reason", reason
    )
