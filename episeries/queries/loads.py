"""Queries that run a load against a working copy of its target table and return the updated table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from episeries.operators.extracts import history_start
from episeries.operators.features import nullify_non_finite_weather
from episeries.operators.places import build_slug_lookup, build_new_cities
from episeries.operators.reports import build_weekly_updates
from episeries.operators.rollup import WEATHER_MEASURES, roll_up_weather
from episeries.plans import backfill, ingest, raw_loads, raw_weeks, store_setup
from episeries.queries.landing import (
    inbox_case_files,
    inbox_weather_files,
    read_landing_files,
)
from episeries.queries.run_dates import RUN_AT, RUN_DATE
from episeries.runtime.workspace import new_work_path
from episeries.sources.stations import station_readings
from episeries.sources.tables import read_table, read_tables
from episeries.store import schemas
from episeries.store.table import Table, TableSpec


def create_working_copy(df: DataFrame, spec: TableSpec) -> Table:
    """Create a table in the work directory, initialized with ``df``."""
    return Table(
        df.sparkSession, new_work_path(df.sparkSession, "table"), spec
    ).replace(df)


def backfill_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the inbox case files into the weekly cases, keyed by place slug."""
    table = create_working_copy(
        by_slug(spark, data_dir, "weekly_cases"), schemas.PLACE_CASES
    )
    return backfill.backfill_cases(inbox_case_files(spark, data_dir), table.path).output


def backfill_weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the inbox weather files into the weekly weather, keyed by place slug."""
    table = create_working_copy(
        nullify_non_finite_weather(by_slug(spark, data_dir, "weather_weekly")),
        schemas.PLACE_WEATHER,
    )
    return backfill.backfill_weather(
        inbox_weather_files(spark, data_dir), table.path
    ).output


def ingest_archive_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load five years of archive responses into the weekly weather for cities with coordinates."""
    table = create_working_copy(
        nullify_non_finite_weather(read_table(spark, data_dir, "weather_weekly")),
        schemas.WEATHER_WEEKLY,
    )
    responses, cities = read_tables(spark, data_dir, "api_responses", "cities")
    return ingest.ingest_archive_weather(
        responses, cities, table.path, history_start(RUN_DATE), RUN_DATE
    ).output


def ingest_epiweek_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloads listed in the catalog into a new weekly cases table, with weeks starting on Sunday."""
    responses, cities = read_tables(spark, data_dir, "api_responses", "cities")
    downloads = read_landing_files(spark, data_dir, "downloads")
    table_path = new_work_path(spark, "epiweek-cases")
    return ingest.ingest_epiweek_cases(
        responses, downloads, cities, table_path, history_start(RUN_DATE)
    ).output


def ingest_disease_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the weeks from the alert responses that are missing from the raw cases."""
    store_path = new_work_path(spark, "store")
    schemas.open_table(spark, store_path, "sources").replace(
        read_table(spark, data_dir, "data_sources")
    )
    schemas.open_table(spark, store_path, "raw_cases").replace(
        read_table(spark, data_dir, "raw_cases")
    )
    responses, cities = read_tables(spark, data_dir, "api_responses", "cities")
    return raw_loads.ingest_disease_alerts(responses, cities, store_path, RUN_AT).output


def import_station_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw station exports into a new daily climate table."""
    return raw_loads.import_station_exports(
        read_landing_files(spark, data_dir, "stations"), new_work_path(spark, "climate")
    ).output


def upsert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert case reports into the weekly cases in arrival order. A null total keeps the existing value."""
    updates = build_weekly_updates(
        *read_tables(spark, data_dir, "case_reports", "cities")
    )
    table = create_working_copy(
        read_table(spark, data_dir, "weekly_cases"), schemas.WEEKLY_CASES
    )
    table.upsert(updates, keep_known=["total_cases"])
    return table.read()


def upsert_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert station readings of known cities into the weekly weather. Nulls from failed sensors keep existing values."""
    readings = station_readings(read_table(spark, data_dir, "station_days"))
    daily_weather = readings.selectExpr(
        "place", "date", "temp_media as temp", "chuva as prec", "umi_media as umid"
    )
    updates = roll_up_weather(daily_weather, "place").join(
        build_slug_lookup(read_table(spark, data_dir, "cities")), "place"
    )
    table = create_working_copy(
        nullify_non_finite_weather(read_table(spark, data_dir, "weather_weekly")),
        schemas.WEATHER_WEEKLY,
    )
    table.upsert(updates, keep_known=WEATHER_MEASURES)
    return table.read()


def extend_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append reported places that are missing from the city dimension, flagging them with ``is_new``."""
    table = create_working_copy(read_table(spark, data_dir, "cities"), schemas.CITIES)
    inserted = table.append(
        build_new_cities(read_table(spark, data_dir, "case_reports"), table.read())
    )
    is_new = coalesce(col("id") >= inserted.agg(F.min("id")).scalar(), lit(False))
    return table.read().select(
        "slug", "id", "name", "ibge_code", is_new.alias("is_new")
    )


def set_up_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new store twice to exercise idempotency, and return the row count of each table and view."""
    store_path = new_work_path(spark, "store")
    seed_tables = read_store_contents(spark, data_dir)
    store_setup.set_up_store(spark, store_path, seed_tables)
    return store_setup.set_up_store(spark, store_path, seed_tables).output


def roll_up_raw_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw cases by week in two incremental runs: rows ingested before April 2024, then the rest."""
    store_path = new_work_path(spark, "store")
    schemas.open_table(spark, store_path, "raw_cases").replace(
        read_table(spark, data_dir, "raw_cases")
    )
    raw_weeks.roll_up_raw_cases(
        spark, store_path, until=dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    )
    return raw_weeks.roll_up_raw_cases(spark, store_path)


def read_store_contents(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the tables that seed a store from ``data_dir``, keyed by store table name."""
    table_names = ("cities", "raw_cases", "weekly_cases", "weather_weekly", "forecasts")
    seed_tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return seed_tables | {"sources": read_table(spark, data_dir, "data_sources")}


def by_slug(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a weekly table and join each city's slug as ``place``."""
    return read_table(spark, data_dir, table_name).join(
        build_slug_lookup(read_table(spark, data_dir, "cities")), "city_id"
    )
