"""Schema, key and constraint definitions for the stored tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from episeries.functions.weeks import Week
from episeries.store.table import Table, TableSpec

_CITY_DATE_KEY = ("city_id", "date")
_PLACE_DATE_KEY = ("place", "date")
_CITY_FK = {"city_id": "cities"}
_CITY_AND_SOURCE_FKS = {"city_id": "cities", "source_id": "sources"}

# total_cases is the legacy name for cases. Existing tables may have either column or both.
_CASE_COUNT_FALLBACKS = {"cases": "total_cases", "total_cases": "cases"}

CITIES = TableSpec(
    "id bigint, name string, slug string, ibge_code string, lat double, lon double",
    key=("id",),
    partition_by=None,
    not_null=("name", "slug"),
    unique="slug",
)
SOURCES = TableSpec(
    "id bigint, name string, meta string",
    key=("id",),
    partition_by=None,
    not_null=("name",),
    unique="name",
)
RAW_CASES = TableSpec(
    "city_id bigint, date date, dengue bigint, zika bigint, chik bigint, other bigint, total_cases bigint, "
    "source_id bigint, ingested_at timestamp",
    key=_CITY_DATE_KEY,
    not_null=("ingested_at",),
    foreign_keys=_CITY_AND_SOURCE_FKS,
    generated={
        "total_cases": "coalesce(dengue, 0) + coalesce(zika, 0) + coalesce(chik, 0) + coalesce(other, 0)"
    },
)
RAW_WEATHER = TableSpec(
    "city_id bigint, station_id string, date date, tmed double, prcp double, umid double, observations bigint, "
    "source_id bigint, ingested_at timestamp",
    key=_CITY_DATE_KEY,
    not_null=("ingested_at",),
    foreign_keys=_CITY_AND_SOURCE_FKS,
)
WEEKLY_CASES = TableSpec(
    "city_id bigint, date date, cases bigint, total_cases bigint",
    key=_CITY_DATE_KEY,
    week=Week.MONDAY_START,
    foreign_keys=_CITY_FK,
    stand_ins=_CASE_COUNT_FALLBACKS,
)
WEATHER_WEEKLY = TableSpec(
    "city_id bigint, date date, temp double, prec double, umid double",
    key=_CITY_DATE_KEY,
    week=Week.MONDAY_START,
    foreign_keys=_CITY_FK,
)
FEATURES_WEEKLY = TableSpec(
    "city_id bigint, date date, cases bigint, mm4 double, temp double, prec double, umid double, "
    "lag1 double, lag2 double, weekofyear int",
    key=_CITY_DATE_KEY,
    partition_by=None,
    week=Week.MONDAY_START,
    foreign_keys=_CITY_FK,
)
FORECASTS = TableSpec(
    "city_id bigint, run_at timestamp, model_name string, horizon int, start_date date, "
    "yhat array<double>, lower array<double>, upper array<double>, metrics string",
    key=("city_id", "run_at", "model_name"),
    partition_by="run_at",
    not_null=("horizon", "start_date", "yhat"),
    foreign_keys=_CITY_FK,
)

# Table specs by directory name: dimension tables first, then the fact tables that reference them.
DIMENSIONS = {"cities": CITIES, "sources": SOURCES}
FACTS = {
    "raw_cases": RAW_CASES,
    "raw_weather": RAW_WEATHER,
    "weekly_cases": WEEKLY_CASES,
    "weather_weekly": WEATHER_WEEKLY,
    "features_weekly": FEATURES_WEEKLY,
    "forecasts": FORECASTS,
}

# Tables loaded from files. They are keyed by place slug or station and do not need the city dimension.
PLACE_TOTALS = TableSpec(
    "place string, date date, total_cases bigint",
    key=_PLACE_DATE_KEY,
    partition_by=None,
    week=Week.SUNDAY_END,
)
PLACE_CASES = TableSpec(
    "place string, date date, cases bigint, total_cases bigint",
    key=_PLACE_DATE_KEY,
    week=Week.MONDAY_START,
    stand_ins=_CASE_COUNT_FALLBACKS,
)
PLACE_WEATHER = TableSpec(
    "place string, date date, temp double, prec double, umid double",
    key=_PLACE_DATE_KEY,
    week=Week.MONDAY_START,
)
CLIMATE = TableSpec(
    "source string, date date, precipitation double, pressure double, temperature_mean double, "
    "temperature_max double, temperature_min double, humidity_mean double, humidity_min double, wind_speed double",
    key=("source", "date"),
)

# Epidemiological weeks start on Sunday, so they cannot share a table with weeks that start on Monday.
EPIWEEK_CASES = replace(WEEKLY_CASES, week=Week.SUNDAY_START)

# Raw cases aggregated by week, with the source row count and the last run that aggregated them.
RAW_WEEKS = replace(
    EPIWEEK_CASES, schema=f"{EPIWEEK_CASES.schema}, raw_rows bigint, last_run int"
)

# Tables maintained by streaming queries. ``days`` distinguishes complete weeks from partial ones.
LIVE_CASES = replace(PLACE_CASES, schema=f"{PLACE_CASES.schema}, days bigint")
LIVE_WEATHER = replace(WEATHER_WEEKLY, schema=f"{WEATHER_WEEKLY.schema}, days bigint")
LIVE_KPIS = TableSpec(
    "city_id bigint, points bigint, last_date date, last_cases bigint, previous_cases bigint, change_pct double, "
    "trend string, ma4 bigint, recent array<struct<date: date, cases: bigint>>",
    key=("city_id",),
    partition_by=None,
)
POLLED_OBSERVATIONS = TableSpec(
    "city_id bigint, date date, observed_at timestamp, poll_id bigint, temp double, rain_1h double, humidity double",
    key=("city_id", "date", "observed_at"),
    period="week",
)


def open_table(spark: SparkSession, store_path: str, name: str) -> Table:
    """Open the dimension or fact table ``name`` in the store at ``store_path``."""
    return Table(spark, f"{store_path}/{name}", (DIMENSIONS | FACTS)[name])
