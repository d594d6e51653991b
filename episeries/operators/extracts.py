"""Planning the extracts for a load and validating the extracted data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, max_by, min_by

from episeries.functions.names import zero_pad_code
from episeries.operators.codes import attach_cities
from episeries.operators.columns import union_all

ALERT_DISEASES = ("dengue", "zika", "chikungunya")
ALERT_REQUEST_KEY = ("geocode", "disease", "year")

# Lookback period of a full load: in calendar years for alerts, and in days for everything else.
ALERT_YEARS = 6
HISTORY_DAYS = 1835


def alert_years(run_date: dt.date) -> range:
    return range(run_date.year - ALERT_YEARS + 1, run_date.year + 1)


def history_start(run_date: dt.date) -> dt.date:
    return run_date - dt.timedelta(days=HISTORY_DAYS)


def build_extract_manifest(cities: DataFrame, run_date: dt.date) -> DataFrame:
    """List the extracts of a full load.

    Cities with a geocode get one alert extract per disease and year, and cities with coordinates get a weather extract.
    """
    geocodes = cities.select(
        col("id").alias("city_id"), zero_pad_code("ibge_code").alias("geocode")
    ).dropna()
    alerts = _expand_by_disease_and_year(geocodes, alert_years(run_date)).selectExpr(
        "city_id",
        "disease as subject",
        "make_date(year, 1, 1) as start_date",
        "make_date(year, 12, 31) as end_date",
        "geocode",
    )
    weather = filter_with_coordinates(cities).select(
        col("id").alias("city_id"),
        lit("weather").alias("subject"),
        lit(history_start(run_date)).alias("start_date"),
        lit(run_date).alias("end_date"),
        "lat",
        "lon",
    )
    return union_all([alerts, weather])


def filter_with_coordinates(cities: DataFrame) -> DataFrame:
    return cities.filter("lat is not null and lon is not null")


def filter_missing_coordinates(cities: DataFrame) -> DataFrame:
    return cities.filter("lat is null or lon is null")


def find_pending_requests(attempts: DataFrame, years: range) -> DataFrame:
    """Return the alert requests yet to succeed for each attempted geocode, with attempt count and last status."""
    attempt_stats = attempts.groupBy(*ALERT_REQUEST_KEY).agg(
        count("*").alias("attempts"),
        max_by("status", "response_id").alias("last_status"),
        expr("bool_or(status = 200) as done"),
    )
    expected = _expand_by_disease_and_year(attempts.select("geocode").distinct(), years)
    pending = expected.join(attempt_stats, list(ALERT_REQUEST_KEY), "left").filter(
        "done is not true"
    )
    return pending.fillna(0, ["attempts"]).drop("done")


def alerts_by_city(extract: DataFrame, cities: DataFrame) -> DataFrame:
    """Convert pivoted alerts to raw case rows, one per city and date. If a date has two week numbers, use the lower."""
    columns = {"dengue": "dengue", "zika": "zika", "chik": "chikungunya"}
    deduplicated = extract.groupBy("geocode", "date").agg(
        *(min_by(disease, "se").alias(name) for name, disease in columns.items())
    )
    return attach_cities(deduplicated, cities, "geocode").select(
        "city_id", "date", *columns
    )


def find_revised_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per city, date and disease where the incoming raw case count differs from the stored one."""
    joined = stored.alias("old").join(incoming.alias("new"), ["city_id", "date"])
    counts = joined.selectExpr(
        "city_id",
        "date",
        "stack(3, 'dengue', old.dengue, new.dengue, 'zika', old.zika, new.zika, 'chikungunya', old.chik, new.chik)"
        " as (disease, stored, fresh)",
    )
    return counts.selectExpr("*", "fresh - coalesce(stored, 0) as difference").filter(
        "difference != 0"
    )


def summarize(df: DataFrame, place_col: str, diseases: Sequence[str]) -> DataFrame:
    """Return a single row with an extract's row count, distinct place count, date range and case totals."""
    totals = df.selectExpr(
        "count(*) as row_count",
        f"count(distinct {place_col}) as place_count",
        "min(date) as first_date",
        "max(date) as last_date",
        *(f"coalesce(sum({name}), 0) as {name}" for name in diseases),
    )
    return totals.withColumn("grand_total", expr(" + ".join(diseases)))


def count_rows(tables: Mapping[str, DataFrame], key: str = "city_id") -> DataFrame:
    """Return the ``row_count`` per table and place, plus a total row with a null place for each table."""

    def count_table_rows(name: str, df: DataFrame) -> DataFrame:
        by_place = df.groupBy(key).agg(count("*").alias("row_count"))
        # Unlike a rollup, this also produces a total row for an empty table.
        total = by_place.selectExpr("coalesce(sum(row_count), 0) as row_count")
        return union_all([by_place, total]).select(
            lit(name).alias("table_name"), key, "row_count"
        )

    return union_all(count_table_rows(name, df) for name, df in tables.items())


def _expand_by_disease_and_year(places: DataFrame, years: range) -> DataFrame:
    """Explode each row into one row per ``disease`` and ``year``."""
    by_disease = places.withColumn("disease", explode(lit(list(ALERT_DISEASES))))
    return by_disease.withColumn("year", explode(lit(list(years))))
