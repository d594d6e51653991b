"""Queries that clean raw case reports (names, codes, dates, counts) and match them to the city dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from episeries.functions import names
from episeries.functions.text import has_text
from episeries.operators import places
from episeries.operators.codes import code_reach
from episeries.operators.constraints import ForeignKey, NotNull, Unique, with_violations
from episeries.operators.reports import (
    DISEASE_COLUMNS,
    parse_dates_by_file,
    repair_zero_totals,
    with_report_keys,
)
from episeries.sources.tables import read_table, read_tables


def place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five normalized keys for each distinct reported municipality name."""
    municipalities = (
        read_table(spark, data_dir, "case_reports")
        .select("municipality")
        .dropna()
        .distinct()
    )
    key_funcs = (
        names.lookup_key,
        names.url_key,
        names.file_key,
        names.header_key,
        names.match_key,
    )
    return municipalities.withColumns(
        {func.__name__: func("municipality") for func in key_funcs}
    )


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name and row count for each distinct reported municipality name."""
    name_counts = (
        read_table(spark, data_dir, "case_reports")
        .groupBy("municipality")
        .agg(count("*").alias("row_count"))
    )
    display_name_col = names.display_name("municipality").alias("display_name")
    return name_counts.filter(has_text("municipality")).select(
        "municipality", display_name_col, "row_count"
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse report dates, inferring month-first or day-first format per file by majority vote."""
    parsed = parse_dates_by_file(
        read_table(spark, data_dir, "case_reports").select(
            "row_id", "file_name", "date"
        )
    )
    return parsed.select("row_id", "file_name", "day_first", "date")


def derive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast report counts to integers and derive totals for files whose totals are all missing or zero."""
    raw_counts = read_table(spark, data_dir, "case_reports").select(
        "row_id", "file_name", *DISEASE_COLUMNS, "total_cases"
    )
    repaired = repair_zero_totals(raw_counts)
    return repaired.select(
        "row_id", *DISEASE_COLUMNS, "disease_sum", "derived", "total_cases"
    )


def filter_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that match a known city by exact name, slug, or accent- and case-insensitive name."""
    reports = read_table(spark, data_dir, "case_reports").select(
        "row_id", "municipality"
    )
    matched = places.filter_matching_places(
        reports, "municipality", read_table(spark, data_dir, "cities")
    )
    return matched.select(
        "row_id", "municipality", "by_name", "by_slug", "by_folded_name"
    )


def match_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching cities and notification count for each raw municipality code."""
    notifications, cities = read_tables(spark, data_dir, "notifications", "cities")
    return code_reach(notifications, "cod_municipio", cities)


def resolve_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reported name to a city with a stored series, leaving unmatched names unchanged."""
    requests = (
        read_table(spark, data_dir, "case_reports")
        .selectExpr("municipality as request")
        .dropna()
        .distinct()
    )
    cities_with_series = places.filter_cities_with_series(
        *read_tables(spark, data_dir, "cities", "weekly_cases")
    )
    resolved = places.resolve_city_requests(requests, cities_with_series)
    return resolved.selectExpr(
        "request", "coalesce(city, request) as resolved", "city is not null as found"
    )


def attach_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each report's city and source IDs, flagging rows with an unknown city as rejected."""
    reports, cities, sources = read_tables(
        spark, data_dir, "case_reports", "cities", "data_sources"
    )
    reports_with_ids = places.attach_ids(
        reports.select("row_id", "municipality", "source"), cities, sources
    )
    return reports_with_ids.select("row_id", "city_id", "source_id", "rejected")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per constraint violation that writing the reports as is would cause."""
    staged = with_report_keys(read_table(spark, data_dir, "case_reports")).select(
        "row_id", "place", "date", "source"
    )
    constraints = [
        NotNull("city_not_null", "place"),
        NotNull("date_not_null", "date"),
        ForeignKey(
            "city_reference",
            "place",
            read_table(spark, data_dir, "cities").select("slug"),
        ),
        ForeignKey(
            "source_reference",
            "source",
            read_table(spark, data_dir, "data_sources").select("name"),
        ),
        Unique("primary_key", ("place", "date"), order="row_id"),
    ]
    return with_violations(staged, constraints).select(
        "row_id", explode("violations").alias("rule")
    )
