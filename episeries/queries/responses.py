"""Queries that parse external API responses and list the requests still to be made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, datediff, expr, sort_array

from episeries.functions.weeks import epiweek_start
from episeries.operators import extracts
from episeries.queries.run_dates import RUN_DATE
from episeries.runtime.sizing import repartition_small_scan
from episeries.sources.alerts import (
    select_alert_responses,
    extract_alert_lines,
    pivot_diseases,
)
from episeries.sources.catalog import select_resources
from episeries.sources.tables import read_table
from episeries.sources.weather_service import (
    archive_days,
    archive_responses,
    bad_polls,
    parse_polls,
)


def flatten_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each successful weather archive response into one row per day."""
    return archive_days(
        repartition_small_scan(
            archive_responses(read_table(spark, data_dir, "api_responses"))
        )
    )


def select_catalog_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the CSV resources to load from the catalog search results."""
    return select_resources(read_table(spark, data_dir, "api_responses"))


def pivot_disease_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest alert responses to one row per place and week, with a column per disease."""
    return pivot_diseases(
        extract_alert_lines(
            read_table(spark, data_dir, "api_responses"), extracts.alert_years(RUN_DATE)
        )
    )


def extract_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the case and weather extracts required for a full load."""
    return extracts.build_extract_manifest(
        read_table(spark, data_dir, "cities"), RUN_DATE
    )


def pending_alert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the alert requests still pending after an interrupted or failed extraction."""
    attempts = select_alert_responses(read_table(spark, data_dir, "api_responses"))
    return extracts.find_pending_requests(attempts, extracts.alert_years(RUN_DATE))


def count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored raw counts that newer alerts have revised. An insert-only load leaves these stale."""
    latest_alerts = extracts.alerts_by_city(
        pivot_disease_alerts(spark, data_dir), read_table(spark, data_dir, "cities")
    )
    return extracts.find_revised_counts(
        read_table(spark, data_dir, "raw_cases"), latest_alerts
    )


def observed_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the diseases reported per place and week, to distinguish a true 0 in the pivot from a missing response."""
    alert_lines = extract_alert_lines(
        read_table(spark, data_dir, "api_responses"), extracts.alert_years(RUN_DATE)
    )
    return alert_lines.groupBy("geocode", "date").agg(
        sort_array(collect_set("disease")).alias("diseases")
    )


def epiweek_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the alert API's date for each epidemiological week with the date derived for epiweek files.

    The derived date follows ISO weeks. ``days_off`` shows the years in which this shifts the files' counts by a week.
    """
    weeks = (
        pivot_disease_alerts(spark, data_dir)
        .groupBy("se", "date")
        .agg(count("*").alias("places"))
    )
    with_iso_date = weeks.withColumn(
        "iso_date", epiweek_start(expr("se div 100"), col("se") % 100)
    )
    return with_iso_date.withColumn("days_off", datediff("iso_date", "date"))


def rejected_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weather polls that returned no observation, by city and rejection reason."""
    rejected = bad_polls(parse_polls(read_table(spark, data_dir, "weather_polls")))
    return rejected.groupBy("city", "problem").agg(
        count("*").alias("polls"), F.max("poll_id").alias("last_poll_id")
    )
