"""Weekly rollups of notifications, case reports and station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episeries.operators import features
from episeries.operators.codes import dated_notifications
from episeries.operators.reports import aggregate_weekly_diseases
from episeries.operators.rollup import (
    estimate_reporting_coverage,
    roll_up_all_conventions,
)
from episeries.sources.stations import station_readings
from episeries.sources.tables import read_table, read_tables


def weekly_by_convention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum notified cases per municipality code and week under each of the three week conventions."""
    return roll_up_all_conventions(
        dated_notifications(read_table(spark, data_dir, "notifications")),
        "code",
        "cases",
    )


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting municipalities, per week and overall."""
    return estimate_reporting_coverage(
        dated_notifications(read_table(spark, data_dir, "notifications")), "code"
    )


def weekly_dense_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cases of each disease per place and week, filling missing weeks with zeros."""
    return aggregate_weekly_diseases(read_table(spark, data_dir, "case_reports"))


def weekly_dense_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station readings per place and week, adding rows for missing weeks."""
    return features.aggregate_weekly_station_weather(
        station_readings(read_table(spark, data_dir, "station_days"))
    )


def weather_with_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join weekly station weather with case counts."""
    readings = station_readings(read_table(spark, data_dir, "station_days"))
    return features.join_weather_with_cases(
        readings, read_table(spark, data_dir, "case_reports")
    )


def cases_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the stored weekly cases with weekly weather."""
    cases, weather = read_tables(spark, data_dir, "weekly_cases", "weather_weekly")
    return features.join_cases_with_weather(cases, weather)
