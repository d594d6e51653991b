"""Serving queries for dashboards and legacy consumers, computed from the stored tables for all places at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episeries.operators import forecasts, places
from episeries.operators.extracts import count_rows, summarize
from episeries.operators.features import join_cases_with_weather
from episeries.operators.indicators import period_kpis
from episeries.operators.ordering import preview_rows
from episeries.operators.series import get_latest_rows
from episeries.plans import publish
from episeries.queries.loads import create_working_copy
from episeries.queries.run_dates import RUN_AT
from episeries.runtime.workspace import new_work_path
from episeries.sources.tables import read_table, read_tables
from episeries.store.schemas import FORECASTS
from episeries.store.views import create_cases_view, create_weather_view


def list_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the places that have a time series, with their sort position and URL key."""
    cities, cases = read_tables(spark, data_dir, "cities", "weekly_cases")
    return places.list_city_names(places.filter_cities_with_series(cities, cases))


def place_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly cases, numbered in date order, for every place that has weather polls."""
    requests = (
        read_table(spark, data_dir, "weather_polls")
        .selectExpr("city as request")
        .distinct()
    )
    cities, cases = read_tables(spark, data_dir, "cities", "weekly_cases")
    series_df = places.get_requested_series(requests, cities, cases.drop("total_cases"))
    return series_df.select("request", "date", "position", "city", "cases")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for each city and selectable period."""
    return period_kpis(read_table(spark, data_dir, "weekly_cases"))


def last_52_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest 52 weekly case counts for the yearly view."""
    latest_df = get_latest_rows(
        read_table(spark, data_dir, "weekly_cases"), "city_id", 52
    )
    return latest_df.selectExpr(
        "city_id", "date", "recency", "coalesce(cases, 0) as cases"
    )


def export_series(spark: SparkSession, data_dir: str, period: str = "12m") -> DataFrame:
    """Export each city's cases, temperature and four-week moving average for the period to CSV and read them back."""
    cases, weather = read_tables(spark, data_dir, "weekly_cases", "weather_weekly")
    return publish.export_series(cases, weather, new_work_path(spark, "export"), period)


def naive_forecast(
    spark: SparkSession, data_dir: str, weeks: int = forecasts.FORECAST_WEEKS
) -> DataFrame:
    """Build the fallback forecast for each city by repeating its latest case count."""
    return forecasts.naive_forecast(
        read_table(spark, data_dir, "weekly_cases"), weeks=weeks
    )


def log_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record this run's fallback forecast in a working copy of the forecast log and return the logged rows."""
    forecast_log = create_working_copy(
        read_table(spark, data_dir, "forecasts"), FORECASTS
    )
    return publish.log_naive_forecast(
        read_table(spark, data_dir, "weekly_cases"), forecast_log.path, RUN_AT
    )


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged forecast for each city and model, exploded into dated weekly values."""
    return forecasts.weekly_values(
        forecasts.newest_by_model(read_table(spark, data_dir, "forecasts"))
    )


def append_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each city's latest logged forecast to its history for the forecast chart."""
    history = join_cases_with_weather(
        *read_tables(spark, data_dir, "weekly_cases", "weather_weekly")
    )
    return forecasts.continue_history(history, read_table(spark, data_dir, "forecasts"))


def named_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly cases view, keyed by city name and date string."""
    return create_cases_view(*read_tables(spark, data_dir, "weekly_cases", "cities"))


def named_weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly weather view, keyed by city name and date string."""
    return create_weather_view(
        *read_tables(spark, data_dir, "weather_weekly", "cities")
    )


def first_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 20 rows of the weekly cases in key order."""
    return preview_rows(
        read_table(spark, data_dir, "weekly_cases"), ["city_id", "date"]
    )


def count_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each fact table, per city and in total."""
    return count_rows(
        {
            name: read_table(spark, data_dir, name)
            for name in ("weekly_cases", "weather_weekly", "raw_cases")
        }
    )


def summarize_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw cases: row count, date range, place count and totals per disease."""
    return summarize(
        read_table(spark, data_dir, "raw_cases"), "city_id", ["dengue", "zika", "chik"]
    )
