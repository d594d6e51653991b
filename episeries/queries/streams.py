"""Streaming queries over the tables in a data directory. Each processes all available input and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episeries.queries.loads import create_working_copy
from episeries.runtime.workspace import new_work_path
from episeries.sources.tables import read_table, stream_table
from episeries.store import schemas
from episeries.store.table import Table
from episeries.streaming.kpis import refresh_kpis
from episeries.streaming.observations import (
    log_observations,
    read_observation_log,
    refresh_daily_weather,
)
from episeries.streaming.weekly import (
    refresh_from_archives,
    refresh_from_notifications,
    refresh_from_reports,
)


def stream_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every valid weather poll to the observation log and return the log."""
    path = new_work_path(spark, "observations")
    for query in log_observations(stream_table(spark, data_dir, "weather_polls"), path):
        query.awaitTermination()
    return read_observation_log(spark, path)


def stream_daily_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate polls into daily weather per city, deduplicating by city and observation time."""
    path = new_work_path(spark, "raw-weather")
    cities = read_table(spark, data_dir, "cities")
    refresh_daily_weather(
        stream_table(spark, data_dir, "weather_polls"), cities, path
    ).awaitTermination()
    daily_df = Table(spark, path, schemas.RAW_WEATHER).read()
    return daily_df.select("city_id", "date", "tmed", "prcp", "umid", "observations")


def stream_weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate case reports into weekly cases per place, with later rows superseding earlier ones."""
    path = new_work_path(spark, "live-cases")
    refresh_from_reports(
        stream_table(spark, data_dir, "case_reports"), path
    ).awaitTermination()
    return Table(spark, path, schemas.LIVE_CASES).read()


def stream_coded_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weekly totals from the notification stream into a working copy of the weekly cases."""
    path = create_working_copy(
        read_table(spark, data_dir, "weekly_cases"), schemas.WEEKLY_CASES
    ).path
    cities = read_table(spark, data_dir, "cities")
    refresh_from_notifications(
        stream_table(spark, data_dir, "notifications"), cities, path
    ).awaitTermination()
    return Table(spark, path, schemas.WEEKLY_CASES).read()


def stream_weather_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate overlapping archive responses into weekly weather per city."""
    path = new_work_path(spark, "live-weather")
    refresh_from_archives(
        stream_table(spark, data_dir, "api_responses"), path
    ).awaitTermination()
    return Table(spark, path, schemas.LIVE_WEATHER).read()


def stream_latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's latest case count, week-over-week change and four-week moving average."""
    path = new_work_path(spark, "live-kpis")
    refresh_kpis(stream_table(spark, data_dir, "weekly_cases"), path).awaitTermination()
    return Table(spark, path, schemas.LIVE_KPIS).read().drop("recent")
