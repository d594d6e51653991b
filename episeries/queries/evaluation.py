"""Queries that evaluate logged and naive fallback forecasts against actual weekly cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episeries.operators import accuracy
from episeries.queries.run_dates import YEAR_ENDS
from episeries.runtime.workspace import new_work_path, write_and_read
from episeries.sources.tables import read_table, read_tables


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for all logged forecasts, per city and model."""
    return accuracy.errors_by_model(_load_scored_values(spark, data_dir))


def best_model_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged model with the lowest one-week-ahead MAE for each city."""
    return accuracy.best_models(
        *read_tables(spark, data_dir, "forecasts", "weekly_cases")
    )


def approx_forecast_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower and upper prediction interval offsets from past residuals, per model and step."""
    return accuracy.residual_bounds(_load_scored_values(spark, data_dir))


def backtest_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the naive forecast at three year-end cutoffs, then save and return the metrics per city."""
    metrics = accuracy.naive_backtest(
        read_table(spark, data_dir, "weekly_cases"), YEAR_ENDS
    )
    return write_and_read(metrics, new_work_path(spark, "naive-backtest"))


def _load_scored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.scored_values(
        *read_tables(spark, data_dir, "forecasts", "weekly_cases")
    )
