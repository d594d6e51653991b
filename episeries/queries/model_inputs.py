"""Queries that build model inputs from the weekly tables: features, scaling, windows and splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from episeries.learning.recipe import (
    MULTI_HORIZON_CONFIG,
    STATION_CONFIG,
    UNIVARIATE_CONFIG,
)
from episeries.operators import features
from episeries.operators.scaling import (
    fit_by_place,
    fit_range,
    fit_standard,
    load_scaler,
)
from episeries.operators.series import filter_min_history, with_position
from episeries.operators.splits import holdout_split, random_split, tail_split
from episeries.operators.windows import feature_vector, build_samples
from episeries.plans.publish import store_compact_features, store_feature_table
from episeries.plans.tuning import DEFAULT_SETTINGS, fit_window_scalers
from episeries.runtime.workspace import materialize, new_work_path
from episeries.sources.stations import station_readings
from episeries.sources.tables import read_table, read_tables

TUNED_LOOKBACK = DEFAULT_SETTINGS.lookback


def read_weekly_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "weekly_cases", "weather_weekly")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the 45-column table of case and weather lags, moving averages and seasonal features."""
    return store_feature_table(
        *read_weekly_tables(spark, data_dir), new_work_path(spark, "features")
    )


def compact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the compact feature table used for serving."""
    return store_compact_features(
        *read_weekly_tables(spark, data_dir), new_work_path(spark, "compact-features")
    )


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's usable history, excluding missing weather and lag warm-up, and whether it is enough to train."""
    feature_table = features.build_features(*read_weekly_tables(spark, data_dir))
    return features.compute_training_readiness(
        feature_table, MULTI_HORIZON_CONFIG.lookback + MULTI_HORIZON_CONFIG.horizon
    )


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cases with weather and impute missing measures so that all model inputs are finite."""
    return features.build_imputed_series(*read_weekly_tables(spark, data_dir))


def station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station model's twelve features and target for each place and week with no missing values."""
    readings = station_readings(read_table(spark, data_dir, "station_days"))
    return features.station_features(
        readings, read_table(spark, data_dir, "case_reports")
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale case counts to [0, 1] over the whole table and inverse-transform them. Saves the scaler."""
    counts = (
        read_table(spark, data_dir, "weekly_cases")
        .select("city_id", "date", "cases")
        .dropna()
    )
    data_range = fit_range(counts, "cases")
    scaler = data_range.scaler()
    scaler.save(spark, new_work_path(spark, "scaler"))
    bounds = {
        "data_min": lit(data_range.low).cast("bigint"),
        "data_max": lit(data_range.high).cast("bigint"),
    }
    scaled = counts.withColumns(bounds | {"scaled": scaler.vector()[0]})
    return scaled.withColumn("restored", scaler.restore(col("scaled")))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the complete feature rows across all cities. Saves the feature and target scalers separately."""
    complete_rows = materialize(
        features.build_features(*read_weekly_tables(spark, data_dir)).dropna(),
        "features",
    )
    feature_names = features.get_feature_names(complete_rows)
    scaler = fit_standard(complete_rows, [*feature_names, "cases"])
    feature_scaler = scaler.only(feature_names)
    target_scaler = scaler.only(["cases"])
    feature_scaler.save(spark, new_work_path(spark, "feature-scaler"))
    target_scaler.save(spark, new_work_path(spark, "target-scaler"))
    return complete_rows.select(
        "city_id",
        "date",
        feature_scaler.vector().alias("features"),
        target_scaler.vector()[0].alias("target"),
    )


def scale_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize station features within each place that has enough history for one sample. Saves the scalers."""
    eligible = filter_min_history(
        station_features(spark, data_dir),
        "place",
        STATION_CONFIG.lookback + STATION_CONFIG.horizon,
    )
    series = materialize(eligible, "station-features")
    scaler_path = new_work_path(spark, "place-scalers")
    fit_by_place(series, "place", features.STATION_FEATURES).save(spark, scaler_path)
    return (
        load_scaler(spark, scaler_path)
        .apply(series)
        .select("place", "date", "features", "total_cases")
    )


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 8-week sliding windows of scaled station features, with the next week's case count as the target."""
    samples = build_samples(
        scale_by_place(spark, data_dir), "place", "total_cases", STATION_CONFIG.lookback
    )
    return samples.selectExpr("place", "date", "first_date", "x", "total_cases as y")


def horizon_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 24-week sliding windows of all features, with the next 12 case counts as targets."""
    complete_rows = features.build_features(
        *read_weekly_tables(spark, data_dir)
    ).dropna()
    series = complete_rows.withColumn(
        "features", feature_vector(features.get_feature_names(complete_rows))
    )
    samples = build_samples(
        series,
        "city_id",
        "cases",
        MULTI_HORIZON_CONFIG.lookback,
        MULTI_HORIZON_CONFIG.horizon,
    )
    return samples.select("city_id", "origin_date", "end_date", "x", "y")


def scale_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize training and validation windows with a scaler fitted on the training windows only."""
    series = with_position(fill_gaps(spark, data_dir), "city_id")
    (scaler,) = fit_window_scalers(series, [TUNED_LOOKBACK])
    samples = build_samples(
        scaler.apply(series), "city_id", "cases", TUNED_LOOKBACK
    ).filter(lit(scaler.rows > 0))
    return samples.select(
        "city_id",
        "date",
        tail_split(TUNED_LOOKBACK).alias("split"),
        "x",
        col("cases").alias("y"),
    )


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each city's samples chronologically into training, validation and a final test year."""
    counts = read_table(spark, data_dir, "weekly_cases").dropna(subset="cases")
    return _select_split_targets(counts, holdout_split(UNIVARIATE_CONFIG.lookback))


def split_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each city's samples chronologically, holding out the latest 20% for validation."""
    return _select_split_targets(
        features.filter_known_counts(read_table(spark, data_dir, "weekly_cases")),
        tail_split(TUNED_LOOKBACK),
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign station model samples to a reproducible random split: 80% training, 10% validation and 10% test."""
    series = with_position(station_features(spark, data_dir), "place")
    return series.select(
        "place", "date", random_split("place", STATION_CONFIG.lookback).alias("split")
    ).dropna()


def _select_split_targets(counts: DataFrame, split_col: Column) -> DataFrame:
    with_split = with_position(counts, "city_id").withColumn("split", split_col)
    return with_split.dropna(subset="split").selectExpr(
        "city_id", "date", "cases as y", "split"
    )
