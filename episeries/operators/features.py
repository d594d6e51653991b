"""Feature tables for the forecasting models."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count_if,
    datediff,
    lit,
    month,
    sin,
    weekofyear,
)

from episeries.functions.numbers import finite_or_null
from episeries.functions.weeks import Week
from episeries.operators.joins import join_series
from episeries.operators.reports import fill_missing_totals, filter_valid_reports
from episeries.operators.rollup import WEATHER_MEASURES, roll_up, roll_up_dense
from episeries.operators.series import (
    fill_missing,
    lag_columns,
    moving_mean,
    moving_mean_columns,
)

# Lag offsets and rolling-mean window sizes for the wide feature table, in rows.
CASE_LAGS = range(1, 13)
WEATHER_LAGS = (1, 2, 4, 8)
ROLLING_MEAN_WINDOWS = (2, 4, 8)
WEEKS_PER_SEASON = 52

# Input features of the station model, in the order it expects.
STATION_FEATURES = (
    "temp_min",
    "temp_media",
    "temp_max",
    "umi_media",
    "umi_min",
    "chuva",
    "pressao_media",
    "vento_rajada_max",
    "vento_vel_media",
    "ponto_orvalho_media",
    "total_cases_lag1",
    "total_cases_lag2",
)

# Input features of the tuned model.
IMPUTED_FEATURES = ("cases", *WEATHER_MEASURES)

_STATION_COUNTS = ("total_cases", "dengue_cases", "zika_cases", "chikungunya_cases")


def nullify_non_finite_weather(weather: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the weekly weather measures with null."""
    return weather.withColumns(
        {name: finite_or_null(col(name)) for name in WEATHER_MEASURES}
    )


def filter_known_counts(cases: DataFrame) -> DataFrame:
    """Keep weeks with a non-null case count, read from ``cases`` or else the legacy ``total_cases`` column."""
    count = coalesce(
        *(name for name in ("cases", "total_cases") if name in cases.columns)
    )
    return cases.withColumn("cases", count).drop("total_cases").dropna(subset="cases")


def join_cases_with_weather(
    cases: DataFrame, weather: DataFrame, key: str = "city_id"
) -> DataFrame:
    """Left-join weekly cases with weather measures, treating non-finite measures as null."""
    measures = nullify_non_finite_weather(weather).select(
        key, "date", *WEATHER_MEASURES
    )
    return join_series(cases.select(key, "date", "cases"), measures, key)


def build_imputed_series(
    cases: DataFrame, weather: DataFrame | None, key: str = "city_id"
) -> DataFrame:
    """Return weeks with a case count, with missing weather imputed. If ``weather`` is None, all measures are 0."""
    counts = filter_known_counts(cases).select(key, "date", "cases")
    if weather is None:
        return counts.withColumns(dict.fromkeys(WEATHER_MEASURES, lit(0.0)))
    return fill_missing(
        join_series(counts, weather.select(key, "date", *WEATHER_MEASURES), key),
        key,
        WEATHER_MEASURES,
    )


def seasonal_features(origin: Column) -> dict[str, Column]:
    """Return the sine and cosine encoding of a 52-week cycle starting at ``origin``, and the month."""
    angle = datediff("date", origin) / 7 * (2 * math.pi) / WEEKS_PER_SEASON
    return {"s_sin": sin(angle), "s_cos": cos(angle), "month": month("date")}


def build_features(
    cases: DataFrame,
    weather: DataFrame,
    key: str = "city_id",
    origin: dt.date | None = None,
) -> DataFrame:
    """Build the wide feature table: place, date, cases and 42 weather, lag, rolling-mean and seasonal features.

    The seasonal cycle starts at the table's earliest date. Pass ``origin`` to keep it stable across backfills.
    """
    features = lag_columns("cases", CASE_LAGS, key)
    for name in WEATHER_MEASURES:
        features |= lag_columns(name, WEATHER_LAGS, key) | moving_mean_columns(
            name, ROLLING_MEAN_WINDOWS, key
        )
    features |= moving_mean_columns("cases", ROLLING_MEAN_WINDOWS, key)
    first_date = cases.agg(F.min("date")).scalar() if origin is None else lit(origin)
    return (
        join_cases_with_weather(cases, weather, key)
        .withColumns(features)
        .withColumns(seasonal_features(first_date))
    )


def get_feature_names(features: DataFrame, key: str = "city_id") -> list[str]:
    """Return the model input columns of a ``build_features`` result, in order."""
    return [name for name in features.columns if name not in (key, "date", "cases")]


def build_compact_features(
    cases: DataFrame, weather: DataFrame, key: str = "city_id"
) -> DataFrame:
    """Build the compact feature table for serving: four-week rolling mean, weather, two lags and the ISO week."""
    lag1, lag2 = (
        lag.cast("double") for lag in lag_columns("cases", (1, 2), key).values()
    )
    return join_cases_with_weather(cases, weather, key).select(
        key,
        "date",
        "cases",
        moving_mean("cases", 4, key).alias("mm4"),
        *WEATHER_MEASURES,
        lag1.alias("lag1"),
        lag2.alias("lag2"),
        weekofyear("date").alias("weekofyear"),
    )


def compute_training_readiness(
    features: DataFrame, sequence_length: int, key: str = "city_id"
) -> DataFrame:
    """Count each place's complete ``build_features`` rows and the samples of ``sequence_length`` rows they yield."""
    has_weather = " and ".join(f"{name} is not null" for name in WEATHER_MEASURES)
    is_complete = " and ".join(f"{name} is not null" for name in features.columns)
    flagged = features.selectExpr(
        key,
        f"{has_weather} as has_weather",
        f"if({is_complete}, date, null) as complete_date",
    )
    counts = flagged.groupBy(key).agg(
        F.count("*").alias("case_weeks"),
        count_if("has_weather").alias("weather_weeks"),
        F.count("complete_date").alias("complete_weeks"),
        F.min("complete_date").alias("first_complete"),
        F.max("complete_date").alias("last_complete"),
    )
    sample_count = f"greatest(complete_weeks - {sequence_length - 1}, 0)"
    return counts.selectExpr(
        "*", f"{sample_count} as samples", f"{sample_count} > 0 as ready"
    )


def aggregate_weekly_station_weather(readings: DataFrame) -> DataFrame:
    """Aggregate readings to a dense weekly series per place (weeks ending Sunday): sum rainfall, average the rest."""
    mean_columns = [
        name
        for name in readings.columns
        if name not in ("place", "station", "date", "chuva")
    ]
    return roll_up_dense(readings, "place", Week.SUNDAY_END, ["chuva"], mean_columns)


def join_weather_with_cases(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Left-join weekly station weather with weekly case counts, filling 0 for weeks without a report."""
    cases = roll_up(
        filter_valid_reports(fill_missing_totals(reports)),
        ["place"],
        Week.SUNDAY_END,
        _STATION_COUNTS,
    )
    return join_series(
        aggregate_weekly_station_weather(readings), cases, "place"
    ).fillna(0, list(_STATION_COUNTS))


def station_features(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Build the station model's target and twelve features, dropping weeks with missing values."""
    lagged = join_weather_with_cases(readings, reports).withColumns(
        lag_columns("total_cases", (1, 2), "place")
    )
    return lagged.select("place", "date", "total_cases", *STATION_FEATURES).dropna()
