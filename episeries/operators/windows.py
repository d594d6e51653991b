"""Build sliding-window model inputs from time series. A window never spans more than one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from episeries.operators.series import get_latest_rows


def feature_vector(columns: Sequence[str]) -> Column:
    """Assemble the given columns, unscaled, into the ``features`` array used to build windows."""
    return expr(f"cast(array({', '.join(columns)}) as array<double>)")


def build_samples(
    series_df: DataFrame, key: str, target: str, lookback: int, horizon: int = 1
) -> DataFrame:
    """Build complete sliding-window samples, each attached to the row of its first target.

    ``x`` holds the ``features`` of the preceding ``lookback`` rows, from ``first_date`` to ``origin_date``.
    ``y`` and ``dates`` hold the targets and dates of ``horizon`` rows, from the current row through
    ``end_date``.
    """
    window_sql = f"partition by {key} order by date"
    horizon_sql = f"{window_sql} rows between current row and {horizon - 1} following"
    windowed_df = series_df.selectExpr(
        "*",
        f"collect_list(features) over ({window_sql} rows between {lookback} preceding and 1 preceding) as x",
        f"collect_list({target}) over ({horizon_sql}) as y",
        f"collect_list(date) over ({horizon_sql}) as dates",
        f"lag(date, {lookback}) over ({window_sql}) as first_date",
        f"lag(date) over ({window_sql}) as origin_date",
        f"lead(date, {horizon - 1}) over ({window_sql}) as end_date",
    )
    return windowed_df.filter("first_date is not null and end_date is not null")


def build_selected_samples(
    series_df: DataFrame,
    key: str,
    target: str,
    lookback: int,
    horizon: int,
    condition: Column,
) -> DataFrame:
    """Build the samples whose first target row matches ``condition``. Expects the output of ``with_position``.

    Windowing repeats each row ``lookback`` times, so the series is first pruned to the required range.
    """
    position = when(condition, col("position"))
    window = Window.partitionBy(key)
    bounds_df = series_df.withColumns(
        {"_from": F.min(position).over(window), "_to": F.max(position).over(window)}
    )
    pruned_df = bounds_df.filter(
        f"position between _from - {lookback} and _to + {horizon - 1}"
    ).drop("_from", "_to")
    return build_samples(pruned_df, key, target, lookback, horizon).filter(condition)


def build_latest_inputs(series_df: DataFrame, key: str, lookback: int) -> DataFrame:
    """Build the latest input window ``x``, from ``first_date`` to ``origin_date``, for each place with enough rows."""
    latest_df = get_latest_rows(
        series_df.select(key, "date", "features"), key, lookback
    )
    inputs_df = latest_df.groupBy(key).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("origin_date"),
        expr("sort_array(collect_list(struct(date, features))).features as x"),
    )
    return inputs_df.filter(f"size(x) = {lookback}")
