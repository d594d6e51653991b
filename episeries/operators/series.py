"""Per-place time series operations. Window frames are row-based, so fill gaps first if offsets must be in weeks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, desc, expr, row_number

from episeries.functions.numbers import finite_or_zero


def date_ordered_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("date")


def lag_columns(column: str, lags: Iterable[int], key: str) -> dict[str, Column]:
    """Build ``<column>_lag<n>`` columns holding the value from n rows earlier."""
    return {
        f"{column}_lag{n}": expr(
            f"lag({column}, {n}) over (partition by {key} order by date)"
        )
        for n in lags
    }


def moving_mean(column: str, window_size: int, key: str) -> Column:
    """Return the mean of the non-null values in the current row and up to ``window_size - 1`` preceding rows."""
    return expr(
        f"avg({column}) over (partition by {key} order by date rows {window_size - 1} preceding)"
    )


def moving_mean_columns(
    column: str, window_sizes: Iterable[int], key: str
) -> dict[str, Column]:
    """Build ``<column>_mm<n>`` columns holding the moving mean over n rows."""
    return {f"{column}_mm{n}": moving_mean(column, n, key) for n in window_sizes}


def with_position(series_df: DataFrame, key: str) -> DataFrame:
    """Add ``position``, the 1-based row number within each place, and ``length``, the place's row count."""
    window = date_ordered_window(key)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return series_df.withColumns(
        {"position": row_number().over(window), "length": count("*").over(unbounded)}
    )


def get_latest_rows(series_df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Return the latest ``num_rows`` rows per place, with a ``recency`` rank that is 1 for the latest."""
    recency = row_number().over(Window.partitionBy(key).orderBy(desc("date")))
    return series_df.withColumn("recency", recency).filter(f"recency <= {num_rows}")


def filter_trailing_months(
    series_df: DataFrame, key: str, months: int | None
) -> DataFrame:
    """Keep rows within ``months`` of each place's latest date, or all rows if ``months`` is None."""
    if months is None:
        return series_df
    with_last_date_df = series_df.withColumn(
        "_last", F.max("date").over(Window.partitionBy(key))
    )
    return with_last_date_df.filter(col("date") >= add_months("_last", -months)).drop(
        "_last"
    )


def filter_min_history(series_df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keep the series that have at least ``min_rows`` rows."""
    with_count_df = series_df.withColumn(
        "_rows", count("*").over(Window.partitionBy(key))
    )
    return with_count_df.filter(f"_rows >= {min_rows}").drop("_rows")


def find_short_series(series_df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Return the places that ``filter_min_history`` drops, with their row count as ``weeks``."""
    return (
        series_df.groupBy(key)
        .agg(count("*").alias("weeks"))
        .filter(f"weeks < {min_rows}")
    )


def fill_missing(series_df: DataFrame, key: str, measures: Iterable[str]) -> DataFrame:
    """Impute null and NaN measures per place: forward-fill, then back-fill leading gaps, then default to 0.

    Infinities are propagated like any other value and then replaced with 0, so all results are finite.
    """

    def impute(name: str) -> Column:
        value_sql = f"nanvl({name}, null)"
        window_sql = (
            f"partition by {key} order by date rows between unbounded preceding"
        )
        ffill_sql = f"last({value_sql}, true) over ({window_sql} and current row)"
        bfill_sql = (
            f"first({value_sql}, true) over ({window_sql} and unbounded following)"
        )
        return expr(f"coalesce({ffill_sql}, {bfill_sql})")

    imputed_df = series_df.withColumns({name: impute(name) for name in measures})
    return imputed_df.withColumns(
        {name: finite_or_zero(col(name)) for name in measures}
    )
