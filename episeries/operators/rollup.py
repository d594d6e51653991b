"""Aggregate dated rows into weekly time series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    inline,
    lead,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
)

from episeries.functions.weeks import Week, get_week_convention, with_week_convention

WEATHER_MEASURES = ("temp", "prec", "umid")

# A theta sketch keeps the 2^14 smallest hashes. It is exact up to that many distinct values and has a standard
# error of 0.8% beyond that. Its estimate does not depend on row order.
_SKETCH_BITS = 14


def roll_up(
    df: DataFrame,
    keys: Sequence[str],
    week: Week,
    sums: Sequence[str],
    means: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per key and week, omitting weeks without data. An all-null sum or mean is null."""
    agg_exprs = [
        *(f"sum({name}) as {name}" for name in sums),
        *(f"avg({name}) as {name}" for name in means),
    ]
    return df.groupBy(*keys, week.dating(week.label("date"))).agg(*map(expr, agg_exprs))


def roll_up_by_place_name(
    df: DataFrame,
    name_col: str,
    normalize_name: Callable[[str], Column],
    week: Week,
    sums: Sequence[str],
    means: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate weekly by ``keys`` and the ``place`` normalized from a free-text name, dropping null places.

    Name normalization is expensive and disables code generation for its whole projection. Rows are therefore
    pre-aggregated by raw name, and only those partial aggregates are normalized and combined.
    """
    sum_exprs = (F.sum(name).alias(name) for name in (*sums, *means))
    count_exprs = (count(name).alias(f"{name}_count") for name in means)
    partial_df = df.groupBy(*keys, name_col, week.dating(week.label("date"))).agg(
        *sum_exprs, *count_exprs
    )
    normalized_df = partial_df.withColumn("place", normalize_name(name_col)).dropna(
        subset="place"
    )
    return normalized_df.groupBy(*keys, "place", "date").agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            try_divide(F.sum(name), F.sum(f"{name}_count")).alias(name)
            for name in means
        ),
    )


def roll_up_weather(daily_df: DataFrame, key: str) -> DataFrame:
    """Compute mean temperature, mean humidity and total precipitation per Monday-start week.

    A week without precipitation readings gets null rather than 0, so it cannot overwrite a stored value.
    """
    weekly_df = roll_up(
        daily_df, [key], Week.MONDAY_START, sums=["prec"], means=["temp", "umid"]
    )
    return weekly_df.select(key, "date", *WEATHER_MEASURES)


def roll_up_dense(
    df: DataFrame, key: str, week: Week, sums: Sequence[str], means: Sequence[str] = ()
) -> DataFrame:
    """Aggregate weekly and fill gaps between each place's first and last week with 0 for sums and null for means."""
    return fill_missing_weeks(roll_up(df, [key], week, sums, means), key, sums, means)


def fill_missing_weeks(
    weekly_df: DataFrame, key: str, sums: Sequence[str], means: Sequence[str] = ()
) -> DataFrame:
    # Explode each row into its own week plus any missing weeks before the next row, avoiding a calendar join.
    with_next_df = weekly_df.withColumn(
        "_next", lead("date").over(Window.partitionBy(key).orderBy("date"))
    )
    offsets_df = with_next_df.selectExpr(
        "*", "explode(sequence(0, coalesce(datediff(_next, date), 1) - 1, 7)) as _days"
    )
    dense_df = offsets_df.selectExpr(
        key,
        "date_add(date, _days) as date",
        *(f"coalesce(if(_days = 0, {name}, null), 0) as {name}" for name in sums),
        *(f"if(_days = 0, {name}, null) as {name}" for name in means),
    )
    return with_week_convention(dense_df, get_week_convention(weekly_df))


def roll_up_all_conventions(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Compute weekly sums under every week convention, identified by the ``convention`` column."""
    # MONDAY_START and SUNDAY_END cover the same seven days, so only two conventions need to be aggregated.
    conventions = (Week.MONDAY_START, Week.SUNDAY_START)
    labels = (
        struct(lit(week.value).alias("kind"), week.label("date").alias("date"))
        for week in conventions
    )
    labelled_df = df.select(key, count_col, inline(array(*labels)))
    sums_df = labelled_df.groupBy("kind", key, "date").agg(
        F.sum(count_col).alias(count_col)
    )
    monday = Week.MONDAY_START.value
    sunday = Week.SUNDAY_END.value
    all_df = sums_df.selectExpr(
        "*",
        f"explode(if(kind = '{monday}', array(kind, '{sunday}'), array(kind))) as convention",
    )
    return all_df.selectExpr(
        "convention",
        key,
        f"date_add(date, if(convention = '{sunday}', 6, 0)) as date",
        count_col,
    )


def estimate_reporting_coverage(df: DataFrame, key: str) -> DataFrame:
    """Return the row count and approximate distinct place count per Monday-start week and overall (``all``)."""
    weekly_df = df.groupBy(Week.MONDAY_START.label("date").alias("week")).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(key, _SKETCH_BITS).alias("sketch"),
    )
    total_df = weekly_df.selectExpr(
        "'all'",
        "coalesce(sum(row_count), 0)",
        f"theta_union_agg(sketch, {_SKETCH_BITS})",
    )
    periods_df = weekly_df.selectExpr(
        "string(week) as period", "row_count", "sketch"
    ).union(total_df)
    return periods_df.select(
        "period", "row_count", theta_sketch_estimate("sketch").alias("places")
    )
