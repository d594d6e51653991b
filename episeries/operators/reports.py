"""Cleaning case reports: string-typed rows with a place name, a date, a count per disease and a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from episeries.functions.dates import day_first_vote, parse_date, parse_date_lenient
from episeries.functions.names import place_slug
from episeries.functions.numbers import (
    sum_columns,
    parse_count,
    parse_truncated_integer,
)
from episeries.functions.weeks import Week
from episeries.operators.columns import with_columns_no_pushdown
from episeries.operators.joins import join_lookup
from episeries.operators.merge import collapse_updates
from episeries.operators.places import build_slug_lookup, with_place_slug
from episeries.operators.rollup import (
    roll_up_dense,
    roll_up_by_place_name,
    fill_missing_weeks,
)

DISEASE_COLUMNS = (
    "dengue_cases",
    "zika_cases",
    "chikungunya_cases",
    "febre_amarela_cases",
)


def with_report_keys(reports: DataFrame) -> DataFrame:
    """Add the ``place`` slug and parse the ISO ``date``. Each is null if its source value is invalid."""
    return with_columns_no_pushdown(
        with_place_slug(reports, "municipality"), date=parse_date("date")
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep the reports that have both a valid ``place`` and a valid ``date``."""
    return with_report_keys(reports).dropna(subset=["place", "date"])


def parse_dates_by_file(reports: DataFrame) -> DataFrame:
    """Parse ``date``, treating a whole file as ``day_first`` if over half of its dates fail to parse as month-first."""
    flagged = _flag_files(reports, "day_first", F.sum(day_first_vote("date")) > 0)
    return flagged.withColumn("date", parse_date_lenient("date", col("day_first")))


def repair_zero_totals(reports: DataFrame) -> DataFrame:
    """Parse the counts. For files whose totals sum to 0, recompute them from the disease counts and set ``derived``."""
    return _with_totals(reports, F.sum(parse_count("total_cases")) == 0)


def fill_missing_totals(reports: DataFrame) -> DataFrame:
    """Parse the counts. For files with no totals, compute them from the disease counts and set ``derived``."""
    return _with_totals(reports, count("total_cases") == 0)


def aggregate_weekly_totals(reports: DataFrame) -> DataFrame:
    """Aggregate ``total_cases`` to a dense weekly series per place (weeks ending Sunday)."""
    with_dates = with_columns_no_pushdown(reports, date=parse_date("date")).dropna(
        subset="date"
    )
    parsed = with_dates.withColumn("total_cases", parse_count("total_cases"))
    weekly = roll_up_by_place_name(
        parsed, "municipality", place_slug, Week.SUNDAY_END, ["total_cases"]
    )
    return fill_missing_weeks(weekly, "place", ["total_cases"])


def aggregate_weekly_diseases(reports: DataFrame) -> DataFrame:
    """Aggregate per-disease and total counts to a dense weekly series per place (weeks ending Sunday)."""
    valid_reports = filter_valid_reports(fill_missing_totals(reports))
    return roll_up_dense(
        valid_reports, "place", Week.SUNDAY_END, [*DISEASE_COLUMNS, "total_cases"]
    )


def build_weekly_updates(reports: DataFrame, cities: DataFrame) -> DataFrame:
    """Collapse reports in ``row_id`` order into one update of the weekly case table per known city and week."""
    updates = filter_valid_reports(reports).select(
        "row_id",
        "place",
        Week.MONDAY_START.label("date").alias("date"),
        sum_columns(map(parse_count, DISEASE_COLUMNS)).alias("cases"),
        parse_truncated_integer("total_cases").alias("total_cases"),
    )
    collapsed = collapse_updates(
        updates, ["place", "date"], ["row_id"], keep_known=["total_cases"]
    )
    return collapsed.join(build_slug_lookup(cities), "place").drop("place")


def _with_totals(reports: DataFrame, derive_if: Column) -> DataFrame:
    parsed = _flag_files(reports, "derived", derive_if).withColumns(
        {name: parse_count(name) for name in DISEASE_COLUMNS}
    )
    summed = parsed.withColumn("disease_sum", expr(" + ".join(DISEASE_COLUMNS)))
    total = when(col("derived"), col("disease_sum")).otherwise(
        parse_count("total_cases")
    )
    return summed.withColumn("total_cases", total)


def _flag_files(reports: DataFrame, flag_col: str, condition: Column) -> DataFrame:
    """Evaluate an aggregate condition per file and add the result to each row as ``flag_col``.

    A window would shuffle each file into a single task, causing skew when one file makes up most of the input.
    """
    flagged_files = (
        reports.groupBy("file_name").agg(condition.alias(flag_col)).filter(flag_col)
    )
    return join_lookup(reports, flagged_files, "file_name").fillna(False, [flag_col])
