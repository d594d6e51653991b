"""Week conventions. Joining tables with different conventions matches no rows, so the convention is always explicit.

A weekly series stores its convention in the metadata of its ``date`` column, which is validated on joins and writes.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_add,
    date_sub,
    dayofweek,
    lit,
    make_date,
    trunc,
    weekday,
    weekofyear,
    when,
)


class WeekMismatchError(ValueError):
    """Two series use different week conventions, so a join would match no rows and a merge would duplicate every week."""


class Week(Enum):
    """A week convention: which seven days form a week, and which of them is used as its date."""

    MONDAY_START = "monday_start"
    SUNDAY_END = "sunday_end"
    SUNDAY_START = "sunday_start"

    def label(self, day: Column | str) -> Column:
        """Return the date that identifies the week containing ``day``."""
        if self is Week.MONDAY_START:
            return date_sub(day, weekday(day))
        if self is Week.SUNDAY_END:
            return date_add(day, 6 - weekday(day))
        return date_sub(day, dayofweek(day) - 1)

    def dating(self, week_date: Column) -> Column:
        """Alias ``week_date``, which must already follow this convention, as ``date`` with the convention in its metadata."""
        return week_date.alias("date", metadata={"week": self.value})


def with_week_convention(df: DataFrame, convention: Week | None) -> DataFrame:
    """Record the week convention in the metadata of a ``date`` column that is known to follow it."""
    return df.withMetadata("date", {"week": convention.value}) if convention else df


def get_week_convention(df: DataFrame) -> Week | None:
    convention = (
        df.schema["date"].metadata.get("week") if "date" in df.columns else None
    )
    return convention and Week(convention)


def require_same_week_convention(left: Week | None, right: Week | None) -> None:
    if left and right and left != right:
        raise WeekMismatchError(
            f"Weeks dated by {left.value} cannot meet weeks dated by {right.value}."
        )


def add_weeks(day: Column | str, weeks: Column | int) -> Column:
    return date_add(day, weeks * 7)


def epiweek_start(year: Column, week: Column) -> Column:
    """Return the Sunday that starts an epidemiological week, defined as the day before that ISO week's Monday.

    Returns null if the year is not four digits or has no such week (for example, week 53 of 2021).
    """
    # January 4 always falls in ISO week 1.
    first_monday = trunc(make_date(year.cast("int"), lit(1), lit(4)), "week")
    monday = add_weeks(first_monday, week.cast("int") - 1)
    in_range = year.between(1000, 9999) & week.between(1, 53)
    return when(in_range, when(weekofyear(monday) == week, date_sub(monday, 1)))
