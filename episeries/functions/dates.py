"""Date parsing for string columns whose day/month order may be unknown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    isnull,
    regexp_replace,
    unix_seconds,
    when,
)

from episeries.functions.text import SPACE, extract_full_match

_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_SLASH_DATE_PATTERN = (
    rf"\A{SPACE}*+([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){SPACE}*+\z"
)
_MONTH_FIRST_REPLACEMENT = "$3-$1-$2"
_DAY_FIRST_REPLACEMENT = "$3-$2-$1"


def parse_date(cell: Column | str) -> Column:
    """Parse the trimmed value as a ``yyyy-M-d`` date, returning null unless the whole value is a valid date."""
    return extract_full_match(cell, _ISO_DATE_PATTERN).try_cast("date")


def day_first_vote(cell: Column | str) -> Column:
    """Return a vote for inferring a file's date order: 1 if the value fails to parse as month-first, else -1.

    A file is parsed as day-first if the sum of its votes is positive.
    """
    return when(
        isnull(
            parse_date(
                regexp_replace(cell, _SLASH_DATE_PATTERN, _MONTH_FIRST_REPLACEMENT)
            )
        ),
        1,
    ).otherwise(-1)


def parse_date_lenient(cell: Column | str, day_first: Column) -> Column:
    """Parse an ISO date, a slash-separated date in the given order, or an ISO date with extraneous characters."""
    replacement = when(day_first, _DAY_FIRST_REPLACEMENT).otherwise(
        _MONTH_FIRST_REPLACEMENT
    )
    return coalesce(
        parse_date(cell),
        parse_date(regexp_replace(cell, _SLASH_DATE_PATTERN, replacement)),
        # Keep "W" so that an ISO week date such as 2024-W05-1 is not parsed as May 1.
        parse_date(regexp_replace(cell, "[^0-9W-]", "")),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
