"""Numeric parsing for string columns, and handling of NaN and infinity."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, nanvl, replace, substring_index

from episeries.functions.text import extract_full_match

# A plain cast would also accept "NaN", "Infinity", "1d" and hexadecimal floats.
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?"
_INTEGER_PATTERN = r"[+-]?+[0-9]++"


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    # Zero times infinity is NaN. Unlike CASE WHEN, this form lets Spark evaluate an expensive expression only once.
    return nanvl(value + value * 0.0, lit(None))


def finite_or_zero(value: Column) -> Column:
    return coalesce(finite_or_null(value), lit(0.0))


def normalize_decimal_separator(
    cell: Column | str, separator: Column | str = ","
) -> Column:
    """Replace the decimal separator, given as a literal character or a column, with a period."""
    return replace(cell, lit(separator), lit("."))


def parse_number(cell: Column | str) -> Column:
    """Parse a finite decimal number, returning null for missing-value markers such as ``NA`` and any other text."""
    return finite_or_null(extract_full_match(cell, _NUMBER_PATTERN).try_cast("double"))


def parse_integer(cell: Column | str) -> Column:
    """Parse a 64-bit integer written without a fraction or exponent, returning null otherwise."""
    return extract_full_match(cell, _INTEGER_PATTERN).try_cast("bigint")


def parse_truncated_integer(cell: Column | str) -> Column:
    """Parse a number and truncate it toward zero, returning null if it is non-numeric or overflows 64 bits."""
    # Parse plain digits exactly. Only forms such as .5 and 1e3 are cast through a double.
    exact_value = substring_index(
        extract_full_match(cell, _INTEGER_PATTERN + r"\.?+[0-9]*+"), ".", 1
    ).try_cast("bigint")
    fallback_value = (
        extract_full_match(cell, r"(?=.*[.eE])" + _NUMBER_PATTERN)
        .try_cast("double")
        .try_cast("bigint")
    )
    return coalesce(exact_value, fallback_value)


def parse_count(cell: Column | str) -> Column:
    """Parse a case count, truncating toward zero and defaulting to 0 for null or unparseable values."""
    return coalesce(parse_truncated_integer(cell), lit(0))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer with ties toward positive infinity, so -2.5 becomes -2."""
    return floor(value + 0.5)
