"""Normalization of place names and municipality codes into consistent join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from episeries.functions.text import (
    SPACE,
    fold,
    has_text,
    strip_accents,
    title_case,
    trim,
    extract_full_match,
)

CODE_LENGTH = 7


def match_key(name: Column | str) -> Column:
    """Strip accents, lowercase and trim the name, preserving internal whitespace."""
    return trim(fold(name))


def place_slug(name: Column | str) -> Column:
    """Return the grouping and join key for time series, such as ``sao_joao``, or null for a blank name."""
    return when(has_text(name), _replace_whitespace(match_key(name), "_"))


def lookup_key(name: Column | str) -> Column:
    """Return the place lookup key: unaccented, lowercase and untrimmed, with each space replaced by an underscore."""
    return translate(fold(name), " ", "_")


def url_key(name: Column | str) -> Column:
    """Return the URL key: unaccented, lowercase and untrimmed, with each whitespace run replaced by an underscore."""
    return _replace_whitespace(fold(name), "_")


def file_key(name: Column | str) -> Column:
    """Return a filename-safe key of ASCII letters, digits and underscores, preserving case."""
    return regexp_replace(
        _replace_whitespace(trim(strip_accents(name)), "_"), "[^A-Za-z0-9_]", ""
    )


def header_key(name: Column | str) -> Column:
    """Strip accents, lowercase and trim a header, collapsing each whitespace run to a single space."""
    return _replace_whitespace(match_key(name), " ")


def display_name(name: Column | str) -> Column:
    """Format a name for display, keeping any accents: ``olhos-d'agua_do norte`` becomes ``Olhos-D'Agua Do Norte``."""
    return title_case(regexp_replace(trim(name), f"{SPACE}+|_", " "))


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def csv_stem(path: Column | str) -> Column:
    """Return the file name without its ``.csv`` extension."""
    return regexp_replace(file_name(path), r"\.csv\z", "")


def place_name_from_path(path: Column | str) -> Column:
    """Derive a place name from the file stem by replacing hyphens and underscores with spaces."""
    return translate(csv_stem(path), "-_", "  ")


def zero_pad_code(code: Column | str) -> Column:
    """Left-pad a municipality code with zeros. Longer codes are not truncated, and blank codes become null."""
    full_length_code = extract_full_match(code, f"[0-9]{{{CODE_LENGTH}}}")
    trimmed = nullif(trim(code), lit(""))
    return coalesce(
        full_length_code,
        lpad(trimmed, greatest(length(trimmed), lit(CODE_LENGTH)), "0"),
    )


def _replace_whitespace(text: Column, separator: str) -> Column:
    return regexp_replace(text, f"{SPACE}+", separator)
