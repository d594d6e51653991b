"""Read weather files with arbitrary layouts, detecting the measure columns from their headers."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, isnotnull, transform, when

from episeries.functions.dates import parse_date_lenient
from episeries.functions.names import display_name, match_key, place_name_from_path
from episeries.functions.numbers import parse_number
from episeries.functions.text import has_text
from episeries.operators.columns import with_columns_no_pushdown
from episeries.operators.rollup import WEATHER_MEASURES
from episeries.sources.delimited import (
    LineSum,
    day_first_votes,
    explode_cells,
    first_matching_alias,
    header_index,
    numeric_cell,
    open_csv,
    with_line_sums,
)


@dataclass(frozen=True)
class ColumnRole:
    """Header matching rules for a column: try an exact alias, then fall back to a whole word or unit."""

    aliases: tuple[str, ...]
    words: tuple[str, ...] = ()
    unit: str | None = None
    unless: str | None = None


# Aliases, keywords and units for each role. Roles are matched in this order, and each header is used at most once.
COLUMN_ROLES = {
    "city": ColumnRole(("municipio", "cidade", "city")),
    "date": ColumnRole(("date", "data"), ("date", "data")),
    "temp": ColumnRole(
        ("temp", "temperatura", "tmed"),
        ("temp", "temperatura", "tmed"),
        unless="orvalho",
    ),
    "prec": ColumnRole(
        ("prec", "chuva", "prcp"), ("precipitacao", "chuva", "prcp"), unit="(mm)"
    ),
    "umid": ColumnRole(("umid", "umidade", "ur"), ("umid", "umidade", "ur"), unit="%)"),
}


def detect_weather_columns(files_df: DataFrame) -> DataFrame:
    """Open weather files and add each role's column index and header, plus an ``accepted`` flag per file."""
    detected_df = with_columns_no_pushdown(
        open_csv(files_df), free=transform("header", match_key)
    )
    for name, role in COLUMN_ROLES.items():
        detected_df = with_columns_no_pushdown(
            detected_df, **{f"{name}_at": header_index(_match_column(role), "free")}
        )
        detected_df = detected_df.withColumn(
            "free", expr(f"transform(free, (name, i) -> if(i = {name}_at, null, name))")
        )
    header_exprs = (f"get(header, {name}_at) as {name}_header" for name in COLUMN_ROLES)
    return detected_df.drop("free").selectExpr(
        "*", *header_exprs, "date_at is not null as accepted"
    )


def skipped_files(detected_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``reason`` for each detected file that cannot be loaded."""
    reason_expr = "coalesce(problem, if(size(header) = 0, 'empty_file', 'missing_date_column')) as reason"
    return detected_df.filter("not accepted").selectExpr("path", reason_expr)


def read_weather_rows(detected_df: DataFrame) -> DataFrame:
    """Return ``parse_weather_lines`` rows with ``city`` normalized to its display name, dropping blank cities."""
    lines_df = parse_weather_lines(detected_df)
    return (
        with_columns_no_pushdown(lines_df, city=display_name("city"))
        .filter(has_text("city"))
        .select(*lines_df.columns)
    )


def parse_weather_lines(detected_df: DataFrame) -> DataFrame:
    """Parse accepted files into ``path``, raw ``city``, ``date`` and the three measures.

    Lines without a valid date are dropped. If no line in a file has a city, it is taken from the file name.
    """
    city_line_count = LineSum(
        lambda cells: when(has_text(get(cells, "city_at")), 1).otherwise(0),
        isnotnull("city_at"),
    )
    accepted_df = detected_df.filter("accepted")
    file_stats_df = with_line_sums(
        accepted_df,
        ["date_at", "city_at"],
        votes=day_first_votes("date_at"),
        named=city_line_count,
    )
    inferred_df = file_stats_df.withColumns(
        {
            "day_first": col("votes") > 0,
            "file_place": when(col("named") == 0, place_name_from_path("path")),
        }
    )
    lines_df = explode_cells(
        inferred_df,
        "path",
        "day_first",
        "file_place",
        *(f"{name}_at" for name in COLUMN_ROLES),
    )
    parsed_df = with_columns_no_pushdown(
        lines_df, date=parse_date_lenient(get("cells", "date_at"), col("day_first"))
    )
    city = coalesce("file_place", get("cells", "city_at")).alias("city")
    measures = (
        parse_number(numeric_cell("cells", f"{name}_at")).alias(name)
        for name in WEATHER_MEASURES
    )
    return parsed_df.dropna(subset="date").select("path", city, "date", *measures)


def _match_column(role: ColumnRole) -> Column:
    """Return the unassigned (``free``) header that matches ``role``, preferring a daily mean over a min or max."""
    alias_match = first_matching_alias(role.aliases, "free")
    if not role.words:
        return alias_match
    pattern = _whole_word_pattern(*role.words) + (
        f"|{re.escape(role.unit)}" if role.unit else ""
    )
    if role.unless:
        pattern = rf"(?s)\A(?!.*{role.unless}).*(?:{pattern})"
    candidates = F.filter("free", lambda name: name.rlike(pattern))
    mean_candidates = F.filter(
        candidates, lambda name: name.rlike(_whole_word_pattern("media"))
    )
    return coalesce(alias_match, get(mean_candidates, 0), get(candidates, 0))


def _whole_word_pattern(*words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
