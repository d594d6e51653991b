"""Parse case files with varying layouts by matching their headers against known aliases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    col,
    expr,
    get,
    lit,
    size,
    transform,
    when,
)

from episeries.functions.dates import parse_date_lenient
from episeries.functions.names import display_name
from episeries.functions.numbers import parse_count
from episeries.functions.text import has_text, lower_case
from episeries.operators.columns import with_columns_no_pushdown
from episeries.operators.reports import DISEASE_COLUMNS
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

# Accepted header aliases for each field, in order of preference.
CASE_ALIASES = {
    "city": ("municipio", "município", "municipality", "cidade", "city"),
    "date": ("date", "data", "semana"),
    "cases": ("casos", "total_cases", "cases", "notificacoes"),
}


def match_headers(
    files: DataFrame, aliases: Mapping[str, Sequence[str]] = CASE_ALIASES
) -> DataFrame:
    """Open case files and add the matching header for each field, ``disease_headers`` and a ``status``."""
    csv_files = open_csv(files).withColumn("names", transform("header", lower_case))
    matched_files = with_columns_no_pushdown(
        csv_files,
        **{
            f"{field}_header": first_matching_alias(names, "names")
            for field, names in aliases.items()
        },
        disease_headers=array_intersect(lit(list(DISEASE_COLUMNS)), "names"),
    )
    status = (
        "case when problem is not null then problem "
        "when city_header is null or date_header is null then 'missing_keys' "
        "when cases_header is null and size(disease_headers) = 0 then 'missing_counts' else 'accepted' end"
    )
    return matched_files.withColumn("status", expr(status))


def rejected_files(matched_files: DataFrame) -> DataFrame:
    """Return the ``path`` and rejection ``reason`` of every file that cannot be loaded."""
    return matched_files.filter("status != 'accepted'").selectExpr(
        "path", "status as reason"
    )


def extract_case_rows(matched_files: DataFrame) -> DataFrame:
    """Run ``parse_case_lines``, normalize ``city`` to its display name and drop rows without a city."""
    lines = parse_case_lines(matched_files)
    return (
        with_columns_no_pushdown(lines, city=display_name("city"))
        .filter(has_text("city"))
        .select(*lines.columns)
    )


def parse_case_lines(matched_files: DataFrame) -> DataFrame:
    """Parse accepted files into ``path``, ``landed_at``, raw ``city``, ``date`` and ``cases``, dropping null dates.

    ``cases`` falls back to the sum of the disease columns if the file's case column is missing or all zeros.
    """
    with_indexes = with_columns_no_pushdown(
        matched_files.filter("status = 'accepted'"),
        **{
            f"{field}_at": header_index(col(f"{field}_header"), "names")
            for field in CASE_ALIASES
        },
        diseases_at=transform(
            "disease_headers", lambda name: header_index(name, "names")
        ),
    )
    has_diseases = size("diseases_at") > 0
    reported_total = LineSum(
        lambda cells: parse_count(numeric_cell(cells, "cases_at")), has_diseases
    )
    with_totals = with_line_sums(
        with_indexes,
        ["date_at", "cases_at"],
        votes=day_first_votes("date_at"),
        stated=reported_total,
    )
    count_indexes = when(
        has_diseases & (col("stated") == 0), col("diseases_at")
    ).otherwise(array("cases_at"))
    with_parse_options = with_totals.withColumns(
        {"day_first": col("votes") > 0, "counted_at": count_indexes}
    )

    lines = explode_cells(
        with_parse_options,
        "path",
        "landed_at",
        "city_at",
        "date_at",
        "counted_at",
        "day_first",
    )
    with_dates = with_columns_no_pushdown(
        lines, date=parse_date_lenient(get("cells", "date_at"), col("day_first"))
    )
    zero = lit(0).cast("bigint")
    city = get("cells", "city_at").alias("city")
    cases = aggregate(
        "counted_at",
        zero,
        lambda acc, index: acc + parse_count(numeric_cell("cells", index)),
    )
    return with_dates.dropna(subset="date").select(
        "path", "landed_at", city, "date", cases.alias("cases")
    )
