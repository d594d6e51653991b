"""Parse open-data files of case counts by municipality code, year and epidemiological week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, transform

from episeries.functions.names import zero_pad_code
from episeries.functions.numbers import parse_count, parse_truncated_integer
from episeries.functions.text import lower_case
from episeries.functions.weeks import epiweek_start
from episeries.operators.columns import with_columns_no_pushdown
from episeries.sources.delimited import (
    explode_cells,
    first_matching_alias,
    header_index,
    numeric_cell,
    open_csv,
)
from episeries.sources.landing import is_csv_file

# Accepted header aliases for each field, in order of preference.
EPIWEEK_ALIASES = {
    "code": ("id_municipio", "cod_municipio", "municipio_ibge"),
    "week": ("semana", "semana_epidemiologica", "se"),
    "year": ("ano", "ano_notificacao", "ano_epi"),
    "count": ("casos", "confirmados", "quantidade"),
}


def match_headers(files: DataFrame) -> DataFrame:
    """Open the CSV files and add each field's column index and the names of any ``missing`` fields."""
    csv_files = open_csv(files.filter(is_csv_file())).withColumn(
        "names", transform("header", lower_case)
    )
    indexes = {
        f"{field}_at": header_index(first_matching_alias(names, "names"), "names")
        for field, names in EPIWEEK_ALIASES.items()
    }
    missing_sql = ", ".join(
        f"if({field}_at is null, '{field}', null)" for field in EPIWEEK_ALIASES
    )
    return with_columns_no_pushdown(csv_files, **indexes).withColumn(
        "missing", expr(f"concat_ws('_', {missing_sql})")
    )


def skipped_files(matched_files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``reason`` of every file missing any of the four required columns."""
    return matched_files.filter("missing != ''").selectExpr(
        "path", "coalesce(problem, 'missing_' || missing) as reason"
    )


def parse_epiweek_rows(matched_files: DataFrame) -> DataFrame:
    """Parse valid lines into ``path``, zero-padded ``code``, week start ``date`` (Sunday) and ``cases``."""
    lines = explode_cells(
        matched_files.filter("missing = ''"),
        "path",
        *(f"{field}_at" for field in EPIWEEK_ALIASES),
    )
    with_year_week = lines.withColumns(
        {
            field: parse_truncated_integer(numeric_cell("cells", f"{field}_at"))
            for field in ("year", "week")
        }
    )
    with_dates = with_columns_no_pushdown(
        with_year_week,
        code=zero_pad_code(get("cells", "code_at")),
        date=epiweek_start(col("year"), col("week")),
    )
    cases = parse_count(numeric_cell("cells", "count_at")).alias("cases")
    return with_dates.dropna(subset=["code", "date"]).select(
        "path", "code", "date", cases
    )
