"""Parse CSV files whose encoding, delimiter and header can vary from file to file.

Column expressions split text into records and cells using each row's dialect. The same logic applies to packed files,
service responses and blocks of complete records read from listed files. Both packed and listed files are first loaded
as one row per file by ``open_csv``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    array_remove,
    col,
    concat,
    exists,
    explode,
    expr,
    get,
    is_valid_utf8,
    lit,
    nullifzero,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    substring,
    transform,
    when,
)

from episeries.functions.dates import day_first_vote
from episeries.functions.numbers import normalize_decimal_separator
from episeries.functions.text import trim
from episeries.operators.columns import with_columns_no_pushdown
from episeries.runtime.workspace import materialize
from episeries.sources.csv_files import Dialect, read_blocks, profile_files
from episeries.sources.file_tasks import SNIFFED_CHARACTERS, WELL_QUOTED
from episeries.sources.landing import read_error_if_null

# Quote-aware patterns, with ";" as the delimiter placeholder. A quote opens a quoted cell only at the start of a cell.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^;\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:;{_CELL_PATTERN})*+)(?:\r?\n|\z)"
_FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


class LineSum(NamedTuple):
    """A per-file sum of ``term`` applied to each line's cells. Packed files get 0 unless ``matters`` is true."""

    term: Callable[[Column], Column]
    matters: Column


def split_records(
    text: Column, delimiter: Column, multiline: Column | None = None
) -> Column:
    """Split text into non-empty records.

    If ``multiline`` is true, line breaks in quoted cells do not end a record. It defaults to true unless the text has
    an unclosed quote.
    """
    if multiline is None:
        multiline = rlike(text, _with_delimiter(rf"\A{WELL_QUOTED}\z", delimiter))
    multiline_records = regexp_extract_all(
        text, _with_delimiter(_RECORD_PATTERN, delimiter), 1
    )
    return array_remove(
        when(text.contains('"') & multiline, multiline_records).otherwise(
            split(text, r"\r?\n")
        ),
        "",
    )


def split_cells(record: Column, delimiter: Column) -> Column:
    """Split a record into cells and unquote them."""
    raw_cells = regexp_extract_all(
        concat(delimiter, record), _with_delimiter(f";({_CELL_PATTERN})", delimiter), 1
    )
    plain_cells = split(record, _with_delimiter(";", delimiter))
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        plain_cells
    )


def sniff_delimiter(text: Column | str) -> Column:
    """Return a semicolon if semicolons outnumber commas at the start of the text, otherwise a comma."""
    sample = substring(text, 1, SNIFFED_CHARACTERS)
    has_more_semicolons = octet_length(replace(sample, lit(";"))) < octet_length(
        replace(sample, lit(","))
    )
    return when(has_more_semicolons, ";").otherwise(",")


def open_csv(files: DataFrame) -> DataFrame:
    """Add each file's ``encoding``, ``delimiter`` and ``header``, and split packed ``content`` into ``records``.

    Files are decoded as UTF-8, with or without a BOM, falling back to Latin-1 if invalid. Line endings may be LF or
    CRLF. A file with an unclosed quote is parsed line by line, so the malformed cell does not affect other lines.
    """
    if "content" not in files.columns:
        return open_listed_files(files)
    decoded = files.withColumn(
        "encoding", when(is_valid_utf8("content"), "utf-8").otherwise("latin-1")
    ).withColumn(
        "text",
        expr(
            "case when encoding = 'latin-1' then decode(content, 'ISO-8859-1') "
            "when startswith(content, X'EFBBBF') then string(substring(content, 4)) else string(content) end"
        ),
    )
    text = col("text")
    delimiter = col("delimiter")
    with_dialect = with_columns_no_pushdown(
        decoded.drop("content"), text=text, delimiter=sniff_delimiter(text)
    )
    # Extract an unquoted header separately so that header-only queries do not split the whole file.
    first_line = regexp_extract(text, _FIRST_LINE_PATTERN, 1)
    first_record = when(
        first_line.contains('"'), get(split_records(text, delimiter), 0)
    ).otherwise(first_line)
    with_lines = _with_header(
        with_dialect.withColumn("first", first_record)
    ).withColumn("lines", split_records(text, delimiter))
    return with_lines.withColumn("records", expr("slice(lines, 2, size(lines))")).drop(
        "text", "lines"
    )


def open_listed_files(
    files: DataFrame, dialect: Dialect | None = None, by_header: bool = False
) -> DataFrame:
    """Open listed files as ``open_csv`` does, passing ``dialect`` and ``by_header`` to ``profile_files``."""
    profiled_files = profile_files(files, dialect, by_header)
    return materialize(
        _with_header(profiled_files.withColumn("problem", read_error_if_null("first"))),
        "opened-files",
    )


def explode_cells(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode opened documents into one row per record, with ``passthrough_cols``, ``delimiter`` and ``cells``.

    If the input has a ``records`` column, the output also includes each record's ``line`` index.
    """
    if "records" in documents.columns:
        records = documents.select(
            *passthrough_cols,
            "delimiter",
            posexplode("records").alias("line", "record"),
        )
    else:
        record = explode(split_records(col("text"), col("delimiter"), col("multiline")))
        records = read_blocks(documents, passthrough_cols).select(
            *passthrough_cols, "delimiter", record.alias("record")
        )
    return records.withColumn(
        "cells", split_cells(col("record"), col("delimiter"))
    ).drop("record")


def with_line_sums(
    documents: DataFrame, required_cols: Sequence[str], **sums: LineSum
) -> DataFrame:
    """Add per-document sums over all lines. Each term may reference the document columns in ``required_cols``."""
    if "records" not in documents.columns:
        agg_exprs = (
            F.sum(line_sum.term(col("cells"))).alias(name)
            for name, line_sum in sums.items()
        )
        totals = (
            explode_cells(documents, "location", *required_cols)
            .groupBy("location")
            .agg(*agg_exprs)
        )
        return documents.join(totals, "location", "left").fillna(0, list(sums))

    def sum_records(line_sum: LineSum) -> Column:
        def add(acc: Column, record: Column) -> Column:
            return acc + line_sum.term(split_cells(record, col("delimiter")))

        return when(
            line_sum.matters, aggregate("records", lit(0).cast("bigint"), add)
        ).otherwise(0)

    return documents.withColumns(
        {name: sum_records(line_sum) for name, line_sum in sums.items()}
    )


def scan_lines(files: DataFrame) -> DataFrame:
    """Read all data lines of CSV files in any dialect, padding or truncating ``cells`` to the ``header`` length."""
    lines = explode_cells(open_csv(files), "path", "encoding", "header")
    cells = "transform(header, (name, i) -> nullif(get(cells, i), '')) as cells"
    return lines.selectExpr("path", "encoding", "delimiter", "header", cells)


def first_matching_alias(aliases: Sequence[str], names: Column | str) -> Column:
    """Return the first alias found in the header names, or null."""
    return get(array_intersect(lit(list(aliases)), names), 0)


def header_index(name: Column | str, names: Column | str) -> Column:
    """Return the zero-based index of the first header with this name, or null."""
    return (nullifzero(array_position(names, name)) - 1).cast("int")


def numeric_cell(cells: Column | str, index: Column | str) -> Column:
    """Return a cell normalized for numeric parsing, since semicolon-delimited files may use a decimal comma."""
    return normalize_decimal_separator(
        get(cells, index), expr("if(delimiter = ';', ',', '.')")
    )


def day_first_votes(date_index: str) -> LineSum:
    """Build the sum of date-order votes for a document. A positive total means its dates are day-first."""
    # Day/month order only matters for slash-separated dates, which most files do not contain.
    has_slash = exists("records", lambda record: record.contains("/"))
    return LineSum(lambda cells: day_first_vote(get(cells, date_index)), has_slash)


def _with_header(files: DataFrame) -> DataFrame:
    """Replace each file's ``first`` record with the parsed ``header``."""
    names = transform(split_cells(col("first"), col("delimiter")), trim)
    return with_columns_no_pushdown(
        files, header=when(col("first") != "", names).otherwise(array())
    ).drop("first")


def _with_delimiter(pattern: str, delimiter: Column) -> Column:
    return replace(lit(pattern), lit(";"), concat(lit("\\"), delimiter))


def _unquote(cell: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(cell, rf"(?s){_QUOTED_PATTERN}(.*)", group) for group in (1, 2)
    )
    return when(
        cell.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(cell)
