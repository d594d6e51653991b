"""Parse disease alert service responses: one small CSV per municipality, disease and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, max_by

from episeries.functions.dates import parse_date
from episeries.functions.names import zero_pad_code
from episeries.functions.numbers import parse_count, parse_integer
from episeries.operators.columns import with_columns_no_pushdown
from episeries.operators.extracts import ALERT_DISEASES, ALERT_REQUEST_KEY
from episeries.runtime.sizing import repartition_by_keys
from episeries.sources.delimited import (
    explode_cells,
    header_index,
    split_cells,
    split_records,
)

# Maps each output column to its CSV header in an alert response.
ALERT_HEADERS = {"date": "data_iniSE", "se": "SE", "cases": "casos"}


def select_alert_responses(responses: DataFrame) -> DataFrame:
    """Return alert responses, including failed ones, that have a non-null ``geocode`` after zero-padding."""
    alerts = responses.filter("service = 'alerts'")
    return alerts.withColumn("geocode", zero_pad_code("geocode")).dropna(
        subset="geocode"
    )


def get_latest_responses(responses: DataFrame, years: range) -> DataFrame:
    """Return the ``body`` of the latest successful response for each ``geocode``, ``disease`` and ``year``."""
    is_requested = col("disease").isin(*ALERT_DISEASES) & col("year").between(
        years[0], years[-1]
    )
    successful = select_alert_responses(
        responses.filter("status = 200").filter(is_requested)
    )
    return successful.groupBy(*ALERT_REQUEST_KEY).agg(
        max_by("body", "response_id").alias("body")
    )


def extract_alert_lines(responses: DataFrame, years: range) -> DataFrame:
    """Parse each request's latest successful response into ``geocode``, ``disease``, ``date``, ``se`` and ``cases``."""
    # A municipality has at most one body per disease and year. Repartitioning by geocode while the bodies are still
    # compact text avoids shuffling the exploded rows in the pivot.
    return parse_alert_lines(
        parse_alert_bodies(
            repartition_by_keys(get_latest_responses(responses, years), "geocode")
        ),
        "geocode",
        "disease",
    )


def parse_alert_bodies(responses: DataFrame) -> DataFrame:
    """Split each ``body`` into records and resolve column indexes. ``reason`` is set if it has no records to parse."""
    comma = lit(",")
    with_lines = responses.withColumns(
        {"delimiter": comma, "lines": split_records(col("body"), comma)}
    )
    indexes = {
        f"{name}_at": header_index(header, "header")
        for name, header in ALERT_HEADERS.items()
    }
    parsed = with_columns_no_pushdown(
        with_lines.withColumn("header", split_cells(get("lines", 0), comma)),
        records=expr("slice(lines, 2, size(lines))"),
        **indexes,
    )
    reason = (
        f"case when header is null then 'empty_file' when {' + '.join(indexes)} is null then 'missing_columns' "
        "when size(records) = 0 then 'header_only' end"
    )
    return parsed.withColumn("reason", expr(reason))


def parse_alert_lines(parsed_bodies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols``, ``date``, ``se`` and ``cases`` for lines with a valid date and week number."""
    index_cols = [f"{name}_at" for name in ALERT_HEADERS]
    lines = explode_cells(
        parsed_bodies.dropna(subset=index_cols), *passthrough_cols, *index_cols
    )
    with_dates = with_columns_no_pushdown(
        lines,
        date=parse_date(get("cells", "date_at")),
        se=parse_integer(get("cells", "se_at")),
    )
    cases = parse_count(get("cells", "cases_at")).alias("cases")
    return with_dates.dropna(subset=["date", "se"]).select(
        *passthrough_cols, "date", "se", cases
    )


def pivot_diseases(lines: DataFrame) -> DataFrame:
    """Pivot to one row per observed municipality and week, with a count column per disease that defaults to 0."""
    counts = (
        expr(f"sum(if(disease = '{disease}', cases, 0)) as {disease}")
        for disease in ALERT_DISEASES
    )
    return lines.groupBy("geocode", "date", "se").agg(*counts)
