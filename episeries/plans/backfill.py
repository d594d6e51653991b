"""Upsert case and weather files of any layout into weekly tables keyed by place.

The jobs are idempotent: they recompute whole weeks from their input files and overwrite the stored values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from episeries.functions.names import display_name, place_slug
from episeries.functions.weeks import Week
from episeries.operators.columns import union_all
from episeries.operators.merge import collapse_updates
from episeries.operators.rollup import WEATHER_MEASURES, roll_up_by_place_name
from episeries.plans.publish import store_feature_table
from episeries.plans.result import JobResult, finalize_load, table_size, write_reports
from episeries.runtime.workspace import materialize
from episeries.sources import case_files, weather_files
from episeries.sources.delimited import explode_cells, open_csv
from episeries.sources.landing import find_weather_files, resolve_paths
from episeries.sources.listing import ABSENT, Paths
from episeries.store.schemas import PLACE_CASES, PLACE_WEATHER
from episeries.store.table import Table


def collect_input_files(
    spark: SparkSession, paths: Paths, find_files: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """List explicit files regardless of name, the files ``find_files`` selects from folders, and missing paths."""
    return materialize(
        resolve_paths(spark, paths, find_files)
        .filter("status != 'ignored'")
        .drop("status"),
        "files",
    )


def audit_weather_paths(paths: Paths, cities_df: DataFrame) -> DataFrame:
    """Report how a weather backfill resolves literal paths, listing folders non-recursively.

    Returns one row per file or missing path, with ``status`` and ``mentions`` from ``resolve_paths``, ``size_bytes``
    and, for selected files, the ``data_rows`` count. Each file is read once, even if it is referenced repeatedly.
    """
    files_df = resolve_paths(
        cities_df.sparkSession,
        paths,
        lambda df: find_weather_files(df, cities_df),
        exact=True,
    )
    files_df = materialize(files_df, "files")
    counts_df = (
        explode_cells(open_csv(files_df.filter("status = 'selected'")), "location")
        .groupBy("location")
        .count()
    )
    data_rows_sql = "if(status = 'selected', coalesce(count, 0), null) as data_rows"
    joined_df = files_df.join(counts_df, "location", "left")
    return joined_df.selectExpr(
        "path", "status", "mentions", "size as size_bytes", data_rows_sql
    )


def backfill_cases(files_df: DataFrame, table_path: str) -> JobResult:
    """Upsert weekly sums from case files. If files overlap on a place and week, the latest to land takes precedence.

    Reports ``rejected_files`` and ``table_size``.
    """
    table = Table(files_df.sparkSession, table_path, PLACE_CASES).ensure()
    matched_df = case_files.match_headers(files_df)
    table.upsert(case_weeks(matched_df))
    return finalize_load(
        table,
        rejected_files=case_files.rejected_files(matched_df),
        table_size=table_size(table),
    )


def backfill_weather(files_df: DataFrame, table_path: str) -> JobResult:
    """Upsert weekly aggregates across all weather files. Measures missing from the files keep their stored values.

    Reports ``skipped_files``, including missing and unreadable ones, and ``table_size``. If no file is usable, the
    table is unchanged.
    """
    table = Table(files_df.sparkSession, table_path, PLACE_WEATHER).ensure()
    detected_df = weather_files.detect_weather_columns(files_df)
    table.upsert(weather_weeks(detected_df), keep_known=WEATHER_MEASURES)
    return finalize_load(
        table,
        skipped_files=weather_files.skipped_files(detected_df),
        table_size=table_size(table),
    )


def backfill_to_features(
    store_path: str, case_files_df: DataFrame, weather_files_df: DataFrame
) -> JobResult:
    """Upsert case and weather files into a store's per-place tables, then rebuild its feature table.

    Writes ``place_cases``, ``place_weather`` and ``place_features``, which is the output. If there are no case
    files, raises before writing anything. If no weather file is usable, features use the previously stored weather.
    Reports ``passed_over`` (rejected and skipped files, with table name and reason) and ``table_sizes``.
    """
    if case_files_df.filter(~col("problem").eqNullSafe(ABSENT)).isEmpty():
        raise FileNotFoundError("There is no case file to load.")
    loads = {
        "place_cases": backfill_cases(case_files_df, f"{store_path}/place_cases"),
        "place_weather": backfill_weather(
            weather_files_df, f"{store_path}/place_weather"
        ),
    }

    def union_reports(*report_names: str) -> DataFrame:
        reports = (
            (table, load.reports[name])
            for (table, load), name in zip(loads.items(), report_names)
        )
        return union_all(
            report.select(lit(table).alias("table_name"), "*")
            for table, report in reports
        )

    path = f"{store_path}/place_features"
    features_df = store_feature_table(
        *(load.output for load in loads.values()), path, key="place"
    )
    skipped_df = union_reports("rejected_files", "skipped_files")
    sizes_df = union_reports("table_size", "table_size")
    return JobResult(
        features_df,
        write_reports(
            case_files_df.sparkSession,
            path,
            passed_over=skipped_df,
            table_sizes=sizes_df,
        ),
    )


def case_weeks(matched_df: DataFrame) -> DataFrame:
    """Sum cases per place and week, using only the latest file that has data for that place and week."""
    order_cols = ["landed_at", "path"]
    lines_df = case_files.parse_case_lines(matched_df)
    per_file_df = roll_up_by_place_name(
        lines_df, "city", _city_to_slug, Week.MONDAY_START, ["cases"], keys=order_cols
    )
    return collapse_updates(per_file_df, PLACE_CASES.key, order_cols).withColumn(
        "total_cases", col("cases")
    )


def weather_weeks(detected_df: DataFrame) -> DataFrame:
    """Compute total precipitation and mean temperature and humidity per place and week across all files."""
    lines_df = weather_files.parse_weather_lines(detected_df)
    return roll_up_by_place_name(
        lines_df,
        "city",
        _city_to_slug,
        Week.MONDAY_START,
        sums=["prec"],
        means=["temp", "umid"],
    )


def _city_to_slug(city: str) -> Column:
    return place_slug(display_name(city))
