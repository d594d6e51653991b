"""Queries that classify and parse files in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episeries.functions.weeks import Week
from episeries.operators.columns import union_all
from episeries.operators.rollup import roll_up
from episeries.plans.result import write_reports
from episeries.runtime.workspace import new_work_path
from episeries.sources import case_files, epiweek_files, stations, weather_files
from episeries.sources.delimited import scan_lines
from episeries.sources.landing import (
    classify,
    find_case_files,
    find_weather_files,
    is_csv_file,
    read_landing_folder,
)
from episeries.sources.tables import read_table


def read_landing_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the files in one landing folder: ``inbox``, ``downloads`` or ``stations``."""
    return read_landing_folder(spark, f"{data_dir}/landed_files", folder)


def inbox_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_case_files(read_landing_files(spark, data_dir, "inbox"))


def inbox_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_weather_files(
        read_landing_files(spark, data_dir, "inbox"),
        read_table(spark, data_dir, "cities"),
    )


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each inbox file by name as a case file, a weather file, both or neither."""
    classified = classify(
        read_landing_files(spark, data_dir, "inbox"),
        read_table(spark, data_dir, "cities"),
    )
    return classified.selectExpr("path", "is_cases", "is_weather", "size as size_bytes")


def scan_mixed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines of the inbox and downloaded CSV files, detecting the dialect per file."""
    files = read_landing_files(spark, data_dir, "inbox").union(
        read_landing_files(spark, data_dir, "downloads")
    )
    return scan_lines(files.filter(is_csv_file()))


def match_case_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the place, date and count headers of each case file and report whether it can be loaded."""
    matched = case_files.match_headers(inbox_case_files(spark, data_dir))
    return matched.select(
        "path",
        "city_header",
        "date_header",
        "cases_header",
        "disease_headers",
        "status",
    )


def detect_weather_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the place, date, temperature, precipitation and humidity headers of each weather file."""
    detected = weather_files.detect_weather_columns(
        inbox_weather_files(spark, data_dir)
    )
    return detected.select(
        "path", *(f"{role}_header" for role in weather_files.COLUMN_ROLES), "accepted"
    )


def load_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse case files into clean place, date and count rows. Rejected files are reported in the work directory."""
    matched = case_files.match_headers(inbox_case_files(spark, data_dir))
    write_reports(
        spark,
        new_work_path(spark, "case-files"),
        rejected_files=case_files.rejected_files(matched),
    )
    return case_files.extract_case_rows(matched).drop("landed_at")


def load_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse weather files into clean daily rows. Skipped files are reported in the work directory."""
    detected = weather_files.detect_weather_columns(
        inbox_weather_files(spark, data_dir)
    )
    write_reports(
        spark,
        new_work_path(spark, "weather-files"),
        skipped_files=weather_files.skipped_files(detected),
    )
    return weather_files.read_weather_rows(detected)


def load_epiweek_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse downloaded epiweek files and sum cases by file, code and week (starting on Sunday)."""
    matched = epiweek_files.match_headers(
        read_landing_files(spark, data_dir, "downloads")
    )
    return roll_up(
        epiweek_files.parse_epiweek_rows(matched),
        ["path", "code"],
        Week.SUNDAY_START,
        ["cases"],
    )


def unloadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that each load would skip, with the reason, without running any load."""
    downloads = read_landing_files(spark, data_dir, "downloads")
    skipped_by_load = {
        "cases": case_files.rejected_files(
            case_files.match_headers(inbox_case_files(spark, data_dir))
        ),
        "weather": weather_files.skipped_files(
            weather_files.detect_weather_columns(inbox_weather_files(spark, data_dir))
        ),
        "epiweeks": epiweek_files.skipped_files(epiweek_files.match_headers(downloads)),
        "stations": stations.skipped_exports(
            stations.open_exports(read_landing_files(spark, data_dir, "stations"))
        ),
    }
    return union_all(
        files.selectExpr("path", f"'{load}' as load", "reason")
        for load, files in skipped_by_load.items()
    )
