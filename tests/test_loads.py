"""Tests for loading files and directories from disk: options, reports, error handling and reruns.

All file contents, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from episeries.plans import backfill
from episeries.queries.landing import unloadable_files
from episeries.sources.case_files import extract_case_rows, match_headers
from episeries.sources.landing import (
    find_weather_files,
    files_from_rows,
    read_files,
)
from episeries.store.schemas import PLACE_WEATHER, WEEKLY_CASES, open_table
from episeries.store.table import Table
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    hours_after_noon,
    collect_sorted,
    week,
)

WIDE_HEADER = "date,municipality,total_cases\n"
EARLY_DATE = day("2000-01-01")


def write_text_file(path: Path, text: str, encoding: str = "utf-8") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)


def by_name(report) -> dict[str, str]:
    return {os.path.basename(path): reason for path, reason in collect_sorted(report)}


@pytest.fixture
def table_path(tmp_path) -> str:
    return str(tmp_path / "table")


def test_large_case_file_read_in_splits_matches_in_memory_read(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "16384")
    # The Latin-1 encoding and day-first dates are only detectable late in the file. The cases column is all zeros.
    lines = [
        f'"Vila; {n % 7}";{n % 12 + 1 if n < 1400 else 25}/1/2024;0;{n},5;5" de chuva\r\n'
        for n in range(3000)
    ]
    text = "".join(
        ["Cidade;Data;Casos;dengue_cases;nota\r\n", *lines, "São João;2/1/2024;0;1"]
    )
    on_disk = read_files(
        spark, [write_text_file(tmp_path / "casos [1].csv", text, "latin-1")]
    )
    in_memory = files_from_rows(
        make_df(
            "landed_files",
            [("casos.csv", hours_after_noon(0), None, text.encode("latin-1"))],
        )
    )
    split_df, unsplit_df = (
        extract_case_rows(match_headers(files)).drop("path", "landed_at")
        for files in (on_disk, in_memory)
    )
    assert split_df.select(spark_partition_id()).distinct().count() > 4
    assert collect_sorted(split_df) == collect_sorted(unsplit_df)
    assert (unsplit_df.count(), collect_sorted(unsplit_df)[0]) == (
        3001,
        ("São João", day("2024-01-02"), 1),
    )


def test_unclosed_quote_in_file_on_disk_does_not_drop_other_rows(spark, tmp_path):
    text = "city,date,cases,nota\n" + "".join(
        f"A,2024-01-01,1,{note}\n" for note in ["x", '"sem fim', "x", '"a, b"']
    )
    files = read_files(spark, [write_text_file(tmp_path / "casos.csv", text)])
    assert (
        collect_sorted(extract_case_rows(match_headers(files)).select("city", "cases"))
        == [("A", 1)] * 4
    )


def test_backfill_skips_and_reports_missing_hidden_and_unreadable_paths(
    spark, tmp_path, table_path
):
    for name in (
        "clima-x.csv",
        "_clima.csv",
        "clima-gone.csv",
        "_temporary/clima-y.csv",
    ):
        write_text_file(tmp_path / "in" / name, "data;chuva\n2024-01-01;1,5\n")
    paths = [str(tmp_path / name) for name in ("in", "absent [.csv", "no_folder")]
    files = backfill.collect_input_files(
        spark,
        paths,
        lambda candidates: find_weather_files(candidates, make_df("cities")),
    )
    (tmp_path / "in" / "clima-gone.csv").write_bytes(b"")
    result = backfill.backfill_weather(files, table_path)
    assert_rows_equal(
        result.output,
        [(place, week(0), None, 1.5, None) for place in ("clima", "clima_x")],
    )
    assert by_name(result.reports["skipped_files"]) == {
        "clima-y.csv": "hidden_name",
        "clima-gone.csv": "unreadable_file",
        "absent [.csv": "absent_file",
        "no_folder": "absent_file",
    }


def test_origin_is_parsed_from_partition_directory(spark, tmp_path):
    path = write_text_file(
        tmp_path / "origin=https%3A%2F%2Fx.example%2Fa+b" / "file.csv", "x"
    )
    assert collect_sorted(
        read_files(spark, [str(tmp_path), path]).select("origin")
    ) == [("https://x.example/a+b",)]


def test_weather_file_paths_are_deduplicated(spark, tmp_path, table_path):
    path = write_text_file(
        tmp_path / "in" / "clima-x.csv", "data;chuva\n2024-01-01;1,5\n"
    )
    files = backfill.collect_input_files(
        spark,
        [path, path, str(tmp_path / "in")],
        lambda candidates: find_weather_files(candidates, make_df("cities")),
    )
    assert_rows_equal(
        backfill.backfill_weather(files, table_path).output,
        [("clima_x", week(0), None, 1.5, None)],
    )


def test_invalid_weather_files_leave_table_unchanged(spark, tmp_path, table_path):
    table = Table(spark, table_path, PLACE_WEATHER).replace(
        make_df(PLACE_WEATHER.schema, [("x", week(0), 1.0)])
    )
    result = backfill.backfill_weather(
        read_files(
            spark, [write_text_file(tmp_path / "clima.csv", "cidade,dia\nx,1\n")]
        ),
        table_path,
    )
    assert by_name(result.reports["skipped_files"]) == {
        "clima.csv": "missing_date_column"
    }
    assert Table(spark, table_path, PLACE_WEATHER).version == table.version
