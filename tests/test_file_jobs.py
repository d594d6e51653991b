"""End-to-end tests for file-based jobs, run on exported tables and checked against a pure-Python reference."""

from __future__ import annotations

import csv
import datetime as dt
import sys
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from episeries.functions.weeks import WeekMismatchError
from episeries.operators.features import build_features, nullify_non_finite_weather
from episeries.plans import backfill, raw_loads, raw_weeks, recover, restore
from episeries.queries import loads
from episeries.sources.landing import find_case_files, find_weather_files, read_files
from episeries.sources.tables import read_table
from episeries.store.migration import migrate
from episeries.store.schemas import (
    PLACE_CASES,
    PLACE_WEATHER,
    RAW_WEEKS,
    WEEKLY_CASES,
    open_table,
)
from episeries.store.table import Table
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    make_df,
    hours_after_noon,
    read_table_rows,
    collect_sorted,
    unpack_landed_files,
    week,
)
from tests.test_loads import write_text_file

START, END = day("2020-09-23"), day("2025-10-02")


def export_csv(data_dir: str, table_name: str, output_dir: Path) -> list[str]:
    rows = read_table_rows(data_dir, table_name)
    path = output_dir / f"{table_name}.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([rows[0].keys(), *(row.values() for row in rows)])
    return [str(path)]


def populate_store(spark, store_dir: Path, data_dir: str, *table_names: str) -> str:
    for name in table_names:
        open_table(spark, str(store_dir), name).replace(
            read_table(spark, data_dir, name)
        )
    return str(store_dir)


def weekly_cases_after_notifications(data_dir: str) -> list[tuple]:
    totals = Counter()
    cities = [
        (city["id"], (city["ibge_code"] or "").strip())
        for city in read_table_rows(data_dir, "cities")
    ]
    for record in read_table_rows(data_dir, "notifications"):
        code = (record["cod_municipio"] or "").strip()
        date = by_hand.date(record["dt_notificacao"])
        for city_id, ibge_code in (
            cities if code and date and by_hand.week_start(date) >= START else ()
        ):
            if ibge_code and (
                ibge_code in code or ibge_code.rjust(7, "0") == code.rjust(7, "0")
            ):
                totals[city_id, by_hand.week_start(date)] += int(
                    by_hand.parse_measure(record["quantidade"], False) or 0
                )
    existing = [
        tuple(row.values()) for row in read_table_rows(data_dir, "weekly_cases")
    ]
    return [
        *(row for row in existing if row[:2] not in totals),
        *((*key, cases, cases) for key, cases in totals.items()),
    ]


def test_migrate_merges_weekly_cases_schema_versions(spark, small_dir, tmp_path):
    cases = read_table(spark, small_dir, "weekly_cases")
    paths = [str(tmp_path / name) for name in ("old", "new")]
    cases.filter("year(date) < 2023").drop("cases").write.parquet(paths[0])
    cases.filter("year(date) >= 2023").drop("total_cases").write.parquet(paths[1])
    expected = """select city_id, date, n as cases, n as total_cases
                  from (select *, if(year(date) < 2023, total_cases, cases) as n from weekly_cases)"""
    assert_matches_sql(
        migrate(spark, paths, str(tmp_path / "table"), WEEKLY_CASES).read(),
        expected,
        small_dir,
    )


def test_backfill_to_features_skips_missing_and_duplicate_paths(
    spark, small_dir, tmp_path
):
    inbox = str(unpack_landed_files(small_dir, tmp_path) / "inbox")
    store = tmp_path / "store"
    with pytest.raises(FileNotFoundError):
        backfill.backfill_to_features(
            str(store),
            read_files(spark, [f"{inbox}/absent.csv"]),
            read_files(spark, []),
        )
    assert not store.exists()

    cases, weather = (
        loads.by_slug(spark, small_dir, name)
        for name in ("weekly_cases", "weather_weekly")
    )
    Table(spark, f"{store}/place_cases", PLACE_CASES).replace(cases)
    Table(spark, f"{store}/place_weather", PLACE_WEATHER).replace(
        nullify_non_finite_weather(weather)
    )
    cities = read_table(spark, small_dir, "cities")
    paths = [inbox, f"{inbox}/absent.csv", inbox]
    weather_files = backfill.collect_input_files(
        spark, paths, lambda files: find_weather_files(files, cities)
    )
    case_files = backfill.collect_input_files(spark, [inbox], find_case_files)
    result = backfill.backfill_to_features(str(store), case_files, weather_files)
    tables = loads.backfill_weekly_cases(
        spark, small_dir
    ), loads.backfill_weekly_weather(spark, small_dir)
    assert_rows_equal(
        result.output, collect_sorted(build_features(*tables, key="place"))
    )
    assert ("place_weather", f"{inbox}/absent.csv", "absent_file") in collect_sorted(
        result.reports["passed_over"]
    )
    assert [size for _, size in collect_sorted(result.reports["table_sizes"])] == [
        table.count() for table in tables
    ]


def test_alert_backup_restores_ingested_rows(spark, small_dir, tmp_path):
    responses, cities = (
        read_table(spark, small_dir, name) for name in ("api_responses", "cities")
    )
    loaded = raw_loads.ingest_disease_alerts(
        responses, cities, str(tmp_path / "lost"), hours_after_noon(0)
    ).output
    store = populate_store(spark, tmp_path, small_dir, "cities")
    backups = (tmp_path / "lost" / "backups").iterdir()
    restored = restore.restore_raw_cases(spark, store, list(map(str, backups))).output
    assert (
        collect_sorted(restored.drop("source_id"))
        == collect_sorted(loaded.drop("source"))
        != []
    )


def test_restore_applies_oldest_backup_first_and_sums_chikungunya_columns(
    spark, tmp_path
):
    # These backups, including their malformed lines, are synthetic.
    older = tmp_path / "z_20250101_120000.csv"
    newer = tmp_path / "a_20250101_130000.csv"
    older.write_text(
        "date,municipality,chik,dengue\n2024-01-01,Um,,9\n2024-01-01,Um,1,1\n2024-01-01,Dois,1,1\n"
    )
    lines = [
        "Um;2024-01-01;7;7",
        "Um;2024-01-08;2;3",
        "Um;2024-01-15;;4",
        " ;2024-01-01;1",
        "um;2024-1-1;1",
        "Um;x;1",
    ]
    newer.write_text("\n".join(["municipality;date;chik;chikungunya", *lines]))
    cities = make_df(
        "cities", [(1, "Um", "um"), (2, "Dois", "dois"), (3, "Dois", "dois_xb")]
    )
    open_table(spark, str(tmp_path), "cities").replace(cities)

    first_run, rerun = (
        restore.restore_raw_cases(spark, str(tmp_path), [str(newer), str(older)])
        for _ in range(2)
    )
    expected = [
        (week(0), None, 9, hours_after_noon(0)),
        (week(1), 5, 5, hours_after_noon(1)),
        (week(2), 4, 4, hours_after_noon(1)),
    ]
    assert_rows_equal(
        rerun.output.select("date", "chik", "total_cases", "ingested_at"), expected
    )
    assert [run.reports["summary"].first().row_count for run in (first_run, rerun)] == [
        3,
        0,
    ]
    reasons = [
        reason
        for (reason,) in collect_sorted(
            first_run.reports["rejected_lines"].select("reason")
        )
    ]
    assert reasons == ["blank_place", "invalid_date", "shared_name", "unknown_place"]


def test_rollup_recomputes_only_weeks_with_new_rows(spark, tmp_path):
    store, sunday = str(tmp_path), day("2023-12-31")
    raw_table = open_table(spark, store, "raw_cases")
    raw_table.append(
        make_df(
            "raw_cases",
            [
                (city, sunday, 1, None, 2, None, None, hours_after_noon(0))
                for city in (1, 2)
            ],
        )
    )
    assert raw_weeks.roll_up_raw_cases(
        spark, store, until=hours_after_noon(0)
    ).isEmpty()
    raw_weeks.roll_up_raw_cases(spark, store)
    raw_table.append(
        make_df(
            "raw_cases",
            [(1, day("2024-01-06"), 4, None, None, None, None, hours_after_noon(1))],
        )
    )
    expected = [(1, sunday, 7, 7, 2, 3), (2, sunday, 3, 3, 1, 2)]
    for until in (None, None, hours_after_noon(0), hours_after_noon(9)):
        assert_rows_equal(raw_weeks.roll_up_raw_cases(spark, store, until), expected)

    Table(spark, f"{store}/other/raw_weeks", WEEKLY_CASES).ensure()
    with pytest.raises(WeekMismatchError):
        raw_weeks.roll_up_raw_cases(spark, f"{store}/other")


def test_rollup_reflects_restored_rows_and_table_overwrite(spark, tmp_path):
    store = str(tmp_path)
    sunday = day("2023-12-31")
    backup = tmp_path / "cases_20200101_000000.csv"
    open_table(spark, store, "cities").replace(make_df("cities", [(1, "Um", "um")]))
    recent_rows = [
        (city, sunday, 5, None, None, None, None, hours_after_noon(0))
        for city in (1, 2, 3)
    ]
    open_table(spark, store, "raw_cases").replace(make_df("raw_cases", recent_rows))
    raw_weeks.roll_up_raw_cases(spark, store)
    # Synthetic backup whose date falls in a different year from the Sunday that starts its week.
    backup.write_text("date,municipality,dengue\n2024-01-03,Um,100\n")
    restore.restore_raw_cases(spark, store, [str(backup)])
    open_table(spark, store, "raw_cases").compact()
    unchanged_rows = [(city, sunday, 5, 5, 1, 1) for city in (2, 3)]
    for _ in range(2):
        assert_rows_equal(
            raw_weeks.roll_up_raw_cases(spark, store),
            [(1, sunday, 105, 105, 2, 2), *unchanged_rows],
        )
    assert Table(spark, f"{store}/raw_weeks", RAW_WEEKS).version == 2

    open_table(spark, store, "raw_cases").replace(make_df("raw_cases", recent_rows[:2]))
    assert_rows_equal(
        raw_weeks.roll_up_raw_cases(spark, store),
        [(1, sunday, 5, 5, 1, 3), unchanged_rows[0]],
    )


def test_recovery_resumes_after_crash_before_rollup(spark, tmp_path, monkeypatch):
    # The alert files and the backup are synthetic.
    store = str(tmp_path / "store")
    alerts_dir = tmp_path / "alerts"
    open_table(spark, store, "cities").replace(
        make_df("cities", [(1, "Um", "um", "42")])
    )
    for geocode in ("0000042", "7777777"):
        csv_text = "data_iniSE,SE,casos\n2023-12-31,202401,5\n2024-01-07,202402,7\n"
        write_text_file(
            alerts_dir / f"geocode={geocode}/disease=zika/year=2024/a.csv", csv_text
        )
    csv_text = "date,municipality,dengue\n2023-12-31,Um,99\n2024-01-08,Um,1\n2024-01-14,Um,2\n2024-01-14,Outro,3\n"
    backups = [write_text_file(tmp_path / "cases_20200101_000000.csv", csv_text)]

    first_run = recover.recover_case_series(
        spark, store, hours_after_noon(0), str(alerts_dir)
    )
    assert_rows_equal(
        first_run.reports["unknown_places"].select("geocode", "reason"),
        [("7777777", "unknown_geocode")] * 2,
    )
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(recover, "roll_up_raw_cases", lambda *_: sys.exit())
        recover.recover_case_series(spark, store, hours_after_noon(0), backups=backups)
    expected = [
        ("2023-12-31", 5, 5, 1, 1),
        ("2024-01-07", 8, 8, 2, 2),
        ("2024-01-14", 2, 2, 1, 2),
    ]
    rerun = recover.recover_case_series(
        spark, store, hours_after_noon(0), str(alerts_dir), backups
    )
    assert_rows_equal(
        rerun.output, [(1, day(sunday), *counts) for sunday, *counts in expected]
    )
    assert_rows_equal(
        rerun.reports["rejected_lines"].select("municipality", "reason"),
        [("Outro", "unknown_place")],
    )
