"""Tests for the landed-file queries, with reference implementations based on Python's csv module."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from collections.abc import Iterator
from statistics import mean

import pytest

from episeries.queries import landing, loads
from episeries.queries.responses_sql import SELECT_CATALOG_RESOURCES
from tests import by_hand
from tests.support import run_sql, read_table_rows, collect_sorted, unpack_landed_files

DISEASE_COLUMNS = (
    "dengue_cases",
    "zika_cases",
    "chikungunya_cases",
    "febre_amarela_cases",
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def list_landed_files(data_dir: str, prefix: str) -> list[dict]:
    """Return the landed files under a path prefix, ordered by arrival time and then path."""
    files = (
        file
        for file in read_table_rows(data_dir, "landed_files")
        if file["path"].startswith(prefix)
    )
    return sorted(files, key=lambda file: (file["landed_at"], file["path"]))


def reference_classification(data_dir: str) -> Iterator[tuple[dict, bool, bool]]:
    slugs = {city["slug"] for city in read_table_rows(data_dir, "cities")}
    for file in list_landed_files(data_dir, "inbox/"):
        name = file["path"].split("/")[-1]
        is_cases = name == "real_data.csv" or any(
            word in name.lower() for word in ("sinan", "caso", "arbovirose")
        )
        is_weather = name[:-4].lower() in slugs or bool(
            re.search("weather|inmet|meteo|clima|tempo", name.lower())
        )
        yield file, is_cases and name.endswith(".csv"), is_weather and name.endswith(
            ".csv"
        )


def case_files(data_dir: str) -> Iterator[tuple]:
    for file, is_cases, _ in reference_classification(data_dir):
        if is_cases:
            table = by_hand.read_csv(file["content"])
            city_idx = table.find(
                "municipio", "município", "municipality", "cidade", "city"
            )
            date_idx = table.find("date", "data", "semana")
            cases_idx = table.find("casos", "total_cases", "cases", "notificacoes")
            disease_cols = [
                name for name in DISEASE_COLUMNS if table.find(name) is not None
            ]
            status = "missing_keys" if None in (city_idx, date_idx) else "accepted"
            if status == "accepted" and cases_idx is None and not disease_cols:
                status = "missing_counts"
            yield file["path"], table, (
                city_idx,
                date_idx,
                cases_idx,
            ), disease_cols, status


def reference_case_rows(data_dir: str) -> Iterator[tuple]:
    for (
        path,
        table,
        (city_idx, date_idx, cases_idx),
        disease_cols,
        status,
    ) in case_files(data_dir):
        if status == "accepted":
            counts = table.counts(cases_idx)
            if disease_cols and sum(counts) == 0:
                counts = map(
                    sum, zip(*(table.counts(table.find(name)) for name in disease_cols))
                )
            rows = zip(
                map(by_hand.display_name, table.column(city_idx)),
                by_hand.parse_dates_by_majority(table.column(date_idx)),
                counts,
            )
            yield from (
                (path, name, date, count)
                for name, date, count in rows
                if name.strip() and date
            )


def reference_weather_columns(header: list[str]) -> list[int | None]:
    unmatched = {
        index: by_hand.strip_accents(name).lower().strip()
        for index, name in enumerate(header)
    }

    def match_column(
        aliases: str, keywords: str = "", unit: str = "\0", exclude: str = "\0\0"
    ) -> int | None:
        exact_matches = [
            index
            for alias in aliases.split()
            for index, name in unmatched.items()
            if name == alias
        ]
        tokens = {
            index: set(re.findall(r"[^\W\d_]+", name))
            for index, name in unmatched.items()
            if exclude not in name
        }
        partial_matches = [
            index
            for index in tokens
            if tokens[index] & set(keywords.split())
            or (keywords and unit != "\0" and unit in unmatched[index])
        ]
        best_match = next(
            iter(
                exact_matches
                + [index for index in partial_matches if "media" in tokens[index]]
                + partial_matches
            ),
            None,
        )
        unmatched.pop(best_match, None)
        return best_match

    return [
        match_column("municipio cidade city"),
        match_column("date data", "date data"),
        match_column(
            "temp temperatura tmed", "temp temperatura tmed", exclude="orvalho"
        ),
        match_column("prec chuva prcp", "precipitacao chuva prcp", "(mm)"),
        match_column("umid umidade ur", "umid umidade ur", "%)"),
    ]


def weather_files(data_dir: str) -> Iterator[tuple]:
    for file, _, is_weather in reference_classification(data_dir):
        if is_weather:
            table = by_hand.read_csv(file["content"])
            yield file["path"], table, reference_weather_columns(table.header)


def reference_weather_rows(data_dir: str) -> Iterator[tuple]:
    for path, table, (city_idx, date_idx, *measure_indices) in weather_files(data_dir):
        names = table.column(city_idx)
        if not any(name and name.strip() for name in names):
            names = [re.sub("[-_]", " ", path.split("/")[-1][:-4])] * len(names)
        values = (
            [
                by_hand.parse_measure(cell, table.delimiter == ";")
                for cell in table.column(index)
            ]
            for index in measure_indices
        )
        rows = zip(
            map(by_hand.display_name, names),
            by_hand.parse_dates_by_majority(table.column(date_idx)),
            *values,
        )
        yield from ((path, *row) for row in rows if row[0].strip() and row[1])


def sum_by_epiweek(file: dict) -> Counter:
    table = by_hand.read_csv(file["content"])
    totals = Counter()
    code_idx = table.find("id_municipio", "cod_municipio", "municipio_ibge")
    week_idx = table.find("semana", "semana_epidemiologica", "se")
    year_idx = table.find("ano", "ano_notificacao", "ano_epi")
    cases_idx = table.find("casos", "confirmados", "quantidade")
    if None in (code_idx, week_idx, year_idx, cases_idx):
        return totals
    for code, week_number, iso_year, count in zip(
        table.column(code_idx), *map(table.counts, (week_idx, year_idx, cases_idx))
    ):
        if (
            code
            and code.strip()
            and 1000 <= iso_year <= 9999
            and 1 <= week_number <= dt.date(iso_year, 12, 28).isocalendar().week
        ):
            totals[
                code.strip().rjust(7, "0"),
                dt.date.fromisocalendar(iso_year, week_number, 1)
                - dt.timedelta(days=1),
            ] += count
    return totals


def read_stored_by_slug(data_dir: str, table: str, columns: str) -> dict[tuple, tuple]:
    _, rows = run_sql(
        f"select slug, date, {columns} from {table} join cities on city_id = id",
        data_dir,
    )
    return {row[:2]: row[2:] for row in rows}


@pytest.mark.parametrize(
    "query",
    [
        landing.classify_files,
        landing.scan_mixed_csv,
        landing.load_case_files,
        landing.load_weather_files,
    ],
)
def test_directory_input_matches_landed_files_table(spark, medium_dir, tmp_path, query):
    (tmp_path / "cities.parquet").symlink_to(f"{medium_dir}/cities.parquet")
    unpack_landed_files(medium_dir, tmp_path / "landed_files")
    assert collect_sorted(query(spark, str(tmp_path))) == collect_sorted(
        query(spark, medium_dir)
    )
