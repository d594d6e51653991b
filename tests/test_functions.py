"""Example-based tests for column expressions, plus property-based tests against a pure-Python reference.

All input values, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import datetime as dt
from math import inf, nan

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from episeries.functions import dates, names, numbers, text
from episeries.functions.weeks import Week, epiweek_start
from episeries.sources.delimited import scan_lines
from tests import by_hand
from tests.support import assert_rows_equal, column, day, make_df, hours_after_noon

# Every example is a Spark job, so shrinking a failing one would take minutes.
large_batch_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def evaluate_expression(
    expression: Column, values: list, data_type: str = "string"
) -> list:
    return column(
        make_df(f"n int, cell {data_type}", enumerate(values)).withColumn(
            "out", expression
        ),
        "out",
        "n",
    )


def string_batches(*tokens: str, longest: int = 7) -> st.SearchStrategy:
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=longest).map("".join),
        min_size=60,
        max_size=60,
    )


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        (names.lookup_key, "_sao__joao-x"),
        (names.url_key, "_sao_joao-x"),
        (names.file_key, "Sao_Joaox"),
        (names.header_key, "sao joao-x"),
        (names.match_key, "sao  joao-x"),
        (names.place_slug, "sao_joao-x"),
        (names.display_name, "São João-X"),
    ],
)
def test_name_keys_normalize_unicode_accents_and_whitespace(key, expected):
    decomposed = "\N{NO-BREAK SPACE}Sa\N{COMBINING TILDE}o  João-x"
    assert evaluate_expression(key("cell"), [" São  João-x", decomposed, None]) == [
        expected,
        expected,
        None,
    ]


def test_accents_are_stripped_by_compatibility_decomposition():
    assert evaluate_expression(
        text.fold("cell"), ["ﬁm", "Nº ²", "Łódź", "İz", "ΟΔΌΣ"]
    ) == ["fim", "no 2", "łodz", "iz", "οδος"]


def test_latin_fast_path_matches_unicode_fallback():
    # Appending a Hebrew letter forces the fallback path; the letter itself has no case or decomposition.
    latin_values = [
        f"{letter}{letter}a-{letter} b{letter}" for letter in map(chr, range(0x370))
    ]
    for convert in (text.lower_case, text.strip_accents, text.fold, text.title_case):
        fallback_results = evaluate_expression(
            convert("cell"), [f"{value} א" for value in latin_values]
        )
        assert evaluate_expression(convert("cell"), [*latin_values, "", None]) == [
            *(value[:-2] for value in fallback_results),
            "",
            None,
        ]


def test_latin_names_avoid_java_reflection(monkeypatch):
    monkeypatch.setattr(
        text, "_java", lambda *_: expr("string(raise_error('reflection'))")
    )
    values = ["SÃO  joão\N{NO-BREAK SPACE}d'água", "Łódź_2b"]
    assert evaluate_expression(
        names.place_slug("cell"), [*values, "A\N{COMBINING TILDE}"]
    ) == ["sao_joao_d'agua", "łodz_2b", "a"]
    assert evaluate_expression(names.display_name("cell"), values) == [
        "São João D'Água",
        "Łódź 2B",
    ]
    with pytest.raises(Exception, match="reflection"):
        evaluate_expression(names.place_slug("cell"), ["Αθήνα"])


@large_batch_settings
@given(
    string_batches(*"aZçÃ'-_3 \t\xa0", "e\N{COMBINING ACUTE ACCENT}", "\N{EM SPACE}")
)
def test_name_normalization_matches_python_reference(values):
    assert evaluate_expression(names.place_slug("cell"), values) == [
        by_hand.slug(value) for value in values
    ]
    assert evaluate_expression(names.display_name("cell"), values) == [
        by_hand.display_name(value) for value in values
    ]


def test_zero_pad_code_pads_without_truncating():
    assert evaluate_expression(
        names.zero_pad_code("cell"), [" 12\xa0", "123456789", " ", None]
    ) == [
        "0000012",
        "123456789",
        None,
        None,
    ]


def test_parse_count_truncates_decimals_and_defaults_to_zero():
    examples = {
        "3.7": 3,
        "-3.7": -3,
        "+.9": 0,
        "1.5e2": 150,
        "x": 0,
        "NaN": 0,
        "1d": 0,
        "٣": 0,
        None: 0,
        "1e30": 0,
    }
    examples |= {str(2**63 - 1): 2**63 - 1, str(2**63): 0, f"{2**53 + 1}.9": 2**53 + 1}
    assert evaluate_expression(numbers.parse_count("cell"), list(examples)) == list(
        examples.values()
    )


@large_batch_settings
@given(string_batches(*"0017.,+-e \xa0", "NaN", longest=5))
def test_number_parsing_matches_python_reference(values):
    assert evaluate_expression(numbers.parse_count("cell"), values) == [
        by_hand.count(value) for value in values
    ]
    parsed = evaluate_expression(
        numbers.parse_number(numbers.normalize_decimal_separator("cell")), values
    )
    assert parsed == [
        by_hand.parse_measure(value, decimal_comma=True) for value in values
    ]


def test_non_finite_values_become_null_or_zero():
    values = [1.5, nan, inf, -inf, None]
    assert evaluate_expression(
        numbers.finite_or_null(col("cell")), values, "double"
    ) == [1.5, None, None, None, None]
    assert evaluate_expression(
        numbers.finite_or_zero(col("cell")), values, "double"
    ) == [1.5, 0, 0, 0, 0]


def test_parse_date_accepts_only_complete_valid_dates():
    valid = ["2024-02-29", "2024-2-29\xa0"]
    invalid = [
        "2023-02-29",
        "2024-02",
        "24-02-29",
        "2024-02-29 10:00",
        "2024-02-29T",
        "0000-01-01",
        "12024-02-29",
        None,
    ]
    assert evaluate_expression(dates.parse_date("cell"), valid + invalid) == [
        day("2024-02-29")
    ] * 2 + [None] * len(invalid)


@pytest.mark.parametrize(
    ("week", "labels"),
    [
        (Week.MONDAY_START, ["2024-01-01", "2024-01-08"]),
        (Week.SUNDAY_END, ["2024-01-07", "2024-01-14"]),
        (Week.SUNDAY_START, ["2024-01-07", "2024-01-07"]),
    ],
)
def test_week_labels_at_sunday_monday_boundary(week, labels):
    assert evaluate_expression(
        week.label("cell"), [day("2024-01-07"), day("2024-01-08")], "date"
    ) == list(map(day, labels))


def test_epiweek_starts_one_day_before_iso_week():
    weeks = [
        (year, week)
        for year in (999, *range(2014, 2028), 10**12)
        for week in (-1, 0, 1, 2, 52, 53, 54, 10**12)
    ]

    def expected_start(year: int, week: int) -> dt.date | None:
        if (
            1000 <= year <= 9999
            and 1 <= week <= dt.date(year, 12, 28).isocalendar().week
        ):
            return dt.date.fromisocalendar(year, week, 1) - dt.timedelta(days=1)
        return None

    result = make_df("year long, week long", weeks).withColumn(
        "date", epiweek_start(col("year"), col("week"))
    )
    assert_rows_equal(result, [(*pair, expected_start(*pair)) for pair in weeks])


def test_to_utc_date_ignores_session_time_zone(configure):
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    assert evaluate_expression(
        dates.to_utc_date("cell"), [hours_after_noon(13)], "timestamp"
    ) == [day("2025-01-02")]


@large_batch_settings
@given(
    string_batches(*'aé ,;""\n', "\r\n", longest=24),
    st.sampled_from(["utf-8", "utf-8-sig", "latin-1"]),
)
def test_csv_parsing_matches_csv_module(texts, encoding):
    files = {
        str(index): content.encode(encoding) for index, content in enumerate(texts)
    }
    tables = {path: by_hand.read_csv(content) for path, content in files.items()}
    expected = [
        (path, t.encoding, t.delimiter, t.header, line)
        for path, t in tables.items()
        for line in t.lines
    ]
    assert_rows_equal(
        scan_lines(make_df("path string, content binary", files.items())), expected
    )


def test_long_quoted_field_is_not_truncated():
    note = 'a ""b"",\n' * 50_000
    (line,) = scan_lines(
        make_df("path string, content binary", [("f", f'x,y\n"{note}",2'.encode())])
    ).collect()
    assert line.cells == [note.replace('""', '"'), "2"]
