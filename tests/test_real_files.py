"""Tests for listing directories on disk and reading their CSV files in splits. All test data is synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import os
import random
import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from episeries.operators.extracts import alert_years
from episeries.plans.backfill import audit_weather_paths
from episeries.queries.run_dates import RUN_DATE
from episeries.sources import csv_files, file_tasks
from episeries.sources.alert_tree import read_alert_tree
from episeries.sources.alerts import get_latest_responses
from episeries.sources.delimited import scan_lines
from episeries.sources.landing import files_from_rows, read_files
from episeries.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    hours_after_noon,
    collect_sorted,
)
from tests.test_loads import by_name, write_text_file

CSV_FRAGMENTS = [
    *'"",,; a\r',
    "\n",
    "\n",
    "\r\n",
    "é",
    '"x"',
    ',"a\nb",',
    ';"\r\n""";',
    '\n"\n\n"\n',
]
ALERT_CSV = "SE,casos,data_iniSE\n202401,2.9,2023-12-31\n"


def reference_csv_records(
    text: str, delimiter: str, multiline: bool = True
) -> list[list[str]]:
    """Parse CSV text character by character. If a quote is unterminated, reparse with one record per line."""
    records = []
    fields = [""]
    state = "start"
    spans_lines = False
    for char in re.findall(r"\r\n|.", text, re.DOTALL) + [None]:
        is_line_end = char in ("\n", "\r\n", None)
        if state == "quoted" and not (is_line_end and not multiline):
            if char is None:
                return reference_csv_records(text, delimiter, False)
            state = "closed" if char == '"' else state
            spans_lines = spans_lines or is_line_end
            fields[-1] += char * (char != '"')
        elif is_line_end:
            records += [fields] * (fields != [""] or state != "start")
            fields, state, spans_lines = [""], "start", False
        elif char == delimiter:
            fields = [*fields, ""]
            state = "start"
            spans_lines = False
        elif char == '"' and state != "plain":
            fields[-1], state = fields[-1] + '"' * (state == "closed"), "quoted"
        elif spans_lines:
            return reference_csv_records(text, delimiter, False)
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return records


def sniff_delimiter(text: str) -> str:
    return ";" if text.count(";") > text.count(",") else ","


def write_alert_tree(spark, data_dir: str, root: Path) -> str:
    for row in get_latest_responses(
        read_table(spark, data_dir, "api_responses"), alert_years(RUN_DATE)
    ).collect():
        write_text_file(
            root
            / f"geocode={row.geocode}/disease={row.disease}/year={row.year}/alerts.csv",
            row.body or "",
        )
    return str(root)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), min_size=1, max_size=25).map("".join),
    st.integers(1, 12),
)
def test_each_record_is_read_exactly_once_for_any_split_size(text, split_size):
    content = text.encode()
    file = {
        "location": "file:/made-up.csv",
        "fetched": content,
        "size": len(content),
        "problem": None,
    }
    splits = [
        {"start": start, "stop": min(start + split_size, len(content))}
        for start in range(0, len(content), split_size)
    ]
    profiled_splits = [
        split | profile
        for split in splits
        for profile in file_tasks.profile_split(file | split)
    ]
    (file_info,) = file_tasks.open_file(
        file | {"splits": profiled_splits}, by_header=False, stated={}
    )
    ranges = (
        file | file_info | dict(zip(("start", "stop", "inside"), split))
        for split in file_info["ranges"]
    )
    blocks = [
        file_info["first"],
        *(
            row["content"].decode()
            for split in ranges
            for row in file_tasks.read_split(split)
        ),
    ]
    actual = [
        record
        for block in blocks
        for record in reference_csv_records(
            block, file_info["delimiter"], file_info["multiline"]
        )
    ]
    assert actual == reference_csv_records(text, sniff_delimiter(text))


def test_on_disk_and_in_memory_files_match_for_random_quotes_and_line_endings(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "16")
    rng = random.Random(0)
    file_rows = []
    expected = []
    for i in range(1200):
        text = "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(30)))
        encoding = rng.choice(["utf-8", "utf-8-sig", "latin-1"])
        path = f"file:{write_text_file(tmp_path / f'{i}.csv', text, encoding)}"
        file_rows.append((path, hours_after_noon(0), None, text.encode(encoding)))
        header, *records = reference_csv_records(text, sniff_delimiter(text)) or [[]]
        file_info = (
            path,
            "latin-1" if encoding == "latin-1" and "é" in text else "utf-8",
            sniff_delimiter(text),
        )
        normalized_records = (
            [field or None for field in (record + [""] * len(header))[: len(header)]]
            for record in records
        )
        expected += [
            (*file_info, [name.strip() for name in header], fields)
            for fields in normalized_records
        ]
    assert_rows_equal(scan_lines(read_files(spark, [str(tmp_path)])), expected)
    assert_rows_equal(
        scan_lines(files_from_rows(make_df("landed_files", file_rows))), expected
    )


def test_equivalent_paths_are_each_counted_but_file_is_read_once(tmp_path):
    for name in (
        "clima [1].csv",
        "_Tempo.csv",
        "um.csv",
        "notes.txt",
        "other.csv",
        "deeper/clima.csv",
    ):
        write_text_file(tmp_path / "in" / name, "data\n1\n\n \n")
    (tmp_path / "link").symlink_to(tmp_path / "in")
    names = [
        "in",
        "in//",
        "x/../in",
        "link",
        "in/./um.csv",
        "in/notes.txt",
        "in/*.csv",
        "in/UM.csv",
        "link/UM.csv",
    ]
    paths = [*(f"{tmp_path}/{name}" for name in names), f"file://{tmp_path}/in/um.csv"]
    audit_df = audit_weather_paths(
        [*paths, os.path.relpath(tmp_path / "in")], make_df("cities", [(1, "Um", "um")])
    )
    assert {
        os.path.basename(path): rest for path, *rest in collect_sorted(audit_df)
    } == {
        "clima [1].csv": ["selected", 5, 10, 2],
        "_Tempo.csv": ["selected", 5, 10, 2],
        "um.csv": ["selected", 7, 10, 2],
        "notes.txt": ["selected", 1, 10, 2],
        "other.csv": ["ignored", 0, 10, None],
        "*.csv": ["absent", 1, None, None],
        "UM.csv": ["absent", 2, None, None],
    }


def test_jvm_call_count_does_not_scale_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command

    def count_jvm_calls(num_files: int) -> int:
        for i in range(num_files):
            write_text_file(
                tmp_path / str(num_files) / f"{i % 50}" / f"{i}.csv", "n\n1\n"
            )
        commands.clear()
        assert (
            scan_lines(read_files(spark, [str(tmp_path / str(num_files))])).count()
            == num_files
        )
        return sum(command.startswith("c\n") for command in commands)

    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: commands.append(command)
        or original_send(command, **kwargs),
    )
    assert count_jvm_calls(10) + 50 > count_jvm_calls(3000)


def test_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(csv_files, "_TASK_BYTES", 1000)
    configure("spark.sql.files.maxPartitionBytes", "1000")
    for num_lines, expected_partitions in ((1, 1), (20_000, 40)):
        files = read_files(
            spark, [write_text_file(tmp_path / f"{num_lines}.csv", "n\n" * num_lines)]
        )
        assert scan_lines(files).rdd.getNumPartitions() == expected_partitions


def test_alert_tree_prunes_partitions_and_reports_skipped_files(
    spark, tmp_path, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    root = tmp_path / "alerts [1]"
    selected_files = {
        "2020/a.csv": ALERT_CSV,
        "2021/b.csv": "",
        "2022/c.csv": "SE,casos\n1,1\n",
        "2023/_d.csv": ALERT_CSV,
    }
    for name, text in (
        selected_files
        | {"2024/e.csv": ALERT_CSV.partition("\n")[0], "2019/f.csv": ALERT_CSV}
    ).items():
        write_text_file(root / f"geocode=0000042/disease=zika/year={name}", text)
    for partition_dir in (
        "geocode=0000042/disease=dengue",
        "geocode=3100001/disease=zika",
    ):
        write_text_file(root / partition_dir / "year=2020/g.csv", ALERT_CSV)
        write_text_file(root / partition_dir / "year=2021/h.csv", "")
    alerts_df, skipped_df = read_alert_tree(
        spark, str(root), ["42"], ["zika"], range(2020, 2025)
    )
    # Files in pruned partitions are never opened, so deleting one does not affect the scan.
    (root / "geocode=3100001/disease=zika/year=2020/g.csv").unlink()
    assert_rows_equal(
        alerts_df,
        [
            ("0000042", "zika", year, day("2023-12-31"), 202401, 2)
            for year in (2020, 2023)
        ],
    )
    assert by_name(skipped_df) == {
        "b.csv": "empty_file",
        "c.csv": "missing_columns",
        "e.csv": "header_only",
    }
    assert not any("3100001" in path for path in alerts_df.inputFiles())
    plan = alerts_df._jdf.queryExecution().sparkPlan().toString()
    (partition_filters,) = re.findall(
        r"FileScan text .*PartitionFilters: \[(.*?)\], Pushed", plan
    )
    assert all(name in partition_filters for name in ("geocode", "disease", "year"))
    assert read_alert_tree(spark, str(root), diseases=["febre"]).rows.isEmpty()


@pytest.mark.parametrize("geocodes", [None, [str(geocode) for geocode in range(40)]])
def test_alert_tree_with_many_geocodes_is_read_without_file_index(
    spark, tmp_path, geocodes
):
    for geocode in range(40):
        write_text_file(
            tmp_path / f"geocode={geocode:07}/disease=zika/year=2020/a.csv", ALERT_CSV
        )
    alerts_df, skipped_df = read_alert_tree(spark, str(tmp_path), geocodes)
    assert_rows_equal(
        alerts_df,
        [
            (f"{geocode:07}", "zika", 2020, day("2023-12-31"), 202401, 2)
            for geocode in range(40)
        ],
    )
    assert skipped_df.isEmpty()
    assert not any(
        path.endswith(".csv")
        for path in (*alerts_df.inputFiles(), *skipped_df.inputFiles())
    )


@pytest.mark.parametrize(
    "strays",
    [
        ("all.csv", "geocode=1/disease=zika/year=last/copy.csv"),
        ("old/all.csv",),
        ("geocode=1/notes.csv", "geocode=1/disease=dengue/readme.txt"),
    ],
)
def test_alert_tree_reports_misplaced_files_without_dropping_valid_rows(
    spark, tmp_path, strays
):
    valid_paths = (
        "geocode=1/disease=zika/year=2020/a.csv",
        "geocode=a%2Fb/disease=zika/year=2021/_b.csv",
    )
    for name in (
        *valid_paths,
        "geocode=1/disease=zika/year=2020/_temporary/part.csv",
        *strays,
    ):
        write_text_file(tmp_path / name, ALERT_CSV)
    alerts_df, skipped_df = read_alert_tree(spark, f"{tmp_path}/", diseases=["zika"])
    expected_values = day("2023-12-31"), 202401, 2
    assert_rows_equal(
        alerts_df,
        [
            ("1", "zika", 2020, *expected_values),
            ("a/b", "zika", 2021, *expected_values),
        ],
    )
    misplaced = {
        Path(name).name: "misplaced_file" for name in strays if name.endswith(".csv")
    }
    assert by_name(skipped_df) == misplaced | {"part.csv": "hidden_name"}
