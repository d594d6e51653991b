"""Tests that streaming results match batch SQL despite out-of-order input, restarts and micro-batch replay."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from episeries.sources.tables import stream_table
from episeries.store.schemas import WEEKLY_CASES
from episeries.store.table import Table, read_stored_table
from episeries.streaming import weekly
from tests.support import (
    assert_rows_equal,
    make_df,
    hours_after_noon,
    count_rows_on_disk,
    week,
    write_table,
)

NUM_CHUNKS = 3


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_late_micro_batch_writes_small_fraction_of_yearly_rows(spark, tmp_path, output):
    full_year_rows = [
        (city_id, week(n), 1, 1) for city_id in range(200) for n in range(52)
    ]
    Table(spark, output, WEEKLY_CASES).replace(make_df("weekly_cases", full_year_rows))
    late_rows = [("3100001", "2024-03-05", "9", None, hours_after_noon(0))]
    write_table(
        tmp_path / "notifications.parquet" / "late.parquet", "notifications", late_rows
    )
    stream_df = stream_table(spark, str(tmp_path), "notifications")
    cities_df = make_df("cities", [(1, "Um", "um", "3100001")])
    weekly.refresh_from_notifications(stream_df, cities_df, output).awaitTermination()
    assert (
        read_stored_table(spark, output).groupBy().sum("cases").first()[0]
        == len(full_year_rows) + 8
    )
    assert (
        count_rows_on_disk(Path(output)) - len(full_year_rows)
        < len(full_year_rows) / 100
    )


def test_year_late_revision_is_applied_after_restart_without_streaming_state(
    spark, tmp_path, output
):
    def ingest_reports(batch_name: str, reports: list[tuple]) -> None:
        rows = [
            (row_id, batch_name, str(date), city, *[None] * 5, cases)
            for row_id, date, city, cases in reports
        ]
        write_table(
            tmp_path / "case_reports.parquet" / f"{batch_name}.parquet",
            "case_reports",
            rows,
        )
        query = weekly.refresh_from_reports(
            stream_table(spark, str(tmp_path), "case_reports"), output
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators

    dates = [week(0) + dt.timedelta(offset) for offset in range(7 * 60)]
    ingest_reports(
        "history",
        [
            (n, date, city, "1")
            for n, (date, city) in enumerate(product(dates, ["Um", "Dois", "Três"]))
        ],
    )
    count_before = count_rows_on_disk(Path(output)) + count_rows_on_disk(
        Path(output) / "days"
    )
    ingest_reports(
        "late", [(10_000, dates[2], "TRES", "10"), (-1, dates[3], "tres", "99")]
    )
    assert_rows_equal(
        read_stored_table(spark, output).filter("cases != 7 or days != 7"),
        [("tres", week(0), 16, 16, 7)],
    )
    assert (
        count_rows_on_disk(Path(output))
        + count_rows_on_disk(Path(output) / "days")
        - count_before
        == 1 + 7
    )
    assert not list(Path(output).glob("checkpoints/*/state"))


def test_failure_between_aggregate_and_weekly_writes_does_not_double_count(
    spark, tmp_path, output
):
    def run_stream(cities_df: DataFrame) -> None:
        stream_df = stream_table(spark, str(tmp_path), "notifications")
        weekly.refresh_from_notifications(
            stream_df, cities_df, output
        ).awaitTermination()

    rows = [("3100001", "2024-01-02", "9", None, hours_after_noon(0))]
    cities_df = make_df("cities", [(1, "Um", "um", "3100001")])
    write_table(
        tmp_path / "notifications.parquet" / "first.parquet", "notifications", rows
    )
    with pytest.raises(Exception, match="stopped"):
        run_stream(cities_df.withColumn("id", expr("bigint(raise_error('stopped'))")))
    assert not read_stored_table(spark, f"{output}/by_code").isEmpty()
    run_stream(cities_df)
    assert_rows_equal(read_stored_table(spark, output), [(1, week(0), 9, 9)])
