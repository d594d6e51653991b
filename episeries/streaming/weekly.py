"""Streaming jobs that maintain the weekly tables.

The queries are stateless. The inputs to each weekly aggregate are stored in an intermediate table alongside the weekly
one, and each micro-batch recomputes only the affected weeks, reading only their partitions. Late revisions of any age
are therefore applied, and neither memory nor the checkpoint grows with history. Rows are pre-aggregated map-side before
being merged with stored rows, so skewed places add no extra cost. Every step is idempotent under micro-batch replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from episeries.functions.numbers import parse_count
from episeries.functions.weeks import Week
from episeries.operators.codes import attach_cities, dated_notifications
from episeries.operators.reports import filter_valid_reports
from episeries.operators.rollup import WEATHER_MEASURES, roll_up
from episeries.runtime.sizing import hint_merge_join_if_large
from episeries.runtime.workspace import materialize
from episeries.sources.weather_service import archive_days, archive_responses
from episeries.store.schemas import LIVE_CASES, LIVE_WEATHER, WEEKLY_CASES
from episeries.store.table import Table, TableSpec
from episeries.streaming.sink import start

_WEEK_CONVENTION = Week.MONDAY_START

# Intermediate tables behind the weekly ones. Daily rows are partitioned on their week, so no week spans two partitions.
REPORTED_DAYS = TableSpec(
    "place string, week date, date date, cases bigint, row_id bigint",
    ("place", "week", "date"),
    partition_by="week",
)
ARCHIVED_DAYS = TableSpec(
    "city_id bigint, week date, date date, "
    + ", ".join(
        f"{name} double, {name}_from struct<response_id: bigint, position: int>"
        for name in WEATHER_MEASURES
    ),
    key=("city_id", "week", "date"),
    partition_by="week",
)
WEEKLY_CASES_BY_CODE = TableSpec(
    "code string, date date, cases bigint", key=("code", "date"), week=_WEEK_CONVENTION
)


def refresh_from_reports(
    reports: DataFrame, table_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain weekly cases per place, deduplicating each day's reports by highest ``row_id``."""
    latest_aggs = max_by("cases", "row_id").alias("cases"), F.max("row_id").alias(
        "row_id"
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        valid_df = filter_valid_reports(batch_df).withColumn(
            "cases", parse_count("total_cases")
        )
        daily_df = _upsert_days_and_read_weeks(
            valid_df, f"{table_path}/days", REPORTED_DAYS, *latest_aggs
        )
        weekly_df = roll_up(
            daily_df, ["place"], _WEEK_CONVENTION, ["cases", "days"]
        ).withColumn("total_cases", col("cases"))
        Table(batch_df.sparkSession, table_path, LIVE_CASES).upsert(weekly_df)

    return start(
        reports.writeStream.foreachBatch(process_batch),
        table_path,
        "reported-days",
        trigger_interval,
    )


def refresh_from_archives(
    responses: DataFrame, table_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain weekly weather per city from overlapping daily responses. A partial response updates only its days."""
    version = struct("response_id", "position")
    version_cols = {
        f"{name}_from": when(isnotnull(name), version) for name in WEATHER_MEASURES
    }
    latest_aggs = [
        max_by(name, f"{name}_from").alias(name) for name in WEATHER_MEASURES
    ]
    latest_aggs += [F.max(col_name).alias(col_name) for col_name in version_cols]

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        readings_df = archive_days(
            archive_responses(batch_df).filter("city_id is not null")
        ).withColumns(version_cols)
        daily_df = _upsert_days_and_read_weeks(
            readings_df, f"{table_path}/days", ARCHIVED_DAYS, *latest_aggs
        )
        weekly_df = roll_up(
            daily_df,
            ["city_id"],
            _WEEK_CONVENTION,
            sums=["prec", "days"],
            means=["temp", "umid"],
        )
        Table(batch_df.sparkSession, table_path, LIVE_WEATHER).upsert(weekly_df)

    return start(
        responses.writeStream.foreachBatch(process_batch),
        table_path,
        "archived-days",
        trigger_interval,
    )


def refresh_from_notifications(
    notifications: DataFrame,
    cities: DataFrame,
    table_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain weekly cases per city by summing all coded notifications. The running total overwrites the stored value."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = Table(
            batch_df.sparkSession, f"{table_path}/by_code", WEEKLY_CASES_BY_CODE
        )
        join_keys = list(WEEKLY_CASES_BY_CODE.key)
        incoming_df = materialize(
            roll_up(
                dated_notifications(batch_df), ["code"], _WEEK_CONVENTION, ["cases"]
            ),
            "arrived",
        )
        totals_df = table.read_around(incoming_df).join(
            hint_merge_join_if_large(incoming_df, incoming_df.count()),
            join_keys,
            "left_semi",
        )
        # Incrementing is not idempotent. The batch ID is committed with the totals, so a replay skips this step.
        if table.mark != batch_id:
            joined_df = incoming_df.join(
                totals_df.withColumnRenamed("cases", "earlier").hint("merge"),
                join_keys,
                "left",
            )
            totals_df = table.upsert(
                joined_df.selectExpr(
                    *join_keys, "cases + coalesce(earlier, 0) as cases"
                ),
                mark=batch_id,
            )
        # Join cities to the updated weeks rather than the raw notifications, whose codes are heavily skewed.
        weekly_df = attach_cities(totals_df, cities).withColumn(
            "total_cases", col("cases")
        )
        Table(batch_df.sparkSession, table_path, WEEKLY_CASES).upsert(weekly_df)

    return start(
        notifications.writeStream.foreachBatch(process_batch),
        table_path,
        "coded-weeks",
        trigger_interval,
    )


def _upsert_days_and_read_weeks(
    df: DataFrame, path: str, spec: TableSpec, *latest_aggs: Column
) -> DataFrame:
    """Upsert dated rows into a daily table and return all of its rows for the affected weeks.

    ``latest_aggs`` are the aggregate expressions that deduplicate multiple versions of a day to the latest one.
    """
    table = Table(df.sparkSession, path, spec)
    location_col = spec.key[0]
    incoming_df = materialize(
        df.withColumn("week", _WEEK_CONVENTION.label("date"))
        .groupBy(*spec.key)
        .agg(*latest_aggs),
        "arrived",
    )
    existing_df = table.read_around(incoming_df).join(
        incoming_df, [location_col, "week"], "left_semi"
    )
    return table.upsert(
        existing_df.unionByName(incoming_df).groupBy(*spec.key).agg(*latest_aggs)
    ).withColumn("days", lit(1))
