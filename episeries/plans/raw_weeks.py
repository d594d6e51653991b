"""Incrementally aggregate a store's raw case rows into a weekly series after each load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, sequence, unix_micros

from episeries.runtime.sizing import hint_merge_join_if_large
from episeries.runtime.workspace import materialize
from episeries.store.schemas import RAW_WEEKS, open_table
from episeries.store.table import Table

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_MICROSECOND = dt.timedelta(microseconds=1)
_KEY = list(RAW_WEEKS.key)

# Checkpoint state: the run number, the raw table's commit position, the ingestion-time watermark (exclusive) up to
# which all rows at that position were processed, and whether rows at or after the watermark may still be pending.
_INITIAL_STATE = {"run": 0, "position": [None, 0], "until": -(2**63), "waiting": False}


def roll_up_raw_cases(
    spark: SparkSession, store_path: str, until: dt.datetime | None = None
) -> DataFrame:
    """Upsert every Sunday-dated week with new raw rows since the last run into ``raw_weeks``, and return the table.

    Processes rows ingested before ``until``, or all rows if it is None; the watermark never moves backwards. New rows
    are detected by commit, so restored and backdated rows are included, and only their periods are read. Each affected
    week is recomputed from all its rows. If the raw table was replaced, all weeks are reconciled with it and stale
    ones are deleted. State is committed with the sums, so an interrupted run neither loses nor double-counts cases.
    """
    weekly_table = Table(spark, f"{store_path}/raw_weeks", RAW_WEEKS)
    raw_table = open_table(spark, store_path, "raw_cases")
    state = _INITIAL_STATE | (weekly_table.mark or {})
    ingested_at = unix_micros("ingested_at")
    cutoff = (
        max((until - _EPOCH) // _MICROSECOND, state["until"]) if until else 2**63 - 1
    )
    if raw_table.position == state["position"] and not (
        state["waiting"] and cutoff > state["until"]
    ):
        return weekly_table.read()

    raw_df = raw_table.read()
    new_keys_df = raw_table.keys_written_since(state["position"])
    if new_keys_df is not None:
        if state["waiting"]:
            new_keys_df = new_keys_df.union(
                raw_df.filter(
                    (ingested_at >= state["until"]) & (ingested_at < cutoff)
                ).select(_KEY)
            )
        affected_df = materialize(
            _with_week_date(new_keys_df).distinct(), "touched-weeks"
        )
        days_df = affected_df.withColumn(
            "date", explode(sequence("date", date_add("date", 6)))
        )
        raw_df = _with_week_date(raw_table.read_around(days_df)).join(
            hint_merge_join_if_large(affected_df, affected_df.count()),
            _KEY,
            "left_semi",
        )
    by_week = raw_df.filter(ingested_at < cutoff).groupBy(
        "city_id", RAW_WEEKS.week.label("date").alias("date")
    )
    agg_exprs = F.sum("total_cases").alias("total_cases"), count("*").alias("raw_rows")
    sums_df = materialize(
        by_week.agg(*agg_exprs, F.max(ingested_at).alias("latest")), "raw-weeks"
    )
    max_ingested_at = sums_df.agg(F.max("latest")).first()[0]
    if max_ingested_at is None and raw_table.position == state["position"]:
        return weekly_table.read()

    watermark = (
        cutoff
        if until
        else max(
            state["until"],
            state["until"] if max_ingested_at is None else max_ingested_at + 1,
        )
    )
    new_state = {
        "run": state["run"] + 1,
        "position": raw_table.position,
        "until": watermark,
        "waiting": bool(until),
    }
    existing_df = (
        weekly_table.read()
        if new_keys_df is None
        else weekly_table.read_around(affected_df)
    ).hint("merge")
    # Unchanged weeks keep their existing last_run.
    joined_df = sums_df.join(
        existing_df, [*_KEY, "total_cases", "raw_rows"], "left"
    ).withColumn("cases", col("total_cases"))
    if new_keys_df is None:
        return weekly_table.replace(
            joined_df.fillna(new_state["run"], ["last_run"]), mark=new_state
        ).read()
    weekly_table.upsert(
        joined_df.filter("last_run is null").fillna(new_state["run"], ["last_run"]),
        mark=new_state,
    )
    return weekly_table.read()


def _with_week_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", RAW_WEEKS.week.label("date"))
