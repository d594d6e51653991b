"""Incrementally update KPIs from a stream of weekly case counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from episeries.operators.indicators import combine_recent, recent_weeks, with_trend
from episeries.runtime.workspace import cached
from episeries.store.schemas import LIVE_KPIS
from episeries.store.table import Table
from episeries.streaming.sink import start


def refresh_kpis(
    weekly_cases_df: DataFrame, table_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each city's latest case count, change and four-week moving average.

    Each week is expected to arrive once, in any order. The only state needed per city is its row count and
    four latest weeks, which are stored alongside the KPIs.
    """
    spark = weekly_cases_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = Table(spark, table_path, LIVE_KPIS)
        # Counting is not idempotent. The batch ID is committed with the rows so that replayed batches can be skipped.
        if table.mark == batch_id:
            return
        with cached(recent_weeks(batch_df, "city_id")) as incoming_df:
            existing_df = (
                table.read()
                .select(*incoming_df.columns)
                .join(incoming_df, "city_id", "left_semi")
            )
            table.upsert(
                with_trend(
                    combine_recent(existing_df.unionByName(incoming_df), "city_id")
                ),
                mark=batch_id,
            )

    return start(
        weekly_cases_df.writeStream.foreachBatch(process_batch),
        table_path,
        "weekly_cases",
        trigger_interval,
    )
