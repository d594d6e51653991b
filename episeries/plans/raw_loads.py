"""Insert-only loads with first-write-wins semantics. Stored rows are never updated."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from episeries.operators.codes import attach_cities
from episeries.operators.columns import create_local_df
from episeries.operators.extracts import (
    ALERT_DISEASES,
    alert_years,
    alerts_by_city,
    summarize,
)
from episeries.operators.joins import join_lookup
from episeries.operators.merge import first_per_key
from episeries.plans.result import JobResult, finalize_load, write_reports
from episeries.runtime.workspace import materialize
from episeries.sources.alerts import extract_alert_lines, pivot_diseases
from episeries.sources.stations import climate_rows, open_exports, skipped_exports
from episeries.store.schemas import CLIMATE, open_table
from episeries.store.table import Table

# Source name recorded for rows loaded from alerts: the national notification system.
ALERT_SOURCE = "SINAN"


def ingest_disease_alerts(
    responses_df: DataFrame, cities_df: DataFrame, store_path: str, run_at: dt.datetime
) -> JobResult:
    """Run ``insert_alerts`` on the latest successful responses for the years covered by the run."""
    return insert_alerts(
        extract_alert_lines(responses_df, alert_years(run_at)),
        cities_df,
        store_path,
        run_at,
    )


def insert_alerts(
    lines_df: DataFrame, cities_df: DataFrame, store_path: str, run_at: dt.datetime
) -> JobResult:
    """Pivot alert lines, back them up as CSV and insert new weeks into the store's raw case table.

    The output is that table with source ids resolved to names. Reports ``summary``, ``unknown_places`` and
    ``inserted``. Nothing is written if the input is empty.
    """
    spark = lines_df.sparkSession
    raw_table = open_table(spark, store_path, "raw_cases")
    sources_table = open_table(spark, store_path, "sources")
    alerts_df = materialize(pivot_diseases(lines_df), "alerts")
    reports = {}
    if not alerts_df.isEmpty():
        alerts_df.write.csv(
            f"{store_path}/backups/alerts_{run_at:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}",
            header=True,
        )
        audit_cols = {
            "source_id": lit(
                _get_or_create_source_id(sources_table, raw_table, ALERT_SOURCE)
            ),
            "ingested_at": lit(run_at),
        }
        inserted_df = raw_table.insert_absent(
            alerts_by_city(alerts_df, cities_df).withColumns(audit_cols)
        )
        unmatched_df = attach_cities(alerts_df, cities_df, "geocode", "left_anti")
        reports = write_reports(
            spark,
            raw_table.path,
            summary=summarize(alerts_df, "geocode", ALERT_DISEASES),
            unknown_places=unmatched_df.withColumn("reason", lit("unknown_geocode")),
            inserted=inserted_df.agg(count("*").alias("row_count")),
        )
    joined_df = join_lookup(
        raw_table.read(),
        sources_table.read().selectExpr("id as source_id", "name as source"),
        "source_id",
    )
    return JobResult(
        joined_df.select(
            *(
                "source" if name == "source_id" else name
                for name in raw_table.read().columns
            )
        ),
        reports,
    )


def import_station_exports(
    files_df: DataFrame, table_path: str, fill_value: float | None = 0.0
) -> JobResult:
    """Insert daily rows from raw station exports into the climate table. Each file's ``origin`` gives its source.

    Missing readings are stored as ``fill_value``; pass None to distinguish them from real zeros.
    Reports ``skipped_files`` and ``new_rows`` per source.
    """
    table = Table(files_df.sparkSession, table_path, CLIMATE)
    exports = open_exports(files_df)
    deduped_df = first_per_key(
        climate_rows(exports, fill_value),
        CLIMATE.key,
        order=["landed_at", "path", "line"],
    )
    insert_counts_df = (
        table.insert_absent(deduped_df)
        .groupBy("source")
        .agg(count("*").alias("row_count"))
    )
    return finalize_load(
        table, skipped_files=skipped_exports(exports), new_rows=insert_counts_df
    )


def _get_or_create_source_id(sources_table: Table, fact_table: Table, name: str) -> int:
    """Return the id of the named source, inserting the source if it does not exist."""
    # A new id must also avoid colliding with orphaned source ids in the fact table.
    max_fact_source_id = fact_table.read().agg(F.max("source_id")).scalar()
    ids_df = sources_table.read().agg(
        F.max(when(col("name") == name, col("id"))).alias("own"),
        F.max("id").alias("last"),
    )
    source_id, max_id = ids_df.select(
        "own", greatest("last", max_fact_source_id, lit(0))
    ).first()
    if source_id is None:
        source_id = max_id + 1
        sources_table.append(
            create_local_df(
                sources_table.spark,
                sources_table.spec.schema,
                [{"id": source_id, "name": name}],
            )
        )
    return source_id
