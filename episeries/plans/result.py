"""Job results and report helpers."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from episeries.runtime.workspace import run_in_parallel, write_and_read
from episeries.store.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's persisted ``output`` and its persisted ``reports``, keyed by name."""

    output: DataFrame
    reports: Mapping[str, DataFrame]


def write_reports(
    spark: SparkSession, path: str, **reports: DataFrame
) -> dict[str, DataFrame]:
    """Write one run's reports under ``path``. Reports are stored as tables because they grow with the input."""
    report_dir = f"{path}/reports/{uuid.uuid4().hex}"
    report_dfs = run_in_parallel(
        spark,
        lambda name: write_and_read(reports[name], f"{report_dir}/{name}"),
        reports,
    )
    log.info("Reported %s in %s", ", ".join(reports), report_dir)
    return dict(zip(reports, report_dfs))


def finalize_load(table: Table, **reports: DataFrame) -> JobResult:
    """Write a load's reports under the table's path and return the job result."""
    return JobResult(table.read(), write_reports(table.spark, table.path, **reports))


def table_size(table: Table) -> DataFrame:
    return table.read().agg(count("*").alias("row_count"))


def count_weeks_per_city(batch_df: DataFrame) -> DataFrame:
    return batch_df.groupBy("city_id").agg(count("*").alias("weeks"))
