"""Recover a lost case series from alert files and backups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import SparkSession

from episeries.operators.extracts import ALERT_DISEASES, alert_years
from episeries.plans.raw_loads import insert_alerts
from episeries.plans.raw_weeks import roll_up_raw_cases
from episeries.plans.restore import restore_raw_cases
from episeries.plans.result import JobResult, write_reports
from episeries.sources.alert_tree import read_alert_tree
from episeries.store.schemas import open_table


def recover_case_series(
    spark: SparkSession,
    store_path: str,
    run_at: dt.datetime,
    alert_tree: str | None = None,
    backups: Sequence[str] = (),
) -> JobResult:
    """Insert missing raw cases from an alert directory tree and timestamped backups, and aggregate them by week.

    Alerts are loaded first because they are current; backups only fill the gaps. The weekly table, which is the
    output, is refreshed after each load. The job is safe to rerun after an interruption at any point. Reports
    ``skipped_files`` and ``unknown_places`` for the alerts and ``rejected_lines`` for the backups, each with a reason.
    """
    if not alert_tree and not backups:
        raise ValueError(
            "There is nothing to recover from: give an alert tree, backups or both."
        )
    raw_table = open_table(spark, store_path, "raw_cases").ensure()
    reports = {}
    if alert_tree:
        lines_df, skipped_df = read_alert_tree(
            spark, alert_tree, diseases=ALERT_DISEASES, years=alert_years(run_at)
        )
        reports |= write_reports(spark, raw_table.path, skipped_files=skipped_df)
        load_result = insert_alerts(
            lines_df, open_table(spark, store_path, "cities").read(), store_path, run_at
        )
        reports |= {
            name: report
            for name, report in load_result.reports.items()
            if name == "unknown_places"
        }
        weekly_df = roll_up_raw_cases(spark, store_path)
    if backups:
        reports["rejected_lines"] = restore_raw_cases(
            spark, store_path, backups
        ).reports["rejected_lines"]
        weekly_df = roll_up_raw_cases(spark, store_path)
    return JobResult(weekly_df, reports)
