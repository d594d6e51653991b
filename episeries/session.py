"""SparkSession setup for the CLI. Library functions work with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A capital city can account for a third of the rows, so splitting its skewed join partition is worth a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit a multi-step job's shuffle disk usage to that of its largest step rather than the sum of all steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: the JVM and Python hold several off-heap copies of each batch of text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Capturing a Python call site per expression dominates planning time for wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("episeries").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
