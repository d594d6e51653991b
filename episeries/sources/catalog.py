"""Parse open-data catalog search results, in which each package lists its downloadable resources."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, inline, struct, try_variant_get

from episeries.functions.payloads import parse_object
from episeries.functions.text import lower_case
from episeries.operators.joins import join_lookup

# Format values that identify a CSV resource, and name keywords that identify a weekly or municipal series.
CSV_FORMATS = ("csv", "text/csv")
NAME_KEYWORDS = ("semana", "município", "municipio", "se", "serie", "série")

# Parse packages as variants because a single type mismatch would make a typed array null.
CATALOG_SCHEMA = "result struct<results array<variant>>"
RESOURCES_SCHEMA = "array<struct<format string, name string, url string>>"


def select_resources(
    responses: DataFrame, keywords: Sequence[str] = NAME_KEYWORDS
) -> DataFrame:
    """Return each distinct ``url`` of a CSV resource whose name contains a keyword, with its ``mentions`` count."""
    searches = responses.filter("service = 'catalog' and status = 200")
    results = parse_object(col("body"), CATALOG_SCHEMA)["result"]["results"]
    packages = searches.select(explode(results).alias("package"))
    resources = packages.select(
        inline(try_variant_get("package", "$.resources", RESOURCES_SCHEMA))
    )
    is_matching_csv = (
        lower_case("format").isin(*CSV_FORMATS)
        & lower_case("name").rlike("|".join(map(re.escape, keywords)))
        & (col("url") != "")
    )
    return (
        resources.filter(is_matching_csv)
        .groupBy("url")
        .agg(count("*").alias("mentions"))
    )


def get_latest_downloads(downloads: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the latest download for each resource URL, so that no resource is counted twice."""
    # Deduplicate on paths and timestamps only; file contents are just filtered by the result.
    latest = downloads.groupBy("origin").agg(
        F.max(struct("landed_at", "path"))["path"].alias("path")
    )
    selected = latest.join(
        resources.select(col("url").alias("origin")), "origin", "left_semi"
    )
    return join_lookup(downloads, selected.select("path"), "path", "left_semi")
