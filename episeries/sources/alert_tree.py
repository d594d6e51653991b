"""Reader for alert responses stored as one CSV per partition directory ``geocode=<code>/disease=<name>/year=<year>``.

Executors list the selected directories and read their files, so no single process holds the full listing. Spark's
partition discovery keeps every path in one file index, so it is used only when a few places are requested. Even then,
the distributed listing supplies files whose names start with an underscore or a dot, and supplies all files if one at
an unexpected depth causes partition discovery to fail.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from functools import reduce
from operator import and_

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    isnull,
    lit,
    regexp_extract,
    regexp_substr,
    substr,
    when,
)

from episeries.functions.names import CODE_LENGTH, file_name
from episeries.functions.text import percent_decode
from episeries.operators.columns import create_local_df, union_all
from episeries.runtime.files import Folder, escape_glob, path_exists
from episeries.sources import file_tasks
from episeries.sources.alerts import parse_alert_bodies, parse_alert_lines
from episeries.sources.csv_files import repartition_files, run_file_task
from episeries.sources.header_csv import Scan
from episeries.sources.landing import is_csv_file
from episeries.sources.listing import UNREADABLE, list_paths, scanned_file_path

MISPLACED_FILE_REASON = "misplaced_file"

_PARTITION_COLUMNS = ("geocode", "disease", "year")
_FILE_SCHEMA = "body string, geocode string, disease string, year string"
_PARTITION_PATH_PATTERN = r"\A(/geocode=([^/]+))/disease=([^/]+)/year=(\d{1,9})/[^/]+\z"

# Maximum number of requested places for which partition discovery is used.
_FEW_PLACES_THRESHOLD = 32

# Error conditions raised by partition discovery for an inconsistent directory layout.
_PARTITION_DISCOVERY_ERRORS = (
    "CONFLICTING_DIRECTORY_STRUCTURES",
    "CONFLICTING_PARTITION_COLUMN_NAMES",
)

log = logging.getLogger(__name__)


def read_alert_tree(
    spark: SparkSession,
    root: str,
    geocodes: Collection[str] | None = None,
    diseases: Collection[str] | None = None,
    years: range | None = None,
) -> Scan:
    """Read partitioned alert files into rows of ``geocode``, ``disease``, ``year``, ``date``, ``se`` and ``cases``.

    The first three are partition columns, and filtering on them prunes the other partitions; directories of other
    places are not even listed. Each file has its own header and may have any name ending in ``.csv``. Lines without a
    valid date or week number are dropped, and duplicates are kept. A file is skipped as ``empty_file``,
    ``header_only`` or ``missing_columns``, as ``hidden_name`` under a directory starting with a dot or an underscore,
    and as ``misplaced_file`` anywhere else outside a year partition.
    """
    if not path_exists(spark, escape_glob(root)):
        raise FileNotFoundError(f"There is no alert tree at {root}.")
    padded_geocodes = (
        None
        if geocodes is None
        else [code.strip().rjust(CODE_LENGTH, "0") for code in geocodes]
    )
    filters = dict(zip(_PARTITION_COLUMNS, (padded_geocodes, diseases, years)))

    def matches_filters(get_column: Callable[[str], Column]) -> Column:
        predicates = (
            get_column(name).isin(list(map(str, values)))
            for name, values in filters.items()
            if values is not None
        )
        return reduce(and_, predicates, lit(True))

    base_path = "".join(file_tasks.split_uri(Folder(spark, root).uri()))
    files_df = _parse_partition_paths(
        list_paths(
            spark, [base_path], coalesce(matches_filters(_partition_value), lit(True))
        ),
        base_path,
    )
    readable_df = files_df.filter("reason is null")
    is_visible = file_name("path").rlike(r"(?s)\A[^._].*\.csv\z")
    body_dfs = [create_local_df(spark, f"{_FILE_SCHEMA}, path string")]
    discovered_df = None
    hidden_count = 0
    if geocodes is not None and len(geocodes) <= _FEW_PLACES_THRESHOLD:
        place_dirs_agg = collect_set(when(is_visible, col("place_folder")))
        place_dirs, hidden_count = readable_df.agg(
            place_dirs_agg, count_if(~is_visible)
        ).first()
        discovered_df = (
            _try_partition_discovery(spark, base_path, place_dirs)
            if place_dirs
            else None
        )
    if discovered_df is not None:
        body_dfs.append(
            discovered_df.filter(
                matches_filters(col)
                & _relative_path(base_path).rlike(_PARTITION_PATH_PATTERN)
            )
        )
        readable_df = readable_df.filter(~is_visible)
    if hidden_count or discovered_df is None:
        content_df = run_file_task(
            repartition_files(readable_df),
            file_tasks.read_whole,
            [*_PARTITION_COLUMNS, "path"],
            "content binary",
        )
        body_dfs.append(
            content_df.withColumn("body", col("content").cast("string")).drop("content")
        )

    parsed_df = parse_alert_bodies(
        union_all(body_dfs).withColumn("year", col("year").try_cast("int"))
    )
    skip_reason = when(isnull("body"), UNREADABLE).otherwise(col("reason"))
    skipped_df = (
        files_df.select("path", "reason")
        .union(parsed_df.select("path", skip_reason))
        .dropna()
    )
    return Scan(parse_alert_lines(parsed_df, *_PARTITION_COLUMNS), skipped_df)


def _parse_partition_paths(listing_df: DataFrame, base_path: str) -> DataFrame:
    """Filter a listing to CSV files, adding their partition values and a ``reason`` for those to skip unread."""

    def extract_group(group: int) -> Column:
        return regexp_extract(_relative_path(base_path), _PARTITION_PATH_PATTERN, group)

    partition_values = {
        name: percent_decode(extract_group(group))
        for group, name in enumerate(_PARTITION_COLUMNS, start=2)
    }
    skip_reason = coalesce(
        "problem",
        when(extract_group(0) == "", MISPLACED_FILE_REASON).when(
            col("size") == 0, "empty_file"
        ),
    )
    derived_columns = partition_values | {
        "place_folder": concat(lit(base_path), extract_group(1)),
        "reason": skip_reason,
    }
    return listing_df.filter(is_csv_file()).withColumns(derived_columns)


def _try_partition_discovery(
    spark: SparkSession, base_path: str, place_dirs: Collection[str]
) -> DataFrame | None:
    """Scan directories using Spark's partition discovery, or return None if misplaced files cause it to fail."""
    reader = spark.read.schema(_FILE_SCHEMA).option("basePath", base_path)
    try:
        scan_df = reader.text(
            sorted(map(escape_glob, place_dirs)), wholetext=True, pathGlobFilter="*.csv"
        )
    except SparkRuntimeException as error:
        if error.getCondition() not in _PARTITION_DISCOVERY_ERRORS:
            raise
        log.warning(
            "%s holds files outside the folders of its years, so it is read by its listing.",
            base_path,
        )
        return None
    return scan_df.select(
        "body", *_PARTITION_COLUMNS, scanned_file_path().alias("path")
    )


def _relative_path(base_path: str) -> Column:
    return substr("path", lit(len(base_path) + 1))


def _partition_value(name: str) -> Column:
    """Extract partition column ``name`` from the directory in ``address``, or null at any other partition level."""
    return percent_decode(regexp_substr("address", lit(f"(?<=/{name}=)[^/]+$")))
