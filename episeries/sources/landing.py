"""Load landed files as rows of ``path``, ``landed_at``, ``origin``, ``size`` and ``problem``, and classify them by name.

There are two kinds of source. *Listed* files come from a directory listing and have a ``location``, from which they
are later read in splits. *Packed* files come from a table that stores many small files, with their bytes in ``content``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_substr,
    substr,
    when,
)

from episeries.functions.names import csv_stem, file_name
from episeries.functions.text import lower_case, percent_decode
from episeries.operators.columns import create_local_df
from episeries.operators.joins import join_lookup
from episeries.runtime.files import Folder, path_exists, resolve_path_pattern
from episeries.runtime.sizing import repartition_small_scan
from episeries.sources.csv_files import repartition_files, run_file_task
from episeries.sources.file_tasks import read_whole
from episeries.sources.listing import ABSENT, UNREADABLE, Paths, list_paths
from episeries.sources.tables import SCHEMAS

# File name patterns that identify case files and weather files.
CASE_FILE_PATTERN = r"(?i:sinan|caso|arbovirose)|\Areal_data\.csv\z"
WEATHER_FILE_PATTERN = r"(?i:weather|inmet|meteo|clima|tempo)"


def read_files(spark: SparkSession, paths: Paths, exact: bool = False) -> DataFrame:
    """List the given files and directories recursively with ``list_paths``, returning each file once.

    ``exact`` disables glob expansion and recursion into subdirectories. ``origin`` comes from the input table of paths
    if it has that column, otherwise from an enclosing directory named ``origin=<percent-encoded text>``, if any.
    """
    files = list_paths(spark, paths, descend=not exact, patterns=not exact)
    origin_from_path = percent_decode(
        regexp_substr("path", lit("(?<=/origin=)[^/]+(?=/)"))
    )
    return (
        files
        if "origin" in files.columns
        else files.withColumn("origin", origin_from_path)
    )


def resolve_paths(
    spark: SparkSession,
    paths: Paths,
    file_filter: Callable[[DataFrame], DataFrame],
    exact: bool = False,
) -> DataFrame:
    """Run ``read_files`` and add a ``status`` of ``selected``, ``ignored`` or ``absent`` to each row.

    An explicit file path is selected regardless of its name; files in a directory must pass ``file_filter``.
    ``mentions`` counts the input paths that select or explicitly name a file.
    """
    files = read_files(spark, paths, exact)
    with_matches = files.join(
        file_filter(files).select("location", col("times_listed").alias("times_found")),
        "location",
        "left",
    )
    with_mentions = with_matches.select(
        *files.columns, expr("times_named + coalesce(times_found, 0) as mentions")
    )
    status = (
        when(col("problem") == ABSENT, "absent")
        .when(col("mentions") > 0, "selected")
        .otherwise("ignored")
    )
    return with_mentions.withColumn("status", status)


def files_from_rows(df: DataFrame) -> DataFrame:
    """Convert rows of ``path``, ``landed_at``, ``origin`` and ``content`` to the packed file schema."""
    return df.selectExpr(
        "path",
        "landed_at",
        "origin",
        "bigint(length(content)) as size",
        "string(null) as problem",
        "content",
    )


def with_content(files: DataFrame) -> DataFrame:
    """Load each file's bytes into ``content``, which is empty for unreadable files. Intended for small files."""
    if "content" in files.columns:
        return files
    loaded = run_file_task(
        repartition_files(files),
        read_whole,
        files.drop("fetched").columns,
        "content binary",
    )
    return loaded.withColumns(
        {
            "problem": read_error_if_null("content"),
            "content": coalesce("content", lit(b"")),
        }
    )


def read_error_if_null(result_col: str) -> Column:
    """Return the existing ``problem``, or ``UNREADABLE`` if ``result_col`` is null for a non-empty file."""
    return coalesce("problem", when(isnull(result_col) & (col("size") > 0), UNREADABLE))


def read_files_with_origin(
    spark: SparkSession, origins: Mapping[str, str]
) -> DataFrame:
    """Run ``read_files`` on a mapping from file or directory path to origin."""
    path_rows = [{"path": path, "origin": origin} for path, origin in origins.items()]
    return read_files(
        spark, create_local_df(spark, "path string, origin string", path_rows)
    )


def read_landing_folder(
    spark: SparkSession, landing_path: str, folder: str
) -> DataFrame:
    """Return the files in one folder of a landing area, with paths relative to the landing area.

    The landing area is a directory or, when there are too many files to list, the table ``<landing_path>.parquet``.
    """
    if path_exists(spark, f"{landing_path}.parquet"):
        packed_files = spark.read.schema(SCHEMAS["landed_files"]).parquet(
            f"{landing_path}.parquet"
        )
        return files_from_rows(
            repartition_small_scan(
                packed_files.filter(col("path").startswith(f"{folder}/"))
            )
        )
    root = Folder(spark, landing_path)
    if not resolve_path_pattern(spark, landing_path):
        raise FileNotFoundError(f"There is no landing area at {landing_path}.")
    files = read_files(spark, [root.path_of(folder)] if root.has(folder) else [])
    return files.withColumn("path", substr("path", lit(len(f"{root.uri()}/") + 1)))


def is_csv_file() -> Column:
    return col("path").endswith(".csv")


def is_case_file() -> Column:
    return is_csv_file() & file_name("path").rlike(CASE_FILE_PATTERN)


def classify(files: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``is_cases`` and ``is_weather`` flags based on file name only. A CSV named after a city is a weather file."""
    slugs = cities.select(col("slug").alias("_stem"), lit(True).alias("_is_city"))
    with_city_flag = join_lookup(
        files.withColumn("_stem", lower_case(csv_stem("path"))), slugs, "_stem"
    )
    is_weather = is_csv_file() & (
        file_name("path").rlike(WEATHER_FILE_PATTERN) | isnotnull("_is_city")
    )
    return with_city_flag.select(
        *files.columns, is_case_file().alias("is_cases"), is_weather.alias("is_weather")
    )


def find_case_files(files: DataFrame) -> DataFrame:
    return files.filter(is_case_file())


def find_weather_files(files: DataFrame, cities: DataFrame) -> DataFrame:
    return classify(files, cities).filter("is_weather").select(*files.columns)
