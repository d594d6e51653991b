"""Resolve input paths to files. Listing runs on the executors, one directory level at a time."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    isnull,
    lit,
    regexp_substr,
    replace,
    when,
)

from episeries.functions.text import percent_decode
from episeries.operators.columns import create_local_df, union_all
from episeries.runtime.files import Folder, escape_glob
from episeries.runtime.sizing import distribute_work_items
from episeries.runtime.workspace import materialize
from episeries.sources import file_tasks
from episeries.sources.csv_files import (
    run_file_task,
    read_cost_aggregates,
    with_task_count,
)

ABSENT = "absent_file"
HIDDEN = "hidden_name"
UNREADABLE = "unreadable_file"

# A sequence of paths or, for large inputs, a DataFrame with a ``path`` column.
Paths = Sequence[str] | DataFrame

_ENTRY_SCHEMA = (
    "address string, location string, size bigint, modified_millis bigint, is_folder boolean, named boolean, "
    "hidden boolean"
)

log = logging.getLogger(__name__)


def list_paths(
    spark: SparkSession,
    paths: Paths,
    descend: Column | bool = True,
    patterns: bool = True,
) -> DataFrame:
    """Return one row per file at or under ``paths`` and one per missing path, deduplicating equivalent paths.

    Each row has ``path``, ``landed_at``, ``size``, ``problem``, the ``location`` to read from, and the number of input
    paths that refer to the file directly (``times_named``) or to an ancestor directory (``times_listed``). If
    ``paths`` is a DataFrame, its other columns are preserved.

    Subdirectories are traversed when ``descend`` is true for their ``address``. With ``patterns``, a missing path is
    retried as a glob pattern. ``problem`` is ``absent_file`` for missing paths, or ``hidden_name`` for directory
    contents under a name with a leading dot or underscore (markers, checksums and incomplete output). A CSV file's
    own name never makes it hidden.
    """
    is_dataframe = isinstance(paths, DataFrame)
    paths_df = (
        paths
        if is_dataframe
        else create_local_df(spark, "path string", [{"path": path} for path in paths])
    )
    pending_df = paths_df.withColumns(
        {"address": _to_absolute_path(spark, col("path")), "hidden": lit(False)}
    )
    roots_df = pending_df.select(regexp_substr("address", lit(file_tasks.ROOT)))
    use_arrow = all(
        is_arrow_accessible(root)
        for (root,) in set(
            (roots_df.distinct() if is_dataframe else roots_df).collect()
        )
    )

    should_descend = col("is_folder") & lit(descend)
    level_dfs = []
    read_costs = Counter()
    subfolder_count = True
    while subfolder_count:
        step = partial(file_tasks.list_address, patterns=patterns and not level_dfs)
        distributed_df = (
            distribute_work_items(pending_df)
            if is_dataframe or level_dfs
            else pending_df
        )
        entries_df = (
            run_file_task(distributed_df, step, paths_df.columns, _ENTRY_SCHEMA)
            if use_arrow
            else _list_with_hadoop(pending_df, step)
        )
        level_dfs.append(materialize(entries_df, "listing"))
        pending_df = level_dfs[-1].filter(should_descend).select(*pending_df.columns)
        counts = (
            level_dfs[-1]
            .agg(
                count_if(should_descend).alias("subfolders"),
                *read_cost_aggregates(spark),
            )
            .first()
            .asDict()
        )
        subfolder_count = counts.pop("subfolders")
        read_costs.update(counts)

    file_entries_df = union_all(level_dfs).filter("not is_folder")
    files_df = file_entries_df.groupBy("location", *paths_df.drop("path").columns).agg(
        expr("min(nvl2(size, address, path)) as path"),
        expr("timestamp_millis(max(modified_millis)) as landed_at"),
        expr("max(size) as size"),
        expr(
            f"case when count(size) = 0 then '{ABSENT}' when every(hidden) then '{HIDDEN}' end as problem"
        ),
        expr("count_if(named) as times_named"),
        expr("count_if(not named) as times_listed"),
    )
    return with_task_count(
        files_df if use_arrow else _prefetch_content(files_df), **read_costs
    )


def scanned_file_path() -> Column:
    """Return each row's source file path in a native Spark scan, normalized to match ``list_paths``."""
    return replace(percent_decode("_metadata.file_path"), lit(":///"), lit(":/"))


def _to_absolute_path(spark: SparkSession, path: Column) -> Column:
    root, working_dir = file_tasks.split_uri(Folder(spark, ".").uri())
    prefix = when(path.rlike(file_tasks.ROOT), "").when(path.startswith("/"), root)
    return concat(prefix.otherwise(f"{root}{working_dir}/"), path)


def is_arrow_accessible(root: str) -> bool:
    """Return whether tasks can open the file system at ``root`` through Arrow."""
    try:
        file_tasks.FileStore(root.removesuffix("//")).entry("/")
    except (OSError, ValueError, NotImplementedError) as error:
        log.warning(
            "Arrow cannot open %s (%s), so its files are listed here and each is read whole.",
            root,
            error,
        )
        return False
    return True


class _HadoopStore:
    """The listing methods of ``file_tasks.FileStore``, for file systems that only Spark's native readers can open."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = Folder(spark, f"{root}/.")

    def entry(self, path: str) -> file_tasks.FileEntry | None:
        return next(iter(self._matching(escape_glob(path))), None)

    def children(self, folder: str) -> list[file_tasks.FileEntry]:
        return self._matching(f"{escape_glob(folder)}/*")

    def real_folder(self, folder: str) -> str:
        return folder

    def _matching(self, pattern: str) -> list[file_tasks.FileEntry]:
        return [
            file_tasks.FileEntry(*status)
            for status in self._folder.matching(pattern.lstrip("/"))
        ]


def _list_with_hadoop(pending_df: DataFrame, step: partial) -> DataFrame:
    spark = pending_df.sparkSession
    passthrough_schema = pending_df.drop("address", "hidden").schema.toDDL()
    rows = (row.asDict() for row in pending_df.collect())
    entries = [
        row | entry
        for row in rows
        for entry in step(row, connect=partial(_HadoopStore, spark))
    ]
    return create_local_df(spark, f"{passthrough_schema}, {_ENTRY_SCHEMA}", entries)


def _prefetch_content(files_df: DataFrame) -> DataFrame:
    """Load each file's bytes into a ``fetched`` column, which tasks read instead of opening the file."""
    is_readable = expr("problem is null and size > 0")
    paths = [
        escape_glob(location)
        for (location,) in files_df.filter(is_readable)
        .select("location")
        .distinct()
        .collect()
    ]
    content_df = files_df.sparkSession.read.load(
        paths, "binaryFile", ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    fetched_df = files_df.join(
        content_df.select(scanned_file_path(), "content").toDF("location", "fetched"),
        "location",
        "left",
    )
    return fetched_df.withColumn(
        "problem",
        when(is_readable & isnull("fetched"), UNREADABLE).otherwise(col("problem")),
    )
