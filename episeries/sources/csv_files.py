"""Read CSV files from storage in parallel splits, with support for multiline cells (based on Ge et al., 2019).

Whether a line starts a record depends on every preceding quote. Each split is therefore first profiled to get its exit
quote state for both possible entry states, and a per-file scan over these profiles resolves each actual entry state.
A task then reads only the records that start in its byte range. Lines are never shuffled, and file names are never
collected to the driver.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from episeries.runtime.sizing import distribute_work_items, split_bytes
from episeries.sources import file_tasks

# Target input size per task, and the estimated cost of opening a file, both in bytes.
_TASK_BYTES = 256 * 1024 * 1024
_OPENING_BYTES = 256 * 1024

_PROFILE = "is_utf8 boolean, exits array<array<tinyint>>"
_OPENED = (
    "encoding string, delimiter string, multiline boolean, unclosed string, first string, body bigint, "
    "ranges array<struct<start: bigint, stop: bigint, inside: boolean>>"
)


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Each line is one record unless ``multiline`` is set."""

    delimiter: str = ","
    encoding: str = "UTF-8"
    multiline: bool = False

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter.isalnum():
            raise ValueError(f"A delimiter is a single sign, not {self.delimiter!r}.")
        if self.multiline and self.delimiter not in file_tasks.DELIMITERS:
            raise ValueError("Only cells between commas or semicolons can span lines.")


def run_file_task(
    rows: DataFrame,
    step: Callable[[file_tasks.Row], Iterable[file_tasks.Row]],
    kept: Sequence[str],
    added: str,
) -> DataFrame:
    """Flat-map a ``file_tasks`` function over ``rows``, appending its output (DDL schema ``added``) to ``kept``."""
    added_schema = StructType.fromDDL(added)
    map_batches = partial(
        file_tasks.expand_rows,
        step=step,
        kept=list(kept),
        added=to_arrow_schema(added_schema),
    )
    return rows.mapInArrow(
        map_batches, StructType([*(rows.schema[name] for name in kept), *added_schema])
    )


def read_cost_aggregates(spark: SparkSession) -> list[Column]:
    """Return aggregates over a file listing: the number of ``splits`` and the read cost in bytes (``work``)."""
    size = col("size")
    costs = {
        "splits": ceil(size / split_bytes(spark, size)),
        "work": size + _OPENING_BYTES,
    }
    return [coalesce(F.sum(cost), lit(0)).alias(name) for name, cost in costs.items()]


def with_task_count(files: DataFrame, splits: int, work: int) -> DataFrame:
    """Store the target task count in the ``location`` column metadata so later passes need not recompute it."""
    num_tasks = min(
        splits,
        max(files.sparkSession.sparkContext.defaultParallelism, work // _TASK_BYTES),
    )
    return files.withMetadata("location", {"tasks": max(num_tasks, 1)})


def repartition_files(files: DataFrame, *keys: str) -> DataFrame:
    """Repartition files or splits, using the task count in the ``location`` column metadata if present."""
    num_tasks = files.schema["location"].metadata.get("tasks")
    return (
        files.repartition(num_tasks, *keys)
        if num_tasks
        else distribute_work_items(files, *keys)
    )


def profile_files(
    files: DataFrame, dialect: Dialect | None = None, by_header: bool = False
) -> DataFrame:
    """Add each listed file's dialect, ``first`` record (null if unreadable) and byte ``ranges`` to read.

    The delimiter is sniffed from the start of the file, or from its first non-empty line if ``by_header`` is set.
    An explicit ``dialect`` without multiline cells skips the profiling pass.
    """
    unsplittable_size = when(col("location").rlike(file_tasks.COMPRESSED), col("size"))
    with_split_size = files.withColumn(
        "step",
        greatest(unsplittable_size, split_bytes(files.sparkSession, col("size"))),
    )
    with_offsets = with_split_size.withColumn(
        "start", expr("explode(sequence(0L, greatest(size - 1, 0), step))")
    )
    splits = with_offsets.withColumn("stop", expr("least(start + step, size)")).drop(
        "step"
    )
    if not dialect or dialect.multiline:
        splits = run_file_task(
            repartition_files(splits),
            file_tasks.profile_split,
            splits.columns,
            _PROFILE,
        )
    sorted_splits = sort_array(
        collect_set(struct(*splits.columns[len(files.columns) :]))
    )
    profiled_files = (
        repartition_files(splits, "location")
        .groupBy(*files.columns)
        .agg(sorted_splits.alias("splits"))
    )
    dialect_options = (
        asdict(dialect) | {"encoding": codecs.lookup(dialect.encoding).name}
        if dialect
        else {}
    )
    open_task = partial(
        file_tasks.open_file, by_header=by_header, stated=dialect_options
    )
    return run_file_task(profiled_files, open_task, files.columns, _OPENED)


def read_blocks(
    profiled_files: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Read data records as ``text`` blocks, ordered within each split and tagged with the split's ``start`` offset."""
    output_cols = list(
        dict.fromkeys([*passthrough_cols, "delimiter", "multiline", "start"])
    )
    splits = profiled_files.select("*", inline("ranges"))
    required_cols = {
        *output_cols,
        "location",
        "fetched",
        "encoding",
        "body",
        "stop",
        "inside",
    }
    splits = repartition_files(
        splits.select(*(name for name in splits.columns if name in required_cols))
    )
    blocks = run_file_task(splits, file_tasks.read_split, output_cols, "content binary")
    return blocks.select(*output_cols, col("content").cast("string").alias("text"))
