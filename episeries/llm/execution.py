"""Helpers for running this package's Arrow kernels in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from episeries.runtime.files import Folder
from episeries.runtime.sizing import estimated_bytes, is_scan
from episeries.runtime.workspace import materialize, new_work_path

Kernel = Callable[..., Iterator[pa.RecordBatch]]

_ARCHIVE_NAME = "episeries-library.zip"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024 * 1024

# In this range of stored bytes per core, input in a few files is worth parallelizing but too small for Spark to split.
_WORTH_SHARING = 16 * 1024
_SPLIT_BYTES = 4 * 1024 * 1024

_ROW_BATCH_SIZE = 256

_distribution_lock = Lock()


def map_batches(df: DataFrame, kernel: Kernel, schema: str, **kwargs: Any) -> DataFrame:
    """Apply ``kernel(batches, **kwargs)`` to each partition.

    Sets an Arrow batch size limit on the session if none is configured, because the JVM and Python hold several
    off-heap copies of each batch of text.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    distribute_library(spark)
    return df.mapInArrow(partial(kernel, **kwargs), schema)


def map_rows(
    df: DataFrame, step: Callable[..., Iterator[dict]], schema: str, **kwargs: Any
) -> DataFrame:
    """Stream each partition through ``step(rows, **kwargs)`` as dictionaries, converting rows in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROW_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        for output_rows in batched(
            step((row for chunk in chunks for row in chunk.to_pylist()), **kwargs),
            _ROW_BATCH_SIZE,
        ):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return map_batches(df, kernel, schema)


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on executors, where imported modules keep their caches across tasks."""
    package_path = Path(__file__).parents[1]
    with _distribution_lock:
        # If the package is not a directory, it was submitted as an archive and executors already have it.
        if package_path.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            folder = Folder(spark, new_work_path(spark, "library"))
            folder.create(_ARCHIVE_NAME, _zip_package(package_path))
            spark.sparkContext.addPyFile(f"{folder.uri()}/{_ARCHIVE_NAME}")


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Return a DataFrame that is cheap to re-read and produces the same batches on task retry.

    Anything other than a scan is materialized. A small scan that would leave most cores idle is rewritten as more files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    stored_df = df if is_scan(df) else materialize(df, "input")
    if (
        _WORTH_SHARING < estimated_bytes(stored_df) / num_cores < _SPLIT_BYTES
        and 2 * len(stored_df.inputFiles()) < num_cores
    ):
        return materialize(stored_df.repartition(num_cores), "input")
    return stored_df


def _zip_package(package_path: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_path.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_path.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
