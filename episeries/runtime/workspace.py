"""Helpers for fault-tolerant intermediate results and concurrent Spark actions."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# One entry per active context that overrides the shuffle cleanup setting. Contexts may be entered from several threads.
_cleanup_sessions: list[SparkSession] = []
_cleanup_lock = Lock()


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh path below ``spark.checkpoint.dir``, the folder that all executors share.

    All paths of an application lie in one folder named by its id, which can be expired once it has ended. Only a
    local session may leave the setting out; it then gets a temporary folder, which ends with the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="episeries-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared work directory."""
    with releasing_shuffles(rows.sparkSession):
        return write_and_read(rows, new_work_path(rows.sparkSession, label))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each write in the context finishes, without waiting for garbage collection.

    This limits a multi-step job's disk usage to that of its largest step rather than the sum of all steps. Sessions
    from ``build_session`` always have this enabled; for others, the setting is restored when the last context exits.
    """
    with _cleanup_lock:
        needs_override = (
            spark in _cleanup_sessions or spark.conf.get(_SHUFFLE_CLEANUP) != "true"
        )
        if needs_override:
            _cleanup_sessions.append(spark)
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if needs_override:
                _cleanup_sessions.remove(spark)
                if spark not in _cleanup_sessions:
                    spark.conf.set(_SHUFFLE_CLEANUP, "false")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run ``action`` on independent items in a thread pool, so concurrent Spark jobs keep the cluster utilized."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
