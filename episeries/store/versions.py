"""Atomic commits for Spark output.

Overwriting a Parquet directory deletes the old data before the new data is durable. Instead, every write goes
to a new directory and is committed by creating a small numbered JSON file that lists the current directories.
Failed or interrupted writes are never referenced, and readers of older versions are unaffected.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from episeries.runtime.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed a version after this writer read the current state."""


class VersionLog:
    """The commit log of a table or model, stored as ``versions/00000001.json`` and onward."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, f"{path}/versions")

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version number and its metadata, or ``(0, {})`` if nothing has been committed."""
        # Versions are contiguous, so exponential search finds the latest without listing a long-running stream's log.
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._exists(n),
            )
            - 1
        )
        return version, (
            self._folder.read_json(_version_file_name(version)) if version else {}
        )

    def publish(self, metadata: dict[str, Any], after: int) -> None:
        """Commit ``metadata`` as the next version, provided that ``after`` is still the latest."""
        try:
            self._folder.create_json(
                _version_file_name(after + 1), metadata, indent=None
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{error} was published by another writer; run the job again."
            ) from error

    def _exists(self, version: int) -> bool:
        return self._folder.has(_version_file_name(version))


def new_data_folder() -> str:
    """Return a unique relative directory path for a new write."""
    return f"data/{uuid.uuid4().hex}"


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"
