"""Directory listings and small metadata file I/O on any file system Spark can access. Not used for row data."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory of immutable, write-once files on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_hadoop(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark scans report it."""
        return self._fs.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._root):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._root))
        return sorted(name for name in names if not is_hidden(name))

    def matching(self, pattern: str) -> Iterator[tuple[str, int | None, int]]:
        """Yield each glob match's path without scheme, size (None for a directory) and modification time in ms."""
        for entry in self._fs.globStatus(self._to_hadoop(self.path_of(pattern))) or ():
            size = None if entry.isDirectory() else entry.getLen()
            yield entry.getPath().toUri().getPath(), size, entry.getModificationTime()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._to_hadoop(self.path_of(name)))

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._to_hadoop(self.path_of(name)))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._to_hadoop(self.path_of(f"_draft-{uuid.uuid4().hex}"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._to_hadoop(self.path_of(name))
        ):
            raise FileExistsError(self.path_of(name))

    def read_json(self, name: str) -> Any:
        return json.loads(self.read(name))

    def create_json(self, name: str, value: Any, indent: int | None = 2) -> None:
        self.create(name, json.dumps(value, indent=indent, ensure_ascii=False).encode())


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers silently skip a file with this name."""
    return name.startswith((".", "_")) and name not in (".", "..")


def resolve_path_pattern(spark: SparkSession, path: str) -> str | None:
    """Return the escaped path if it exists literally, else the path as a glob pattern, or None if neither matches."""
    return next(
        (
            pattern
            for pattern in (escape_glob(path), path)
            if path_exists(spark, pattern)
        ),
        None,
    )


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    try:
        return bool(
            path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
        )
    except Py4JJavaError as error:
        if "Illegal file pattern" not in error.java_exception.getMessage():
            raise
        return False


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
