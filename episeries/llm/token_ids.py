"""Helpers for packing token ids into a binary column and loading vocabulary files.

A document's ids are stored as one binary value of little-endian unsigned 32-bit integers. Spark shuffles and hashes
it as a single value, and a training loop can read it with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import os
import posixpath
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from episeries.llm.kernels import lengths_to_offsets
from episeries.runtime.files import Folder


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return posixpath.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file into memory; its size is fixed by the tokenizer. A path without a scheme is read locally."""
    if urlsplit(path).scheme:
        return Folder(spark, posixpath.dirname(path)).read(posixpath.basename(path))
    return Path(path).read_bytes()


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file as text."""
    return spark.sparkContext.broadcast(read_vocabulary(spark, path).decode())


def byte_alphabet() -> list[str]:
    """Return each byte's character in a byte-level vocabulary: itself if visible, else the next unused from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(0x100)
    ]


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value."""
    buffers = [
        None,
        pa.array(4 * offsets, pa.int32()).buffers()[1],
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into ids and offsets, reversing ``pack_ids``. Null values are treated as empty."""
    id_arrays = [np.frombuffer(value or b"", "<u4") for value in values.to_pylist()]
    return np.concatenate(id_arrays), lengths_to_offsets(
        np.array([len(ids) for ids in id_arrays])
    )
