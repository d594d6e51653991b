"""Executor-side file I/O: list directories, profile and read byte ranges, and write files.

Spark's built-in file sources skip empty files and names that start with an underscore, and cannot split CSV files with
multiline cells. Tasks therefore read the bytes through Arrow and leave record and cell parsing to the JVM. This module
is serialized with each task, so it imports nothing else from the library.
"""

from __future__ import annotations

import codecs
import errno
import io
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from fnmatch import fnmatchcase
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs

Row = dict[str, Any]

DELIMITERS = (",", ";")
SNIFFED_CHARACTERS = 4096

# Extensions of files that Arrow decompresses on read. These files are not splittable.
COMPRESSED = r"\.(?:gz|bz2|lz4|zst)$"

# Matches the scheme and authority of a URI.
ROOT = r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*|(?=/))"

# Matches text in which every multiline quoted cell closes at a cell boundary, with ";" as the delimiter placeholder.
# A quote opens a quoted cell only at the start of a cell.
WELL_QUOTED = r'(?:[^"]++|(?<=[^;\n])"|"(?:[^"\n]++|"")*+"|"(?:[^"]++|"")*+"(?=\r\n|(?![^;\n])))*+'

# Quote state at the start of a line: between records, inside a quoted cell, or anywhere after an unclosed quote.
_OUTSIDE, _INSIDE, _BROKEN = range(3)

_BLOCK_BYTES = 256 * 1024
_BATCH_BYTES = 1024 * 1024
_BATCH_ROWS = 4096


class FileEntry(NamedTuple):
    """Metadata for a file or directory. ``size`` is None for a directory."""

    path: str
    size: int | None
    modified_millis: int | None


class FileStore:
    """Wrapper around the Arrow file system for a root URI such as ``file:`` or ``s3a://bucket``."""

    def __init__(self, root: str) -> None:
        self._is_local = root == "file:"
        self.system, base = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", root) + "/"
        )
        self.base = base.rstrip("/")

    def entry(self, path: str) -> FileEntry | None:
        try:
            info = self.system.get_file_info(self.base + path)
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
            return None
        return None if info.type == fs.FileType.NotFound else self._entry(info)

    def children(self, folder: str) -> list[FileEntry]:
        return [
            self._entry(info)
            for info in self.system.get_file_info(fs.FileSelector(self.base + folder))
        ]

    def real_folder(self, folder: str) -> str:
        return os.path.realpath(folder) if self._is_local else folder

    def _entry(self, info: fs.FileInfo) -> FileEntry:
        size = None if info.type == fs.FileType.Directory else info.size or 0
        return FileEntry(
            info.path[len(self.base) :], size, (info.mtime_ns or 0) // 1_000_000
        )


_store_cache: dict[str, FileStore] = {}


def store_at(root: str) -> FileStore:
    """Return the cached ``FileStore`` for a root URI, creating it on first use."""
    return _store_cache.get(root) or _store_cache.setdefault(root, FileStore(root))


def split_uri(address: str) -> tuple[str, str]:
    """Split an absolute URI into its root and normalized path (no ``.``, ``..`` or repeated slashes)."""
    root = re.match(ROOT, address)[0]
    return root.removesuffix("//"), posixpath.normpath(
        "/" + address[len(root) :].lstrip("/")
    )


def expand_rows(
    batches: Iterable[pa.RecordBatch],
    step: Callable[[Row], Iterable[Row]],
    kept: list[str],
    added: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Flat-map ``step`` over the input rows, copying each row's ``kept`` columns to its output rows."""

    def build_batch() -> pa.RecordBatch:
        columns = [
            batch[name].take(row_indexes) for name in kept
        ] + pa.RecordBatch.from_pylist(results, added).columns
        return pa.RecordBatch.from_arrays(columns, kept + added.names)

    for batch in batches:
        row_indexes, results, buffered_bytes = [], [], 0
        for index, row in enumerate(batch.to_pylist()):
            for result in step(row):
                row_indexes.append(index)
                results.append(result)
                buffered_bytes += len(result.get("content") or b"")
                if buffered_bytes >= _BATCH_BYTES or len(results) >= _BATCH_ROWS:
                    yield build_batch()
                    row_indexes, results, buffered_bytes = [], [], 0
        if results:
            yield build_batch()


def list_address(
    row: Row, patterns: bool, connect: Callable[[str], FileStore] = store_at
) -> Iterator[Row]:
    """List the file or directory contents at ``address``. A missing path yields a single row with a null size."""
    root, path = split_uri(row["address"])
    store = connect(root)

    def to_row(entry: FileEntry, folder: str, is_explicit: bool) -> Row:
        name = posixpath.basename(entry.path)
        is_folder = entry.size is None and not is_explicit
        is_marker = name.startswith((".", "_")) and (
            is_folder or not name.lower().endswith(".csv")
        )
        return {
            "address": root + entry.path,
            "location": root + posixpath.join(folder, name),
            "size": entry.size,
            "modified_millis": entry.modified_millis,
            "is_folder": is_folder,
            "named": is_explicit,
            "hidden": row["hidden"] or is_marker and not is_explicit,
        }

    exact_match = store.entry(path)
    matches = (
        [exact_match] if exact_match else _matching(store, path) if patterns else []
    )
    if not matches:
        yield to_row(
            FileEntry(path, None, None),
            store.real_folder(posixpath.dirname(path)),
            is_explicit=True,
        )
    for match in matches:
        if match.size is None:
            folder = store.real_folder(match.path)
            yield from (
                to_row(child, folder, is_explicit=False)
                for child in store.children(match.path)
            )
        else:
            yield to_row(
                match,
                store.real_folder(posixpath.dirname(match.path)),
                is_explicit=True,
            )


def read_whole(file: Row) -> Iterator[Row]:
    """Yield the full ``content`` of a small file, or null if the read fails."""
    try:
        yield {
            "content": (
                b"".join(_SplitLineReader(file, 0, file["size"], "binary").blocks())
                if _is_readable(file)
                else b""
            )
        }
    except OSError:
        yield {}


def write_atomically(file: Row) -> Iterator[Row]:
    """Atomically write a small file's ``content`` to its ``location``. A task retry just overwrites the file."""
    root, path = split_uri(file["location"])
    store = store_at(root)
    folder = posixpath.dirname(store.base + path)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    store.system.create_dir(folder)
    with store.system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(file["content"])
    store.system.move(temp_path, store.base + path)
    yield {"size": len(file["content"])}


def profile_split(split: Row) -> Iterator[Row]:
    """Check whether the lines that start in a byte range are valid UTF-8, and compute their exit quote states.

    The split's entry state is not yet known, so ``exits`` holds the exit state for every combination of delimiter
    and entry state. Both output fields are null if the read fails.
    """
    exit_states = [[_OUTSIDE, _INSIDE] for _ in DELIMITERS]
    is_utf8 = True
    try:
        for block in (
            _SplitLineReader(split, split["start"], split["stop"]).blocks()
            if _is_readable(split)
            else ()
        ):
            is_utf8 = is_utf8 and _is_valid_utf8(block)
            for delimiter, states in zip(DELIMITERS, exit_states):
                transitions = {
                    state: _quote_state_after(block, delimiter, state)
                    for state in set(states)
                }
                states[:] = map(transitions.get, states)
    except OSError:
        exit_states = is_utf8 = None
    yield {"is_utf8": is_utf8, "exits": exit_states}


def open_file(file: Row, by_header: bool, stated: Row) -> Iterator[Row]:
    """Resolve a file's dialect and header, and propagate the quote state through its sorted ``splits``.

    A split is marked ``inside`` if its first line continues a quoted cell. If a quote is never closed, ``unclosed``
    holds the first line of that record, and the file falls back to one record per line.
    """
    splits = file["splits"]
    if not _is_readable(file) or any(
        split.get("exits", True) is None for split in splits
    ):
        yield {
            "encoding": "utf-8",
            "delimiter": ",",
            "first": None if _is_readable(file) else "",
        }
        return
    encoding = stated.get("encoding") or (
        "utf-8" if all(split["is_utf8"] for split in splits) else "latin-1"
    )
    reader = _SplitLineReader(file, 0, file["size"], encoding)
    sample = (
        reader.first_record(None) if by_header else reader.read(4 * SNIFFED_CHARACTERS)
    )
    sample = sample.decode(encoding, "replace")[:SNIFFED_CHARACTERS]
    delimiter = stated.get("delimiter") or (
        ";" if sample.count(";") > sample.count(",") else ","
    )

    multiline, states = stated.get("multiline", True), [_OUTSIDE]
    for split in splits if multiline else ():
        states.append(
            [*split["exits"][DELIMITERS.index(delimiter)], _BROKEN][states[-1]]
        )
    unclosed_line = (
        None
        if states[-1] == _OUTSIDE
        else _find_unclosed_quote_line(file, zip(splits, states), delimiter)
    )
    if unclosed_line is not None or not multiline:
        multiline, states = False, [_OUTSIDE] * len(splits)

    reader = _SplitLineReader(file, 0, file["size"], encoding)
    first_record = reader.first_record(delimiter if multiline else None)
    yield {
        "encoding": encoding,
        "delimiter": delimiter,
        "multiline": multiline,
        "unclosed": unclosed_line
        and unclosed_line.decode(encoding, "replace").rstrip(),
        "first": re.sub(r"\r?\n\Z", "", first_record.decode(encoding, "replace")),
        "body": reader.position,
        "ranges": [
            (split["start"], split["stop"], state == _INSIDE)
            for split, state in zip(splits, states)
        ],
    }


def read_split(split: Row) -> Iterator[Row]:
    """Yield the data records that start in a byte range as blocks of UTF-8 ``content``.

    Lines that continue a record from an earlier split are skipped. The last record is read in full, even if it extends
    past the end of the range.
    """
    delimiter = split["delimiter"] if split["multiline"] else None
    reader = _SplitLineReader(split, max(split["start"], split["body"]), split["stop"])
    in_quotes = split["inside"] and split["start"] > split["body"]
    while in_quotes and reader.room() > 0:
        in_quotes = _quote_state_after(reader.read(), delimiter, _INSIDE) == _INSIDE
    for block in reader.blocks():
        records = reader.completed(block, delimiter)
        yield {
            "content": (
                records
                if split["encoding"] == "utf-8"
                else records.decode(split["encoding"]).encode()
            )
        }


class _SplitLineReader:
    """Reader for the lines that start in the byte range ``[start, stop)`` of a file. Skips the UTF-8 BOM."""

    def __init__(
        self, file: Row, start: int, stop: int, encoding: str = "utf-8"
    ) -> None:
        root, path = split_uri(file["location"])
        if file.get("fetched") is None:
            source = store_at(root).system.open_input_file(store_at(root).base + path)
        else:
            source = pa.BufferReader(file["fetched"])
        if source.size() < stop:
            raise OSError(f"{file['location']} has shrunk since it was listed.")
        self.position = max(start - 1, 0)
        self._stop = stop
        if re.search(COMPRESSED, path):
            source = pa.CompressedInputStream(source, pa.Codec.detect(path).name)
            self._stop = 2**63
            source.read(self.position)
        else:
            source.seek(min(self.position, source.size()))
        self._stream = io.BufferedReader(
            source, min(_BATCH_BYTES, max(stop - start, io.DEFAULT_BUFFER_SIZE))
        )
        if start:
            self.read()
        elif encoding == "utf-8" and self._stream.peek(3).startswith(codecs.BOM_UTF8):
            self.position = len(self._stream.read(3))

    def room(self) -> int:
        return self._stop - self.position

    def read(self, size: int = 0) -> bytes:
        """Read ``size`` bytes, then continue to the end of the line."""
        data = self._stream.read(size) + self._stream.readline()
        self.position += len(data)
        return data

    def blocks(self) -> Iterator[bytes]:
        while self.room() > 0 and (
            block := self.read(min(self.room(), _BLOCK_BYTES) - 1)
        ):
            yield block

    def completed(self, block: bytes, delimiter: str | None) -> bytes:
        """Extend the block just read to the end of its last record. Return it unchanged if ``delimiter`` is None."""
        parts, state = [block], _OUTSIDE
        while (
            delimiter
            and parts[-1]
            and (state := _quote_state_after(parts[-1], delimiter, state)) == _INSIDE
        ):
            parts.append(self.read())
        return b"".join(parts)

    def first_record(self, delimiter: str | None) -> bytes:
        non_empty_lines = (
            line for line in iter(self.read, b"") if line not in (b"\n", b"\r\n")
        )
        return self.completed(next(non_empty_lines, b""), delimiter)


def _quote_state_after(lines: bytes, delimiter: str, state: int) -> int:
    if state == _BROKEN or b'"' not in lines:
        return state
    text = b'"\n' + lines if state == _INSIDE else lines
    remainder = text[
        re.match(WELL_QUOTED.replace(";", delimiter).encode(), text).end() :
    ]
    return (
        _OUTSIDE
        if not remainder
        else _INSIDE if re.fullmatch(rb'"(?:[^"]++|"")*+', remainder) else _BROKEN
    )


def _find_unclosed_quote_line(
    file: Row, split_states: Iterable[tuple[Row, int]], delimiter: str
) -> bytes:
    """Return the first line of the record that contains the unclosed quote."""
    for split, state in reversed(list(split_states)):
        has_quotes = split["exits"][DELIMITERS.index(delimiter)] != [_OUTSIDE, _INSIDE]
        if state == _OUTSIDE or state == _INSIDE and has_quotes:
            reader = _SplitLineReader(file, split["start"], split["stop"])
            start_line = None
            while state != _BROKEN and reader.room() > 0 and (line := reader.read()):
                start_line = line if state == _OUTSIDE else start_line
                state = _quote_state_after(line, delimiter, state)
            if start_line:
                return start_line
    raise OSError(f"{file['location']} has changed since it was profiled.")


def _matching(store: FileStore, pattern: str) -> list[FileEntry]:
    """Return the entries matching a glob pattern. ``*``, ``?`` and ``[...]`` do not match a leading dot."""
    if not re.search(r"[*?[]", pattern):
        return [entry] if (entry := store.entry(pattern)) else []
    parent, name_glob = posixpath.split(pattern)
    folders = (entry.path for entry in _matching(store, parent) if entry.size is None)
    candidates = (
        (posixpath.basename(entry.path), entry)
        for folder in folders
        for entry in store.children(folder)
    )
    return [
        entry
        for name, entry in candidates
        if fnmatchcase(name, name_glob) and (name[0] != "." or name_glob[0] == ".")
    ]


def _is_readable(file: Row) -> bool:
    return not file["problem"] and file["size"] > 0


def _is_valid_utf8(block: bytes) -> bool:
    try:
        return block.isascii() or bool(block.decode())
    except UnicodeDecodeError:
        return False
