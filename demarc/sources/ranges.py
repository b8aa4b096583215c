"""Read arbitrary byte ranges of a file within a task, without loading the whole file.

Spark can only read binary files in full, so ranged reads go through ``pyarrow.fs``.
"""

from __future__ import annotations

import io
import re
from bisect import bisect_right
from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import accumulate
from string import punctuation
from typing import IO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

# Large enough to amortize the per-request latency of an object store.
READ_AHEAD_BYTES = 4 << 20
# A location ending in "-<size>" plus this suffix is a folder containing the pieces of a file of that size.
PIECES_SUFFIX = ".pieces/"


class StoreError(Exception):
    """A file system failure. It does not imply a corrupt file, so it fails the task and lets Spark retry."""


def file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a file system and the path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, punctuation)))


def has_ranged_reads(uri: str) -> bool:
    """Return whether the file or folder is accessible without Hadoop."""
    try:
        fs, path = file_system(uri)
        return fs.get_file_info(path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


class FileBytes:
    """A file backed either by in-memory ``content`` or by a ``location`` that is read on demand."""

    def __init__(self, content: bytes | pa.Buffer | None, location: str | None = None):
        self.content, self.location = content, location

    def open(self, start: int = 0, size: int | None = None) -> IO[bytes]:
        """Open an independent seekable stream over ``size`` bytes from ``start``, or up to the end of the file."""
        if start < 0:
            raise ValueError("An offset lies before the start of the file.")
        remaining = max(self._file.size() - start, 0)
        size = remaining if size is None else min(size, remaining)
        return io.BufferedReader(
            _RangeReader(self._file, start, size), max(min(size, READ_AHEAD_BYTES), 1)
        )

    @cached_property
    def _file(self) -> pa.NativeFile | _PiecewiseFile:
        if self.location is None:
            if self.content is None:
                raise ValueError(
                    "The file has no content, or is too large for a filesystem without ranged reads."
                )
            return pa.BufferReader(self.content)
        with _wrap_store_errors():
            fs, path = file_system(self.location)
            if self.location.endswith(PIECES_SUFFIX):
                return _PiecewiseFile(
                    fs,
                    path,
                    int(self.location.removesuffix(PIECES_SUFFIX).rpartition("-")[2]),
                )
            return fs.open_input_file(path)


class _PiecewiseFile:
    """A file stored by ``copy_in_pieces``, whose pieces omit any byte-order mark and may add a trailing line feed."""

    def __init__(self, fs: FileSystem, folder: str, size: int):
        pieces = sorted(
            (piece.path, piece.size) for piece in fs.get_file_info(FileSelector(folder))
        )
        self._files = fs
        self._size = size
        self._paths = [path for path, _ in pieces]
        sizes = [n_bytes for _, n_bytes in pieces]
        self._starts = list(
            accumulate(sizes, initial=len(BOM_UTF8) if sum(sizes) < size else 0)
        )
        if self._starts[-1] not in (size, size + 1):
            raise OSError(f"The pieces in {folder} do not add up to their file.")

    def size(self) -> int:
        return self._size

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        """Read up to ``n_bytes`` at ``offset`` without crossing a piece boundary."""
        if (index := bisect_right(self._starts, offset) - 1) < 0:
            return BOM_UTF8[offset : offset + n_bytes]
        with self._files.open_input_file(self._paths[index]) as piece:
            return piece.read_at(
                min(n_bytes, self._starts[index + 1] - offset),
                offset - self._starts[index],
            )


class _RangeReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile | _PiecewiseFile, start: int, size: int):
        self._file = file
        self._start = start
        self._size = size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._position, self._size)[whence]) < 0:
            raise OSError("A position lies before the start of the range.")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if (bytes_to_read := min(len(buffer), self._size - self._position)) <= 0:
            return 0
        with _wrap_store_errors():
            content = self._file.read_at(bytes_to_read, self._start + self._position)
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


@contextmanager
def _wrap_store_errors() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StoreError(error) from error
