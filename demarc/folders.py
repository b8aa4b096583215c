"""Folder operations using the session's Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the zero-byte files matching a glob pattern. Spark's readers skip these files."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    statuses = path.getFileSystem(_get_hadoop_conf(spark)).globStatus(path)
    return [
        status.getPath().toString()
        for status in statuses or []
        if status.isFile() and not status.getLen()
    ]


def _get_hadoop_conf(spark: SparkSession) -> object:
    """Return the Hadoop configuration Spark uses for I/O, including session-level mount tables and credentials."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class Folder:
    """A handle to a folder on a Hadoop file system. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._spark = path.rstrip("/"), spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(_get_hadoop_conf(spark))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths of the entries matching a pattern relative to this folder."""
        statuses = self._files.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in statuses or [])

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent folders. Fails if the file already exists."""
        self._files.create(self._to_path(f"{self.path}/{name}"), False).close()

    def adopt(self, source: str, name: str) -> None:
        """Move a file on the same file system into this folder as ``name``, which must not already exist."""
        if not self._files.rename(
            self._to_path(source), self._to_path(f"{self.path}/{name}")
        ):
            raise OSError(f"{source} could not be moved to {self.path}/{name}.")

    def uri(self) -> str:
        """Return the folder's fully qualified URI, for use with non-Hadoop libraries."""
        return (
            self._files.makeQualified(self._to_path(self.path)).toUri().toASCIIString()
        )

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a temporary staging subfolder and delete it recursively on exit."""
        staging_dir = UniqueFolder(self._spark, self.path, "staging")
        self._files.mkdirs(self._to_path(staging_dir.path))
        try:
            yield staging_dir
        finally:
            staging_dir.remove()


class UniqueFolder(Folder):
    """A subfolder with a unique random name. Only this type supports deletion, as it cannot hold unrelated data."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._to_path(self.path), True)
