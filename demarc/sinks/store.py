"""Versioned result tables with atomic overwrites.

A table is a directory of numbered Parquet versions, ``<root>/<table>/v000001``. Spark's ``_SUCCESS`` marker commits a
version, and readers see the latest committed one. A failed job therefore leaves the previous version intact, and a
job can read the table it is overwriting. This module never deletes data; expire old versions with your storage
retention policy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from demarc.folders import Folder
from demarc.workspace import run_concurrently, new_scratch_path

COMMIT_MARKER = "_SUCCESS"


class Store:
    """Versioned tables under ``root``, which defaults to a new directory in the shared scratch space.

    ``compression`` sets the Parquet codec and defaults to the session's setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        compression: str | None = None,
    ):
        self.spark, self._compression = spark, compression
        self._folder = Folder(spark, str(root or new_scratch_path(spark, "output")))
        self.root = self._folder.path

    def versions(self, table: str) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        markers = self._folder.glob(f"{table}/v[0-9]*/{COMMIT_MARKER}")
        return sorted(
            (marker.rpartition("/")[0] for marker in markers), key=_version_number
        )

    def has(self, table: str, tag: str = "") -> bool:
        """Return whether the table exists and, if ``tag`` is given, its current version has that tag."""
        versions = self.versions(table)
        return bool(versions) and (not tag or versions[-1].endswith(f"-{tag}"))

    def path(self, table: str) -> str:
        """Return the path of the table's current version."""
        versions = self.versions(table)
        if not versions:
            raise FileNotFoundError(
                f"No committed version of table '{table}' under {self.root}"
            )
        return versions[-1]

    def next_path(self, table: str, tag: str = "") -> str:
        """Return the path for a new version, numbered after all existing versions, including uncommitted ones."""
        next_version = (
            max(map(_version_number, self._folder.glob(f"{table}/v[0-9]*")), default=0)
            + 1
        )
        return f"{self.root}/{table}/v{next_version:06d}" + (f"-{tag}" if tag else "")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = (), tag: str = ""
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written files."""
        path = self.next_path(table, tag)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            path, partitionBy=list(partition_by) or None, compression=self._compression
        )
        written = self.spark.read.schema(df.schema).parquet(path)
        return written.select(*df.columns) if partition_by else written

    def write_all(self, **tables: DataFrame) -> DataFrame:
        """Overwrite several tables concurrently and return the written DataFrame for the first."""
        return run_concurrently(
            self.spark,
            *(partial(self.write, table, df) for table, df in tables.items()),
        )[0]

    def read_or_create(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, creating it from ``build()`` if it does not exist."""
        return self.read(table) if self.has(table) else self.write(table, build())


def _version_number(path: str) -> int:
    return int(path.rpartition("/v")[2].partition("-")[0])
