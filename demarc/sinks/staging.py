"""Commit protocol for file formats that Spark has no writer for.

Each task writes its rows to a staging directory. Only files from task attempts that Spark accepted are moved into
place, and a marker then commits the export, so retries and failures never expose partial or duplicate files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from demarc.folders import Folder
from demarc.sinks.store import COMMIT_MARKER
from demarc.sources.ranges import file_system
from demarc.workspace import checkpoint, run_concurrently

# Opens a new file at a path relative to the export. The path must be unique across task attempts.
FileFactory = Callable[[str], pa.NativeFile]
Writer = Callable[[Iterator[pa.RecordBatch], FileFactory], None]


def publish_files(df: DataFrame, path: str, write: Writer) -> str:
    """Run ``write`` on each partition, commit the files to the new directory ``path``, and return that path."""
    folder = Folder(df.sparkSession, path)
    with folder.staging() as staging:
        staged = checkpoint(
            df.mapInArrow(
                partial(_stage, write=write, staging=staging.uri()), "name string"
            )
        )
        checkpoint(
            staged.mapInArrow(
                partial(_commit_staged_files, staging=staging.uri()), "name string"
            )
        )
    folder.touch(COMMIT_MARKER)
    return folder.path


def publish_records(
    records: DataFrame, path: str, line_sep: str, extension: str
) -> str:
    """Write one string column as ``line_sep``-terminated records to the new directory ``path`` and return the path.

    Uses Spark's text writer, so any Hadoop file system is supported. Part files are renamed to use ``extension``
    when they are moved into place.
    """
    spark = records.sparkSession
    folder = Folder(records.sparkSession, path)
    if folder.glob("*"):
        raise FileExistsError(f"{path} is not empty.")
    with folder.staging() as staging:
        records.write.text(
            f"{staging.path}/parts", compression="none", lineSep=line_sep
        )
        parts = staging.glob("parts/part-*")
        names = (
            f"{posixpath.basename(part).removesuffix('.txt')}.{extension}"
            for part in parts
        )
        run_concurrently(
            spark,
            *(partial(folder.adopt, part, name) for part, name in zip(parts, names)),
        )
    folder.touch(COMMIT_MARKER)
    return folder.path


def _stage(
    batches: Iterator[pa.RecordBatch], write: Writer, staging: str
) -> Iterator[pa.RecordBatch]:
    (fs, staging_dir), names = file_system(staging), []

    def create_file(name: str) -> pa.NativeFile:
        names.append(name)
        fs.create_dir(posixpath.dirname(f"{staging_dir}/{name}"))
        return fs.open_output_stream(f"{staging_dir}/{name}", compression=None)

    write(batches, create_file)
    yield pa.record_batch({"name": pa.array(names, pa.string())})


def _commit_staged_files(
    batches: Iterator[pa.RecordBatch], staging: str
) -> Iterator[pa.RecordBatch]:
    fs, staging_dir = file_system(staging)
    for batch in batches:
        for name in batch["name"].to_pylist():
            target = f"{posixpath.dirname(staging_dir)}/{name}"
            if not fs.get_file_info(target).is_file:
                fs.create_dir(posixpath.dirname(target))
                fs.move(f"{staging_dir}/{name}", target)
        yield batch
