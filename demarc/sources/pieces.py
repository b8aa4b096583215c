"""Copy large files from a Hadoop-only file system to storage that supports ranged reads from tasks.

Spark's binary reader cannot split a file, but its text reader can, and it preserves the bytes of each line. Each
task therefore writes its lines to the shared folder, one piece per input split. Concatenated in split order, the
pieces reconstruct the file, and ``FileBytes`` reads them as one. Memory use stays low because a task holds only one
batch of lines at a time, and compressed data contains a line feed every few hundred bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from demarc.folders import Folder
from demarc.sinks.staging import FileFactory, publish_files
from demarc.sources.ranges import PIECES_SUFFIX, has_ranged_reads
from demarc.workspace import new_scratch_path, shared_folder

# The text reader would decompress files with these extensions instead of returning their raw bytes.
_IS_UNCOMPRESSED = (
    "_metadata.file_name NOT RLIKE '(?i)[.](bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$'"
)
_PIECES_FOLDER = (
    f"concat(md5(_metadata.file_path), '-', _metadata.file_size, '{PIECES_SUFFIX}')"
)


def can_hold_pieces(spark: SparkSession) -> bool:
    """Return whether tasks can access the shared folder without Hadoop."""
    return has_ranged_reads(Folder(spark, shared_folder(spark)).uri())


def copy_in_pieces(
    spark: SparkSession,
    paths: list[str],
    threshold_bytes: int,
    **read_options: str | bool,
) -> Column:
    """Copy the files at ``paths`` that are larger than ``threshold_bytes``, listing them with ``read_options``.

    Returns the ``location`` of each copy as a column usable in any scan of the same files. It is null for compressed
    streams such as ``.gz`` files, which do not support ranged reads.
    """
    lines = spark.read.text(paths, lineSep="\n", **read_options)
    lines = lines.where(
        f"_metadata.file_size > {threshold_bytes} AND {_IS_UNCOMPRESSED}"
    ).selectExpr(
        f"concat({_PIECES_FOLDER}, lpad(_metadata.file_block_start, 19, '0')) AS piece",
        "binary(value) AS line",
    )
    folder = Folder(
        spark, publish_files(lines, new_scratch_path(spark, "copies"), _write_pieces)
    )
    return F.when(
        F.expr(_IS_UNCOMPRESSED),
        F.concat(F.lit(f"{folder.uri()}/"), F.expr(_PIECES_FOLDER)),
    )


def _write_pieces(batches: Iterator[pa.RecordBatch], create: FileFactory) -> None:
    def iter_piece_runs() -> Iterator[tuple[str, pa.Array]]:
        for batch in batches:
            pieces = pc.run_end_encode(batch["piece"])
            for piece, (start, end) in zip(
                pieces.values.to_pylist(), pairwise([0, *pieces.run_ends.to_pylist()])
            ):
                yield piece, batch["line"][start:end]

    for piece, piece_runs in groupby(iter_piece_runs(), itemgetter(0)):
        with create(f"{piece}-{uuid.uuid4().hex}") as file:
            for _, lines in piece_runs:
                file.write(b"\n".join([*lines.to_pylist(), b""]))
