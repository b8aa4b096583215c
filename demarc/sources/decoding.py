"""Decode a table of files on the executors and quarantine the unusable ones.

Each file starts in a single task. If there is too much work for one task, the decoder emits *splits*, which are
repartitioned across the cluster and decoded in a later step.
"""

from __future__ import annotations

import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demarc.operators.batches import BATCH_BYTES, limit_batch_size
from demarc.operators.columns import quoted
from demarc.operators.joins import lookup_join, union_by_name, materialize_lookup
from demarc.sources.ranges import FileBytes
from demarc.workspace import save_with_metrics, task_count

# A decoder turns one file into chunks of rows, each a mapping from column name to values.
Decoder = Callable[[FileBytes], Iterator[Mapping]]

BUFFER_BYTES = 32 << 20
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# Error rows and split rows identify their source file. A late error is one raised after rows were already emitted.
_METADATA_SCHEMA = "_url string, _location string, _fault struct<reason:string,detail:string,is_late:boolean>"


class UnusableFileError(Exception):
    """Raised by a decoder with a short reason code and a detail message."""


class DecodeResult(NamedTuple):
    """The rows of the usable files, and the ``file_id``, ``url``, ``reason`` and ``detail`` of each unusable file."""

    rows: DataFrame
    unusable: DataFrame


class DecodeStep(NamedTuple):
    """A follow-up step that decodes the splits emitted by a decoder or an earlier step.

    Splits are emitted as a chunk with the single column ``name``, of SQL type ``type``. ``decode`` receives the file,
    which is readable only if it has a ``location``, and one split. Each task gets at most about ``per_task`` splits.
    """

    name: str
    type: str
    decode: Callable[[FileBytes, Any], Iterator[Mapping]]
    per_task: int = 1


def decode_files(
    files: DataFrame,
    decoder: Decoder,
    returns: str,
    steps: Sequence[DecodeStep] = (),
    buffer_bytes: int = BUFFER_BYTES,
) -> DecodeResult:
    """Decode each file once, from its ``content`` or, if the table has such a column, from its ``location``.

    Decoding is all-or-nothing per file, even across multiple tasks. An unusable file never fails the job.
    """
    split_ddl = "".join(f"{step.name} {step.type}, " for step in steps)
    schema = StructType.fromDDL(
        f"file_id bigint, {_METADATA_SCHEMA}, {split_ddl}{returns}"
    )
    metric_exprs = {"n_late": "count_if(_fault.is_late)"} | {
        step.name: f"count({step.name})" for step in steps
    }
    results: list[tuple[DataFrame, dict[str, int]]] = []

    def run_step(input_df: DataFrame, decode: Callable[..., Iterator[Mapping]]) -> None:
        func = partial(
            _decode_batches,
            decode=decode,
            steps=steps,
            schema=to_arrow_schema(schema),
            limit=buffer_bytes,
        )
        with limit_batch_size(files.sparkSession):
            results.append(
                save_with_metrics(input_df.mapInArrow(func, schema), **metric_exprs)
            )

    def combine_results(metric: str) -> tuple[DataFrame, int]:
        return union_by_name(*(df for df, _ in results)), sum(
            metrics[metric] for _, metrics in results
        )

    location = "location" if "location" in files.columns else "string(null) AS location"
    run_step(files.selectExpr("file_id", "url", location, "content"), decoder)
    for step in steps:
        decoded, n_splits = combine_results(step.name)
        if n_splits:
            n_tasks = max(
                min(n_splits, task_count(files.sparkSession)), n_splits // step.per_task
            )
            splits = decoded.selectExpr(
                "file_id", "_url", "_location", "binary(null) AS content", step.name
            )
            run_step(
                splits.dropna(subset=[step.name]).repartition(n_tasks), step.decode
            )

    decoded, n_late_errors = combine_results("n_late")
    rows = decoded.where(
        " AND ".join(
            f"{name} IS NULL" for name in ["_fault", *(step.name for step in steps)]
        )
    )
    rows = rows.selectExpr("file_id", *map(quoted, schema.names[4 + len(steps) :]))
    errors = decoded.where("_fault IS NOT NULL")
    if n_late_errors:
        errors = errors.groupBy("file_id", "_url").agg(F.min("_fault").alias("_fault"))
        rows = lookup_join(
            rows, materialize_lookup(errors.select("file_id")), "file_id", "left_anti"
        )
    return DecodeResult(
        rows,
        errors.selectExpr("file_id", "_url AS url", "_fault.reason", "_fault.detail"),
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    decode: Callable,
    steps: Sequence[DecodeStep],
    schema: pa.Schema,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Decode input rows, each holding a file's ID, URL, location, content and an optional split."""
    control_columns = {"_fault", *(step.name for step in steps)}

    def to_batch(chunk: Mapping) -> pa.RecordBatch:
        n_rows = len(next(iter(chunk.values())))
        meta = {"file_id": file_id} | (
            {"_url": url, "_location": location}
            if chunk.keys() & control_columns
            else {}
        )
        columns = {
            field.name: pa.nulls(n_rows, field.type)
            for field in schema
            if field.name not in chunk
        }
        columns |= {name: pa.repeat(value, n_rows) for name, value in meta.items()}
        return pa.RecordBatch.from_pydict({**columns, **chunk}, schema)

    pending, pending_bytes = [], 0
    for file_id, url, location, content, *split in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        file = FileBytes(content.as_buffer(), location.as_py())
        read_chunks = partial(decode, file, *(value.as_py() for value in split))
        for output_batch in _buffer_until_error(
            read_chunks, to_batch, -1 if split else limit
        ):
            pending.append(output_batch)
            pending_bytes += output_batch.get_total_buffer_size()
            if pending_bytes >= min(limit, BATCH_BYTES):
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _buffer_until_error(
    read_chunks: Callable[[], Iterator[Mapping]],
    to_batch: Callable[[Mapping], pa.RecordBatch],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Buffer up to ``limit`` bytes of rows, so that most corrupt files emit no rows that must be filtered out later."""
    buffered, total_bytes = [], 0
    try:
        for batch in map(to_batch, read_chunks()):
            buffered.append(batch)
            total_bytes += batch.get_total_buffer_size()
            if total_bytes > limit:
                yield from buffered
                buffered = []
    except (UnusableFileError, *CORRUPT_FILE_ERRORS) as error:
        reason, detail = (
            error.args
            if isinstance(error, UnusableFileError)
            else ("unreadable", repr(error))
        )
        buffered = [to_batch({"_fault": [(reason, detail, total_bytes > limit)]})]
    yield from buffered
