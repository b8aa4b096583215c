"""Read WARC files (ISO 28500) of any size in parallel by verifying chains of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so reading has three steps:

1. Each task scans a byte range for candidate records and computes the offset of each one's successor.
2. Pointer jumping, first within each range and then across ranges, finds the candidates reachable from the start
   of the file. Only those are real records.
3. Each task reads its range starting at the first verified record offset.

In a compressed file, each record is a gzip member. A payload that is itself a compressed WARC file is incompressible,
so its members are stored verbatim and are rejected by the same reachability check.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demarc.kernels.links import find_roots
from demarc.operators.joins import lookup_join, materialize_lookup
from demarc.sources.ranges import file_system, has_ranged_reads
from demarc.workspace import ScratchTables, save_with_metrics, scratch_table, task_count

RANGE_BYTES = 8 << 20
RECORD_END = b"\r\n\r\n"
# The zlib wbits value that selects the gzip format.
GZIP_WBITS = 31

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_INFLATE_BYTES = 1 << 13
_READ_AHEAD_BYTES = 1 << 20
_HEADER_LINE = rb"(?:[!-9;-~]++:[^\r\n]*+\r\n|[ \t][^\r\n]*+\r\n)"
_HEADER = re.compile(_MAGIC.pattern + rb"(%b++)\r\n" % _HEADER_LINE)
_PARTIAL_HEADER = re.compile(_MAGIC.pattern + rb"%b*+[^\r\n]*+\r?" % _HEADER_LINE)
_HEADER_LINES = re.compile(rb"%b*+" % _HEADER_LINE)
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH = re.compile(r"[0-9]{1,18}")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


class _Candidate(NamedTuple):
    """An unverified candidate record. Offsets are relative to the buffer it was parsed from."""

    headers: dict[str, str]
    length_line: int
    block_start: int
    block_end: int

    @property
    def end(self) -> int:
        return self.block_end + len(RECORD_END)


class _Record(NamedTuple):
    """A parsed record. ``block`` includes the trailing CRLFs. Empty gzip members are padding and have no ``headers``."""

    headers: dict[str, str] | None
    block: bytes
    successor: int


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the WARC files at ``path`` (a directory or glob), returning one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``headers`` (keyed by lowercase name), and the block, split
    into ``http_headers`` and ``payload``. A break in a file's record chain produces a row of type ``damaged``; data
    after the break cannot be distinguished from payload. Empty files produce no rows. Files may be uncompressed or
    compressed per record, regardless of extension. A file compressed as a whole has no chain and counts as damaged.

    File systems accessible only through Hadoop fall back to Spark's ``binaryFile`` reader. It cannot split files, so
    one task processes all ranges of a file, which must not exceed ``spark.sql.sources.binaryFile.maxLength``.
    """
    contents = spark.read.load(path, "binaryFile").selectExpr(
        "_metadata.file_path AS path", "length", "content"
    )
    files = contents.where("length > 0").drop("content")
    supports_range_reads = all(map(has_ranged_reads, files.inputFiles()[:1]))
    ranges = files.selectExpr(
        "*", f"explode(sequence(0, length - 1, {range_bytes})) AS offset"
    )

    def distribute_ranges(start_offsets: DataFrame) -> DataFrame:
        span_expr = f"array(offset, least(length, (offset div {range_bytes} + 1) * {range_bytes}))"
        if supports_range_reads:
            spans = start_offsets.repartition(task_count(spark))
            return spans.selectExpr(
                "path",
                "length",
                "binary(null) AS content",
                f"array({span_expr}) AS spans",
            )
        spans = start_offsets.groupBy("path").agg(
            F.expr(f"collect_list({span_expr}) AS spans")
        )
        return lookup_join(contents, materialize_lookup(spans), "path", "inner")

    with ScratchTables() as scratch:
        candidates = scratch.table(
            distribute_ranges(ranges).mapInArrow(
                _scan_ranges, "path string, length long, offset long, exit long"
            )
        )
        next_offsets = (
            _find_reachable_candidates(candidates, scratch)
            .where("exit < length")
            .selectExpr("path", "length", "exit AS offset")
        )
        entry_offsets = scratch_table(
            files.withColumn("offset", F.lit(0).cast("long")).union(next_offsets)
        )
    return distribute_ranges(entry_offsets).mapInArrow(
        _read, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_reachable_candidates(
    candidates: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Find the first candidate in each range that is reachable from offset 0. Each iteration doubles the jump length."""
    node_keys = ["path", "offset"]
    entry_candidates = lookup_join(
        candidates,
        candidates.selectExpr("path", "exit AS offset").distinct(),
        node_keys,
        "left_semi",
    )
    pointers = candidates.where("offset = 0").union(entry_candidates)
    pointers = pointers.selectExpr(
        "*", "if(exit < length, exit, null) AS target", "offset = 0 AS reached"
    )
    previous = None
    while True:
        current, metrics = save_with_metrics(
            pointers, scratch.table, n_open="count_if(reached AND target IS NOT NULL)"
        )
        scratch.drop(previous)
        if not metrics["n_open"]:
            return current.where("reached")
        reached_targets = current.where("reached AND target IS NOT NULL").selectExpr(
            "path", "target AS offset", "true AS is_hit"
        )
        next_targets = current.selectExpr(
            "path", "offset AS target", "target AS beyond"
        )
        pointers = lookup_join(
            lookup_join(current, reached_targets, node_keys),
            next_targets,
            ["path", "target"],
        ).selectExpr(
            *candidates.columns,
            "beyond AS target",
            "coalesce(is_hit, reached) AS reached",
        )
        previous = current


def _parse_candidate(buffer: bytes, pos: int) -> _Candidate | None:
    if not (header := _HEADER.match(buffer, pos)):
        return None
    lines = _LINE_CONTINUATION.sub(" ", header[1].decode("utf-8", "replace")).split(
        "\r\n"
    )[:-1]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not _CONTENT_LENGTH.fullmatch(length := headers.get("content-length", "")):
        return None
    length_line = pos + header[0].lower().rfind(b"\ncontent-length:") + 1
    return _Candidate(headers, length_line, header.end(), header.end() + int(length))


class _ByteRange:
    """A byte range of an open file. The buffer grows to fit any header that starts within the range."""

    def __init__(
        self, file: pa.NativeFile, path: str, length: int, offset: int, stop: int
    ):
        self.path = path
        self.length = length
        self.offset = offset
        self.stop = stop
        self._file = file
        self._buffer = file.read_at(
            min(stop + _READ_AHEAD_BYTES, length) - offset, offset
        )
        self._is_gzip = bool(_GZIP_MAGIC.match(file.read_at(min(length, 3), 0)))

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield the offset and successor offset of each candidate record in the range."""
        candidate, parsed_end = None, 0
        for magic in (_GZIP_MAGIC if self._is_gzip else _MAGIC).finditer(self._buffer):
            if (offset := self.offset + magic.start()) >= self.stop:
                return
            if self._is_gzip:
                if record := self._inflated(offset):
                    yield offset, record.successor
                continue
            # Magic bytes inside a header start a candidate with the same end, so reuse the result to avoid reparsing.
            if magic.end() > parsed_end:
                candidate = self._candidate_at(magic.start())
                parsed_end = _HEADER_LINES.match(self._buffer, magic.end()).end()
            if candidate and magic.end() <= candidate.length_line:
                yield offset, self.offset + candidate.end

    def rows(self) -> Iterator[dict]:
        """Yield a row per record from the start offset until the range ends or the record chain breaks."""
        offset = self.offset
        while offset < self.stop:
            location = {"path": self.path, "offset": offset}
            if not (
                record := (
                    self._inflated(offset) if self._is_gzip else self._plain(offset)
                )
            ):
                yield location | {"record_type": "damaged"}
                return
            if record.headers:
                yield location | _record_to_row(record)
            offset = record.successor

    def _bytes(self, start: int, end: int) -> bytes:
        if end <= self.offset + len(self._buffer):
            return self._buffer[start - self.offset : end - self.offset]
        return self._file.read_at(end - start, start)

    def _candidate_at(self, pos: int) -> _Candidate | None:
        """Parse the candidate at ``pos``, extending the buffer until it includes the header's terminating blank line.

        A header embedded in a payload never extends past its enclosing record.
        """
        while not (
            candidate := _parse_candidate(self._buffer, pos)
        ) and _PARTIAL_HEADER.fullmatch(self._buffer, pos):
            end = self.offset + len(self._buffer)
            if not (
                chunk := self._bytes(end, min(end + len(self._buffer), self.length))
            ):
                break
            self._buffer += chunk
        return candidate

    def _plain(self, offset: int) -> _Record | None:
        candidate = self._candidate_at(offset - self.offset)
        if not candidate or (end := self.offset + candidate.end) > self.length:
            return None
        return _Record(
            candidate.headers,
            self._bytes(self.offset + candidate.block_start, end),
            end,
        )

    def _inflated(self, offset: int) -> _Record | None:
        """Decompress the gzip member at ``offset``, aborting if it has no valid header or exceeds its declared length."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        candidate = None
        max_header_bytes = _READ_AHEAD_BYTES
        while not decompressor.eof:
            if (
                not candidate
                and len(content) > max_header_bytes
                and _PARTIAL_HEADER.fullmatch(content)
            ):
                max_header_bytes = 2 * len(content)
            if offset == self.length or len(content) > (
                candidate.end if candidate else max_header_bytes
            ):
                return None
            compressed = self._bytes(offset, min(offset + _INFLATE_BYTES, self.length))
            search_start = max(len(content) - len(RECORD_END), 0)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            offset += len(compressed) - len(decompressor.unused_data)
            if not candidate and content.find(RECORD_END, search_start) >= 0:
                candidate = _parse_candidate(content, 0)
        if candidate and candidate.end == len(content):
            return _Record(
                candidate.headers,
                bytes(memoryview(content)[candidate.block_start :]),
                offset,
            )
        return None if content else _Record(None, b"", offset)


def _open_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[_ByteRange]:
    def open_file(uri: str) -> pa.NativeFile:
        fs, path = file_system(uri)
        return fs.open_input_file(path)

    for path, length, content, spans in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        with (
            pa.BufferReader(content.as_buffer())
            if content.is_valid
            else open_file(path.as_py())
        ) as file:
            yield from (
                _ByteRange(file, path.as_py(), length.as_py(), *span)
                for span in spans.as_py()
            )


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the candidates whose record chain reaches the end of their range, along with the chain's exit offset."""
    for byte_range in _open_ranges(batches):
        offsets, successors = (
            np.array(list(byte_range.links()), np.int64).reshape(-1, 2).T
        )
        successor_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
        exit_offsets = successors[
            find_roots(
                np.where(
                    offsets[successor_idx] == successors,
                    successor_idx,
                    np.arange(len(offsets)),
                )
            )
        ]
        file_columns = {
            "path": pa.repeat(byte_range.path, len(offsets)),
            "length": pa.repeat(byte_range.length, len(offsets)),
        }
        yield pa.record_batch(
            file_columns | {"offset": offsets, "exit": exit_offsets}
        ).filter(exit_offsets >= byte_range.stop)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read records into batches split by decompressed size, since a compressed range can expand many times over."""
    for byte_range in _open_ranges(batches):
        rows, n_bytes = [], 0
        for row in byte_range.rows():
            if n_bytes >= RANGE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, n_bytes = [], 0
            rows.append(row)
            n_bytes += len(row.get("payload", b""))
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: _Record) -> dict:
    record_type = (
        record.headers.get("warc-type")
        if record.block.endswith(RECORD_END)
        else "damaged"
    )
    http_headers = None
    payload = record.block[: -len(RECORD_END)]
    if record.headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = payload.partition(RECORD_END)
        http_headers = raw_headers.decode("latin-1")
    return {
        "record_type": record_type,
        "headers": record.headers,
        "http_headers": http_headers,
        "payload": payload,
    }
