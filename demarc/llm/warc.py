"""Write web pages to WARC 1.1 archives with payload deduplication."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.llm.tables import read_pages
from demarc.llm.text import frugal
from demarc.llm.warc_reader import GZIP_WBITS, RECORD_END, read_warc
from demarc.operators.joins import lookup_join, materialize_lookup
from demarc.sinks.staging import publish_records
from demarc.sinks.store import Store
from demarc.workspace import scratch_table

MIN_REVISIT_BYTES = 1000

# Standard WARC profile URI for a revisit record that references an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory at ``path``, one file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written
    as a response and the rest as revisit records that reference it. Rows tied for that ID are all responses, and
    null IDs sort lowest.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs are
    percent-encoded. Other columns are ignored, and empty input produces no records. Task retries leave no partial
    output. The file extension is ``.warc``, or ``.warc.gz`` if ``gzip_level`` is set. Each record is then compressed
    as a separate gzip member, so reading can still start at any record.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    uri = F.regexp_replace(
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), "\r", "%0D"),
        "\n",
        "%0A",
    )
    pages = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    canonical_pages = (
        pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.expr("max((page_id, uri)) AS original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    block = F.concat(
        _format_header("HTTP/1.1 200 OK", http_headers),
        F.when(is_revisit, "").otherwise(F.col("payload")),
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "uri"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("original.page_id", "original.uri")
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    records = lookup_join(pages, materialize_lookup(canonical_pages), "content").select(
        F.concat(_format_header("WARC/1.1", headers), block)
    )
    with frugal(pages.sparkSession):
        if gzip_level is None:
            publish_records(records, path, RECORD_END.decode(), "warc")
        else:
            publish_records(_gzip_lines(records, gzip_level), path, "\0", "warc.gz")


def summarize_archived_pages(records: DataFrame) -> DataFrame:
    """Summarize ``read_warc`` records written by ``write_warc``, resolving each revisit to its response.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Size and
    SHA-1 are computed from the bytes read, not taken from a header.
    """
    summaries = scratch_table(
        records.selectExpr(
            "try_cast(headers['page-id'] AS long) AS page_id",
            "record_type",
            "headers['warc-record-id'] AS record_id",
            "headers['warc-refers-to'] AS target",
            "(bigint(length(payload)) AS payload_bytes, sha1(payload) AS payload_digest) AS payload",
        )
    )
    non_revisits = summaries.where("target IS NULL")
    responses = non_revisits.selectExpr(
        "record_id AS target", "payload", "page_id AS refers_to"
    ).distinct()
    revisits = lookup_join(
        summaries.where("target IS NOT NULL").drop("payload"), responses, "target"
    )
    pages = revisits.unionByName(non_revisits, allowMissingColumns=True)
    return pages.select("page_id", "payload.*", "record_type", "refers_to")


def page_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gzip_level: int = 4,
) -> DataFrame:
    """Write all pages to compressed WARC files, then read them back and return a summary of each page."""
    archive_dir = Store(spark, output_dir).next_path("warc")
    write_warc(read_pages(spark, data_dir), archive_dir, gzip_level=gzip_level)
    return summarize_archived_pages(read_warc(spark, archive_dir))


def _gzip_lines(records: DataFrame, level: int) -> DataFrame:
    """Compress each record to a gzip member without its final zero byte, which the text writer adds as a separator.

    A member ends with the most significant byte of its uncompressed size. If that byte is nonzero, an empty member
    is appended so that the data still ends in zero.
    """

    def compress_record(record: bytes) -> bytes:
        member = zlib.compress(record + RECORD_END, level, GZIP_WBITS)
        return (
            member + zlib.compress(b"", level, GZIP_WBITS) if member[-1] else member
        )[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "line": pa.array(
                        map(compress_record, batch["record"].to_pylist()), pa.binary()
                    )
                }
            )

    compressed = (
        records.toDF("record")
        .selectExpr("binary(record) AS record")
        .mapInArrow(compress_batches, "line binary")
    )
    return compressed.selectExpr("string(line)")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id_col: str, uri_col: str) -> Column:
    """Derive a deterministic version 8 UUID from the page so that reruns write identical bytes."""
    digest = F.sha2(
        F.concat_ws(
            " ",
            "content",
            F.coalesce(F.col(page_id_col).cast("string"), F.lit("")),
            uri_col,
        ),
        256,
    )
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
