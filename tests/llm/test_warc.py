"""The records embedded in payloads and the corrupt files are synthetic test data."""

import gzip
import hashlib
from random import Random

import pyarrow as pa
import pytest

from demarc.llm.warc import summarize_archived_pages, page_archive, write_warc
from demarc.llm.warc_reader import read_warc
from demarc.workspace import setting
from tests.llm.corpus import generate_text, sample_dir, sample_rows, table
from tests.support.compare import assert_same_rows

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})


def record(block, length=None):
    header = b"WARC/1.0\r\nWARC-Type:\r\n resource\r\ncontent-length: %d\r\n\r\n" % (
        length or len(block)
    )
    return header + block + b"\r\n\r\n"


def member(block):
    """Build a gzip member for one record. Level 0 stores the block verbatim, simulating incompressible data."""
    return gzip.compress(record(block), 0, mtime=0)


def expected_record_summary(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
    )


def parse_warc_records(data):
    while data:
        header_bytes, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
        yield headers, data[:length].partition(b"\r\n\r\n")[2]
        data = data[length + 4 :]


@pytest.mark.parametrize("range_bytes", [61, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, range_bytes):
    blocks = [
        b"first",
        record(b"quoted") * 9,
        record(b"its chain joins the true one")[:-4],
        b"",
        record(b"it points far ahead", length=150) + b"\xff\x00",
        b"WARC/1.1\r\n" * 20,
        b"last",
    ]
    (tmp_path / "a b%.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "other.warc").write_bytes(record(b"alone"))
    (tmp_path / "empty.warc").touch()
    offsets = [
        sum(len(record(block)) for block in blocks[:i]) for i in range(len(blocks))
    ]
    records_df = read_warc(spark, str(tmp_path), range_bytes).select(
        "offset", "payload", "record_type"
    )
    assert_same_rows(
        records_df,
        [(*row, "resource") for row in [*zip(offsets, blocks), (0, b"alone")]],
    )


@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_ignores_embedded_gzip_members_and_reports_corruption(
    spark, tmp_path, range_bytes
):
    blocks = [
        b"first",
        member(b"quoted") * 9,
        b"",
        b"\x1f\x8b\x08" * 40,
        record(b"plain"),
        b"x" * 9000,
        b"last",
    ]
    valid_member = member(b"sound")
    corrupt_member = member(b"checked").replace(b"checked", b"changed")
    files = {
        "good": b"".join(map(member, blocks)) + gzip.compress(b""),
        "cut": valid_member + member(b"x" * 300)[:-3],
        "flipped": valid_member + corrupt_member + valid_member,
        "whole": gzip.compress(record(b"one") + record(b"two")),
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    records_df = read_warc(spark, str(tmp_path), range_bytes)
    records_df = records_df.selectExpr(
        "substring_index(path, '/', -1) AS name", "offset", "record_type", "payload"
    )
    expected = [
        ("good", len(b"".join(map(member, blocks[:i]))), "resource", block)
        for i, block in enumerate(blocks)
    ]
    for name in ("cut", "flipped"):
        expected += [
            (name, 0, "resource", b"sound"),
            (name, len(valid_member), "damaged", None),
        ]
    assert_same_rows(records_df, [*expected, ("whole", 0, "damaged", None)])


def test_reports_corrupt_record_and_preserves_earlier_records(spark, tmp_path):
    valid_record = record(b"sound")
    files = {
        "cut": valid_record + record(b"x" * 300)[:-9],
        "garbled": valid_record + b"junk" * 30 + valid_record,
        "text": b"hello",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    records_df = read_warc(spark, str(tmp_path), 50)
    records_df = records_df.selectExpr(
        "substring_index(path, '/', -1) AS name", "offset", "record_type"
    )
    expected = [
        (name, *row)
        for name in ("cut", "garbled")
        for row in [(0, "resource"), (len(valid_record), "damaged")]
    ]
    assert_same_rows(records_df, [*expected, ("text", 0, "damaged")])


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_round_trip_with_revisits_and_edge_cases(
    spark, tmp_path, gzip_level, either_join
):
    large_html = "é" * 500
    small_html = "x" * 999
    embedded_records = record(b"quoted").decode() * 40
    rows = [
        (1, "http://a", large_html, 7),
        (7, "http://b\r\nContent-Length: 0", large_html, None),
        (7, "http://b\r\nContent-Length: 0", large_html, None),
        (None, None, large_html, 7),
        (2, "http://c", small_html, None),
        (3, "http://c", small_html, None),
        (4, "http://" + "d" * 100_000, None, None),
        (5, "", "", None),
        (-1, "http://e", embedded_records, 6),
        (6, "http://f", embedded_records, None),
        (6, "http://f", generate_text(1, 60_000), None),
        (8, "http://g", "huge " * 3_500_000, None),
    ]
    archive_dir = tmp_path / "archive"
    pages = table(
        spark, [row[:3] for row in rows], PAGES, clashing=["payload", "content"]
    )
    write_warc(pages, str(archive_dir), gzip_level=gzip_level)
    expected = [
        expected_record_summary(page_id, html, refers_to)
        for page_id, _, html, refers_to in rows
    ]
    assert_same_rows(
        summarize_archived_pages(read_warc(spark, str(archive_dir), range_bytes=4096)),
        expected,
    )

    decompress, file_pattern = (
        (gzip.decompress, "*.warc.gz") if gzip_level else (bytes, "*.warc")
    )
    assert set(archive_dir.glob("[!._]*")) == set(archive_dir.glob(file_pattern))
    records = [
        parsed
        for path in archive_dir.glob(file_pattern)
        for parsed in parse_warc_records(decompress(path.read_bytes()))
    ]
    payloads = {headers["WARC-Record-ID"]: payload for headers, payload in records}
    assert len(records) == len(rows)
    for headers, payload in records:
        assert not (payload and headers["WARC-Type"] == "revisit")
        resolved_payload = payloads[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ]
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{hashlib.sha1(resolved_payload).hexdigest()}"
        )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_reads_all_records_with_very_long_header(spark, tmp_path, gzip_level):
    # The 3 MB URL is synthetic.
    urls = ["http://a", f"http://b/{Random(1).randbytes(1_500_000).hex()}", "http://c"]
    rows = [(i, url, f"page {i}") for i, url in enumerate(urls)]
    archive_dir = str(tmp_path / "archive")
    write_warc(
        table(spark, rows, PAGES, partitions=1), archive_dir, gzip_level=gzip_level
    )
    records_df = read_warc(spark, archive_dir, range_bytes=1 << 19)
    records_df = records_df.selectExpr(
        "length(headers['warc-target-uri']) AS url_length", "payload"
    )
    assert_same_rows(records_df, [(len(url), html.encode()) for _, url, html in rows])


@pytest.mark.parametrize("packed", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_reads_all_records_with_many_header_lines(spark, tmp_path, packed):
    # Each of the 50,000 lines looks like the start of another record.
    long_record = record(b"long").replace(
        b"content-length", b"Note: WARC/1.0\r\n" * 50_000 + b"content-length"
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join(map(packed, [record(b"first"), long_record, record(b"last")]))
    )
    records_df = read_warc(spark, str(tmp_path), range_bytes=1 << 18).select(
        "record_type", "payload"
    )
    assert_same_rows(
        records_df, [("resource", payload) for payload in (b"first", b"long", b"last")]
    )


def test_round_trip_on_hadoop_only_filesystem(spark, tmp_path):
    rows = [
        (i, "http://a", record(b"quoted").decode() + generate_text(i, 30))
        for i in range(40)
    ]
    archive_dir = "viewfs://crawl/out/archive"
    with setting(spark, "fs.viewfs.mounttable.crawl.link./out", tmp_path.as_uri()):
        write_warc(table(spark, rows, PAGES), archive_dir, gzip_level=1)
        pages = summarize_archived_pages(
            read_warc(spark, archive_dir, range_bytes=2000)
        )
    assert_same_rows(
        pages, [expected_record_summary(page_id, html) for page_id, _, html in rows]
    )


def test_archives_sample_pages(spark):
    expected = [
        expected_record_summary(*row) for row in sample_rows("pages", "page_id", "html")
    ]
    assert_same_rows(page_archive(spark, sample_dir()), expected)


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_empty_input_writes_no_records(spark, tmp_path, gzip_level):
    write_warc(
        table(spark, [], PAGES), str(tmp_path / "archive"), gzip_level=gzip_level
    )
    assert (
        summarize_archived_pages(read_warc(spark, str(tmp_path / "archive"))).collect()
        == []
    )
