"""Tests for parsing landing pages and register files. All test data, including corrupt data, is synthetic."""

from pyspark.sql import functions as F

from demarc.plans.downloads.loading import find_links
from demarc.sources.delimited import (
    RECORDS_PER_CHUNK,
    Layout,
    parse_files,
    read_delimited,
)
from tests.support.builders import settings, create_files_df
from tests.support.compare import assert_same_rows

LINK_MARKER = b'title="PLZ Verzeichnis"'


def test_find_links_returns_status_and_link_per_page(spark):
    cases = [
        (
            b'<a href="a.xlsx" %b>\r\n<a href="b.xlsx" %b>'
            % (LINK_MARKER, LINK_MARKER),
            "found",
            "a.xlsx",
        ),
        (b'<a href="a.xlsx" %b><a href="b.xlsx">' % LINK_MARKER, "found", "b.xlsx"),
        (
            b'%b href="a.xlsx">\xe2\x80\xa8 c.xlsx</a>' % LINK_MARKER,
            "found",
            'a.xlsx">  c.xlsx',
        ),
        (b'<a href="a.xlsx" %b><a href="b.pdf">' % LINK_MARKER, "no_link", None),
        (
            b'%b a.xlsx\n<a href="b.xlsx" %b>' % (LINK_MARKER, LINK_MARKER),
            "no_link",
            None,
        ),
        (b'<a href="a.xlsx" %b>' % LINK_MARKER.lower(), "no_marker", None),
        (b"", "no_marker", None),
        (b'\xfc <a href="a.xlsx" %b>' % LINK_MARKER, "unreadable", None),
        (None, "unreadable", None),
    ]
    pages_df = spark.createDataFrame(
        [(key, case[0]) for key, case in enumerate(cases)], "key int, body binary"
    )
    assert_same_rows(
        find_links(pages_df).select("key", "status", "link"),
        [(k, *c[1:]) for k, c in enumerate(cases)],
    )


def parse_contents(spark, *contents, **layout_options):
    return parse_files(
        create_files_df(spark, *contents),
        F.lit(["Code", "Name"]),
        Layout(**layout_options),
    )


def test_fields_are_mapped_by_header_and_unquoted_without_trimming(spark):
    long_name = 'x""' * 20_000
    lines = [
        "﻿title",
        "",
        "",
        '"Name";Rank;Code;Code',
        '"x;y";;0101;2',
        '"a ""b""";NA;"NA"',
        "",
        " c ",
    ]
    lines += ["1;2;3;4;", '5" pipe;;""', f'"{long_name}";;9', "footer", ""]
    expected = [
        (1, False, ["0101", "x;y"]),
        (2, False, [None, 'a "b"']),
        (3, False, [None, " c "]),
        (4, True, ["3", "1"]),
        (5, False, [None, '5" pipe']),
        (6, False, ["9", 'x"' * 20_000]),
    ]
    records_df = parse_contents(
        spark, "\n".join(lines).encode(), "\r\n".join(lines).encode()
    )
    assert_same_rows(
        records_df.select("record_no", "is_rejected", "fields"), expected * 2
    )


def test_files_without_records_return_one_status_row(spark):
    cases = {
        None: "unreadable",
        "1\n2\nCode;Name\n1;Öd\nend".encode("latin-1"): "unreadable",
        b"": "too_short",
        b"1\n2\nCode;Name\n\n": "too_short",
        b"1\n2\nCode;name\n1;a\nend": "missing_column",
        b"1\n2\nCode;Name\nend": "ok",
    }
    expected = [
        (file_id, status, None) for file_id, status in enumerate(cases.values(), 1)
    ]
    assert_same_rows(
        parse_contents(spark, *cases).select("file_id", "status", "record_no"), expected
    )


def test_record_numbers_continue_across_chunks(spark):
    sizes = [RECORDS_PER_CHUNK, 2 * RECORDS_PER_CHUNK + 1]
    files = [
        b"1\n2\nCode;Name\n"
        + b"".join(b"%d;\n" % (n + 1) for n in range(size))
        + b"end"
        for size in sizes
    ]
    expected = [
        (file_id, n + 1, str(n + 1))
        for file_id, size in enumerate(sizes, 1)
        for n in range(size)
    ]
    assert_same_rows(
        parse_contents(spark, *files).selectExpr(
            "file_id", "record_no", "fields[0] AS code"
        ),
        expected,
    )


def test_parses_custom_layout(spark):
    content = b'\xef\xbb\xbfCode|Name\n-|"a|b"\nNA|'
    records_df = parse_contents(
        spark,
        content,
        separator="|",
        preamble_lines=0,
        has_footer=False,
        null_values=("-",),
    )
    assert_same_rows(records_df.select("fields"), [([None, "a|b"],), (["NA", ""],)])


def test_read_delimited_skips_preamble_and_footer_per_file_across_splits(
    spark, tmp_path
):
    numbers = range(400)
    (tmp_path / "a.csv").write_text(
        "\n\n\nCode;Name\n" + "".join(f"{n:04};a{n}\n" for n in numbers) + "end\n\n"
    )
    (tmp_path / "b.csv").write_text(
        "1\r\n2\r\nName;Code\r\n"
        + "".join(f"b{n};{n}\r\n\r\n" for n in numbers)
        + "end"
    )
    (tmp_path / "c.csv").write_text("1\n2\nCode\n1\nend")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        records_df, unusable_df = read_delimited(
            spark, [str(tmp_path)], ["Code", "Name"]
        )
    expected = [(5 + n, 1 + n, [f"{n:04}", f"a{n}"]) for n in numbers]
    expected += [(4 + 2 * n, 1 + n, [f"{n}", f"b{n}"]) for n in numbers]
    assert_same_rows(records_df.select("line_no", "record_no", "fields"), expected)
    assert_same_rows(unusable_df.select("status"), [("missing_column",)])
