"""Tests for the workbook, archive and layer readers. All inputs, including corrupt ones, are synthetic."""

import hashlib
import struct

import pytest

from demarc.sources.archives import expand_archives
from demarc.sources.decoding import decode_files
from demarc.sources.layers import read_layer
from demarc.sources.workbooks import read_cells, read_sheet
from tests.support.builders import box, create_files_df, build_zip
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jts import as_pairs

SHARED_STRINGS = '<sst xmlns="m"><si><t>PLZ</t></si><si><r><t> Ö</t></r><r><t>d</t></r><rPh><t>?</t></rPh></si></sst>'


def failure_reasons(decoded):
    return {row.file_id: row.reason for row in decoded.unusable.collect()}


def build_workbook(**sheets):
    """Build an XLSX workbook whose sheet files are numbered in reverse sheet order."""
    files = {
        name: f"sheet{len(sheets) - index}.xml" for index, name in enumerate(sheets)
    }
    entries = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    relationships = "".join(
        f'<Relationship Id="{name}" Type="t/worksheet" Target="/xl/{files[name]}"/>'
        for name in sheets
    )
    parts = {
        "_rels/.rels": '<R><Relationship Id="1" Type="t/officeDocument" Target="xl/book.xml"/></R>',
        "xl/book.xml": f'<workbook xmlns="m" xmlns:r="r"><sheets>{entries}</sheets></workbook>',
        "xl/_rels/book.xml.rels": f'<R>{relationships}<Relationship Id="s" Type="t/sharedStrings" Target="text.xml"/></R>',
        "xl/text.xml": SHARED_STRINGS,
    }
    return build_zip(
        parts
        | {
            f"xl/{files[name]}": f'<sheet xmlns="m">{rows}</sheet>'
            for name, rows in sheets.items()
        }
    )


DIRECTORY_SHEET_XML = """
    <row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="inlineStr"><is><t>Ort</t></is></c></row>
    <row r="2"><c r="A2"><v>1010.0</v></c><c r="B2"/><c r="AB2" t="s"><v>1</v></c></row>
    <row r="7"><c t="str"><f>X</f><v>0101</v></c><c><v>1.5E-7</v></c><c><v>1E+21</v></c><c t="b"><v>1</v></c></row>"""
NOTES_SHEET_XML = '<row r="3"><c r="B3"><v>2.50</v></c><c r="C3" t="inlineStr"><is><t/></is></c></row>'


def test_read_cells_resolves_addresses_and_preserves_digits(spark):
    cells = read_cells(
        create_files_df(
            spark,
            build_workbook(Notes=NOTES_SHEET_XML, Codes=DIRECTORY_SHEET_XML),
            build_workbook(A=DIRECTORY_SHEET_XML, B="<row>"),
        )
    )
    expected = [
        (1, "Notes", 3, 2, None, "2.5"),
        (2, "Codes", 2, 1, "PLZ", "1010"),
        (2, "Codes", 2, 28, "Ort", " Öd"),
        (2, "Codes", 7, 1, "PLZ", "0101"),
        (2, "Codes", 7, 2, None, "0.00000015"),
        (2, "Codes", 7, 3, None, "1" + "0" * 21),
        (2, "Codes", 7, 4, None, "TRUE"),
    ]
    assert_same_rows(cells.rows, [(1, *row) for row in expected])
    assert failure_reasons(cells) == {2: "unreadable"}


def test_read_sheet_selects_by_index_or_name(spark):
    workbooks = create_files_df(
        spark,
        build_workbook(Notes=NOTES_SHEET_XML, Codes=DIRECTORY_SHEET_XML),
        build_workbook(Other=DIRECTORY_SHEET_XML),
        None,
        b"<html>",
    )
    expected = [(2, " Öd", "1010"), (7, None, "0101")]
    by_index = read_sheet(workbooks, ["Ort", "PLZ"])
    by_name = read_sheet(workbooks, ["Ort", "PLZ"], "Codes")
    assert_same_rows(by_index.rows, [(2, *row) for row in expected])
    assert_same_rows(by_name.rows, [(1, *row) for row in expected])
    assert failure_reasons(by_index) == {
        1: "missing_column",
        3: "unreadable",
        4: "unreadable",
    }
    assert failure_reasons(by_name)[2] == "missing_sheet"


def test_archive_with_corrupt_member_yields_no_rows(spark):
    valid_zip = build_zip({"d/": "", "d/ä.txt": "first", "b.bin": "second"})
    archives = create_files_df(
        spark,
        valid_zip,
        valid_zip.replace(b"second", b"sec0nd"),
        valid_zip[:-9],
        build_zip({}),
    )
    members = expand_archives(archives)
    expected = [(1, 2, "d/ä.txt", 1, b"first"), (1, 3, "b.bin", 1, b"second")]
    assert_same_rows(members.rows.drop("n_bytes", "sha256"), expected)
    assert failure_reasons(members) == {2: "unreadable", 3: "unreadable"}
    assert_same_rows(
        expand_archives(archives, "*.txt").rows.select("file_id", "member_no"),
        [(1, 2), (2, 2)],
    )


def test_archive_members_are_chunked_with_one_checksum_each(spark):
    files = {"long": bytes(range(250)), "even": b"x" * 64, "empty": b""}
    rows = sorted(
        collect_rows(
            expand_archives(
                create_files_df(spark, build_zip(files)), chunk_bytes=32
            ).rows
        )
    )
    assert max(len(row.content) for row in rows) == 32
    for name, content in files.items():
        chunks = [row for row in rows if row.member == name]
        assert b"".join(chunk.content for chunk in chunks) == content
        assert [chunk[-2:] for chunk in chunks if chunk.sha256] == [
            (len(content), hashlib.sha256(content).hexdigest())
        ]


def test_decoding_is_atomic_when_output_exceeds_buffer(spark):
    def decode_numbers(file):
        return ({"number": [int(token)] * 100} for token in file.open().read().split())

    decoded = decode_files(
        create_files_df(spark, b"1 2 3", b"4 5 x"),
        decode_numbers,
        "number int",
        buffer_bytes=64,
    )
    assert_same_rows(decoded.rows, [(1, 1), (1, 2), (1, 3)] * 100)
    assert failure_reasons(decoded) == {2: "unreadable"}


def build_shp(shapes, shape_type=5):
    body = b""
    for record_no, rings in enumerate(shapes, 1):
        record = struct.pack("<i", shape_type if rings else 0)
        if rings:
            offsets = [sum(map(len, rings[:index])) for index in range(len(rings))]
            record += struct.pack(
                f"<32x{2 + len(rings)}i", len(rings), sum(map(len, rings)), *offsets
            )
            record += b"".join(
                struct.pack("<2d", *vertex) for ring in rings for vertex in ring
            )
        body += struct.pack(">2i", record_no, len(record) // 2) + record
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, shape_type)
        + body
    )


def build_dbf(*records):
    fields = struct.pack("<11sc4xB15x", b"NAME", b"C", 6) + struct.pack(
        "<11sc4xB15x", b"code", b"N", 4
    )
    return (
        struct.pack("<B3xIHH20x", 3, len(records), 97, 11)
        + fields
        + b"\r"
        + "".join(records).encode()
        + b"\x1a"
    )


def test_read_layer_nests_rings_and_skips_deleted_records(spark):
    hole = box(1, 1, 8, 8)[0][0]
    small_hole = box(3, 3, 4, 4)[0][0]
    shell = box(0, 0, 9, 9)[0][0][::-1]
    island = box(2, 2, 7, 7)[0][0][::-1]
    single_record_dbf = build_dbf(" x        1")
    layer = read_layer(
        create_files_df(
            spark,
            build_zip(
                {
                    "other.shp": b"",
                    "in/L.SHP": build_shp(
                        [[shell], [small_hole, hole, shell, island], []]
                    ),
                    "in/L.dbf": build_dbf("*gone     1", " Öd     07", " " * 11),
                    "in/L.prj": "plane",
                }
            ),
            build_zip({"L.shp": build_shp([[shell]])}),
            build_zip(
                {"L.shp": build_shp([[shell], [shell]]), "L.dbf": single_record_dbf}
            ),
            build_zip(
                {"L.shp": build_shp([[]], shape_type=1), "L.dbf": single_record_dbf}
            ),
            build_zip({"L.shp": build_shp([[shell]])[:-8], "L.dbf": single_record_dbf}),
            build_zip({"L.shp": build_shp([[shell[:-1]]]), "L.dbf": single_record_dbf}),
            build_zip({"L.shp": build_shp([]), "L.dbf": build_dbf()}),
            build_zip({"L.shp": build_shp([[]]), "L.dbf": single_record_dbf}),
        ),
        "L",
        ["code", "name"],
    )
    assert_same_rows(
        [
            row._replace(geometry=row.geometry and as_pairs(row.geometry))
            for row in collect_rows(layer.rows)
        ],
        [
            (
                1,
                2,
                "07",
                "Öd",
                56.0,
                [[shell, hole], [island, small_hole]],
                "plane",
                False,
            ),
            (1, 3, None, None, 0.0, None, "plane", False),
            (6, 1, "1", "x", 0.0, None, None, True),
            (8, 1, "1", "x", 0.0, None, None, False),
        ],
    )
    expected_reasons = [
        "missing_layer_file",
        "unequal_record_counts",
        "not_polygons",
        "unreadable",
    ]
    assert failure_reasons(layer) == dict(enumerate(expected_reasons, 2))


@pytest.mark.parametrize("chunk_bytes", [1, 1 << 20])
def test_malformed_ring_does_not_affect_other_records(spark, chunk_bytes):
    valid_ring = box(0, 0, 2, 2)[0][0][::-1]
    records = [
        [valid_ring],
        [valid_ring, valid_ring[:-1]],
        [valid_ring[:3]],
        [valid_ring],
        [[*valid_ring[:2], (float("nan"), 0), *valid_ring[2:]]],
    ]
    archive = build_zip(
        {
            "L.shp": build_shp(records),
            "L.dbf": build_dbf(*[" x        1"] * 5),
            "L.prj": b"\xff",
        }
    )
    layer = read_layer(
        create_files_df(spark, archive), "L", [], chunk_bytes=chunk_bytes
    )
    expected = [(record_no, 4.0, None, False) for record_no in (1, 4)] + [
        (record_no, 0.0, None, True) for record_no in (2, 3, 5)
    ]
    assert_same_rows(
        layer.rows.select("record_no", "area", "crs", "is_malformed"), expected
    )
