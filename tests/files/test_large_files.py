"""Tests for standalone files too large for Spark to load whole. All test data, including corrupt data, is synthetic."""

import struct
import zipfile
from codecs import BOM_UTF8
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from demarc.sources import layers, ranges
from demarc.sources.archives import expand_archives, list_members, open_member
from demarc.sources.delimited import parse_files
from demarc.sources.layers import read_layer
from demarc.sources.ranges import FileBytes, StoreError
from demarc.sources.tables import read_files
from demarc.sources.workbooks import read_cells
from demarc.workspace import setting
from tests.files.test_binary_sources import (
    DIRECTORY_SHEET_XML,
    build_dbf,
    build_shp,
    build_workbook,
)
from tests.support.builders import box, settings, create_files_df, build_zip
from tests.support.compare import assert_same_rows, collect_rows

SHAPES = [[box(n, 0, 2 * n + 1, 1)[0][0][::-1]] if n % 7 else [] for n in range(90)]
RECORDS = [f"{'*' if n % 11 == 3 else ' '}n{n:<5}{n:4}" for n in range(90)]
EXPECTED_ACTIVE_RECORDS = [
    (n + 1, str(n), float(n + 1) if n % 7 else 0.0) for n in range(90) if n % 11 != 3
]
SMALL_SPLITS_CONF = {
    "spark.sql.sources.binaryFile.maxLength": "1",
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def build_shx(shapes):
    entries, offset, shp = b"", 100, build_shp(shapes)
    while offset < len(shp):
        entries += struct.pack(">i", offset // 2) + shp[offset + 4 : offset + 8]
        offset += 8 + 2 * struct.unpack_from(">i", shp, offset + 4)[0]
    return shp[:100] + entries


def layer(name, **overrides):
    files = {
        "shp": build_shp(SHAPES),
        "shx": build_shx(SHAPES),
        "dbf": build_dbf(*RECORDS),
        "prj": name,
    } | overrides
    return {
        f"{name}.{extension}": content
        for extension, content in files.items()
        if content is not None
    }


def n_tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.fixture
def too_large(spark, tmp_path):
    """Like ``create_files_df``, but backed by files on disk that exceed the ``binaryFile`` size limit."""

    def write_and_read_files(*contents, **options):
        for file_id, content in enumerate(contents, 1):
            (tmp_path / f"{file_id} ü%.bin").write_bytes(content)
        files_df = read_files(spark, str(tmp_path), **options)
        return files_df.withColumn(
            "file_id", F.regexp_extract("url", "/([0-9]+) [^/]*$", 1).cast("long")
        )

    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        yield write_and_read_files


def test_members_are_distributed_across_tasks_and_corrupt_member_rejects_archive(
    spark, too_large
):
    members = {"d/": b""} | {
        f"d/ä{n}": b"start %d " % n + Random(n).randbytes(n * 40) for n in range(12)
    }
    corrupt_zip = build_zip(members).replace(b"start 11", b"stort 11")
    contents = (
        build_zip(members, zipfile.ZIP_DEFLATED),
        corrupt_zip,
        corrupt_zip[:-9],
        build_zip({}),
    )
    in_memory = expand_archives(create_files_df(spark, *contents), chunk_bytes=4000)
    distributed = expand_archives(too_large(*contents), chunk_bytes=4000)
    assert n_tasks(distributed.rows) > 1 and distributed.rows.count() == 12
    assert_same_rows(distributed.rows, in_memory.rows)
    assert_same_rows(
        distributed.unusable.select("file_id", "reason"),
        [(2, "unreadable"), (3, "unreadable")],
    )


def test_reads_only_central_directory_and_member_byte_range(tmp_path, monkeypatch):
    (tmp_path / "a.zip").write_bytes(
        build_zip(
            {"before": bytes(1 << 20), "wanted": b"this", "after": bytes(1 << 20)}
        )
    )
    sizes, readinto = [], ranges._RangeReader.readinto
    monkeypatch.setattr(
        ranges._RangeReader,
        "readinto",
        lambda *args: sizes.append(readinto(*args)) or sizes[-1],
    )
    file = FileBytes(None, (tmp_path / "a.zip").as_uri())
    assert (
        open_member(file, list_members(file)[1]).read() == b"this" and sum(sizes) < 1000
    )


def test_storage_error_is_not_treated_as_file_corruption(tmp_path):
    with pytest.raises(StoreError):
        list_members(FileBytes(None, (tmp_path / "gone.zip").as_uri()))


def test_split_layer_returns_same_rows_with_valid_invalid_or_missing_index(
    spark, too_large
):
    indexes = [
        build_shx(SHAPES),
        None,
        build_shx(SHAPES[:40]),
        build_shx(SHAPES[:50] + SHAPES[51:]),
        build_shx(SHAPES * 2),
        b"\xff" * 333,
    ]
    trailing_point_shp = (
        build_shp(SHAPES) + struct.pack(">2i", 91, 2) + struct.pack("<i", 1)
    )
    malformed = [
        {"shp": trailing_point_shp, "dbf": build_dbf(*RECORDS, RECORDS[0])},
        {"dbf": build_dbf(*RECORDS[1:])},
    ]
    variants = [{"shx": index} for index in indexes] + malformed
    contents = [
        build_zip(layer("L", **variant), zipfile.ZIP_DEFLATED) for variant in variants
    ]
    unsplit = read_layer(create_files_df(spark, *contents), "L", ["code"])
    assert_same_rows(
        [row[:4] for row in collect_rows(unsplit.rows)],
        [(file_id, *row) for file_id in range(1, 7) for row in EXPECTED_ACTIVE_RECORDS],
    )
    for archives_df in (create_files_df(spark, *contents), too_large(*contents)):
        split = read_layer(archives_df, "L", ["code"], chunk_bytes=300)
        assert n_tasks(split.rows.where("file_id = 1")) > 1
        assert_same_rows(split.rows, unsplit.rows)
        assert_same_rows(
            split.unusable.select("file_id", "reason"),
            [(7, "unreadable"), (8, "unequal_record_counts")],
        )


def test_archive_over_4_gib_loads_with_default_settings(spark, tmp_path):
    # The archive is a sparse file, so the gap between the two layers uses no disk space.
    with open(tmp_path / "country.zip", "wb") as file, zipfile.ZipFile(
        file, "w", zipfile.ZIP_DEFLATED
    ) as archive:
        for name, offset in (("near", 0), ("far", 5 << 30)):
            archive.start_dir = offset
            for member, content in layer(name).items():
                archive.writestr(member, content)
    files_df = read_files(spark, str(tmp_path))
    assert (
        files_df.first().n_bytes
        > 5 << 30
        > int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    )

    records_df, unusable_df = read_layer(files_df, None, ["code"])
    expected = [
        (90 * i + record_no, *row, crs)
        for i, crs in enumerate(["near", "far"])
        for record_no, *row in EXPECTED_ACTIVE_RECORDS
    ]
    assert_same_rows(records_df.select("record_no", "code", "area", "crs"), expected)
    assert unusable_df.isEmpty()
    members_df = expand_archives(files_df, "*.shp").rows.select("member", "content")
    assert_same_rows(
        members_df, [("near.shp", build_shp(SHAPES)), ("far.shp", build_shp(SHAPES))]
    )


def test_valid_index_avoids_record_by_record_scan(monkeypatch):
    file = FileBytes(build_zip(layer("L")))
    shp_member, shx_member = list_members(file)[:2]
    (stream := open_member(file, shp_member)).read(100)
    monkeypatch.setattr(
        layers, "_take", lambda *_: pytest.fail("A record was read by itself.")
    )
    blocks = list(
        layers._read_record_blocks(
            stream, layers._read_block_offsets(file, shx_member, 2000, 50), 2000, 50
        )
    )
    assert (
        len(blocks) > 4
        and b"".join(shapes for shapes, _ in blocks) == build_shp(SHAPES)[100:]
    )


def test_record_numbers_continue_across_archive_layers(spark, too_large):
    non_layers = {"notes.dbf": b"no layer", "__MACOSX/._b.shp": b"no layer either"}
    archive = build_zip(
        layer("b")
        | layer("none", shp=build_shp([]), dbf=build_dbf())
        | non_layers
        | layer("in/a")
    )
    expected = [
        (90 * i + record_no, *row, crs)
        for i, crs in enumerate(["b", "in/a"])
        for record_no, *row in EXPECTED_ACTIVE_RECORDS
    ]
    for archives_df in (
        create_files_df(spark, archive, build_zip(non_layers)),
        too_large(archive, build_zip(non_layers)),
    ):
        records_df, unusable_df = read_layer(archives_df, None, ["code"])
        assert_same_rows(
            records_df.select("record_no", "code", "area", "crs"), expected
        )
        assert_same_rows(
            unusable_df.select("file_id", "reason"), [(2, "missing_layer_file")]
        )


def test_long_crs_definitions_are_not_truncated(spark):
    crs_texts = ["x" * (1 << 20) + suffix for suffix in "ab"]
    archives = (
        build_zip(
            layer("L", shp=build_shp(SHAPES[:1]), dbf=build_dbf(RECORDS[0]), prj=crs)
        )
        for crs in crs_texts
    )
    assert (
        sorted(
            row.crs
            for row in read_layer(
                create_files_df(spark, *archives), "L", []
            ).rows.collect()
        )
        == crs_texts
    )


def test_workbook_is_read_in_place(spark, too_large):
    workbook = build_workbook(Codes=DIRECTORY_SHEET_XML)
    assert_same_rows(
        read_cells(too_large(workbook)).rows,
        read_cells(create_files_df(spark, workbook)).rows,
    )


def test_split_register_reads_match_whole_file_reads(spark, too_large):
    body = b"".join(b'"a;%d";%d\r\n\r\n' % (n, n) for n in range(150))
    contents = [
        b"1\n\nName;Code\n" + body + b";;\nend",
        b"1\n2\nCode;Name\nend",
        b"1\n2\nCode\n1\nend",
        b"\n\n\n",
    ]
    contents += [b"1\n2\nCode;Name\n", b"1\n2\nCode;Name\n1;\xd6d\nend"]
    headers = F.lit(["Code", "Name"])
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        split_df = parse_files(too_large(*contents, are_text=True), headers).drop(
            "url", "fetched_at", "n_bytes"
        )
        assert_same_rows(
            split_df,
            parse_files(create_files_df(spark, *contents), headers).drop("url"),
        )


def test_hadoop_only_files_are_copied_in_splits_byte_for_byte(spark, tmp_path):
    payload = Random(1).randbytes(5000)
    contents = {
        "a b%": payload,
        "ends": payload + b"\n",
        "marked": BOM_UTF8 * 400 + b"\n" + BOM_UTF8,
        "long": bytes(3000),
    }
    contents |= {"breaks": b"\n" * 1400 + b"\r\n\r" * 500}
    for name, content in (contents | {"no.gz": payload}).items():
        (tmp_path / name).write_bytes(content)
    with setting(
        spark, "fs.viewfs.mounttable.copies.link./in", tmp_path.as_uri()
    ), settings(spark, SMALL_SPLITS_CONF):
        files_df = read_files(spark, "viewfs://copies/in").selectExpr(
            "substring_index(url, '/', -1)", "location"
        )
        locations = dict(files_df.collect())
    assert locations.pop("no.gz") is None
    assert {
        name: FileBytes(None, location).open().read()
        for name, location in locations.items()
    } == contents
    assert (
        FileBytes(None, locations["ends"]).open(690, 2222).read() == payload[690:2912]
    )
    assert len(list(Path(ranges.file_system(locations["ends"])[1]).iterdir())) > 4
    (Path(ranges.file_system(locations["long"])[1]) / "stray").write_bytes(payload)
    with pytest.raises(StoreError):
        FileBytes(None, locations["long"]).open()


def test_hadoop_only_archive_loads_above_binary_file_size_limit(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(build_zip(layer("L"), zipfile.ZIP_DEFLATED))
    (tmp_path / "cut.zip").write_bytes(build_zip(layer("L"))[:900])
    with setting(
        spark, "fs.viewfs.mounttable.layers.link./in", tmp_path.as_uri()
    ), settings(spark, SMALL_SPLITS_CONF):
        records_df, unusable_df = read_layer(
            read_files(spark, "viewfs://layers/in"), "L", ["code"], chunk_bytes=300
        )
    assert n_tasks(records_df) > 1
    assert_same_rows(
        records_df.select("record_no", "code", "area"), EXPECTED_ACTIVE_RECORDS
    )
    assert_same_rows(
        unusable_df.select("url", "reason"),
        [("viewfs://layers/in/cut.zip", "unreadable")],
    )


def test_large_archives_load_whole_when_range_reads_are_unavailable(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.zip").write_bytes(build_zip(layer("L")))
    monkeypatch.setattr("demarc.sources.tables.WHOLE_FILE_BYTES", 1)
    monkeypatch.setattr("demarc.sources.tables.can_hold_pieces", lambda _: False)
    with setting(spark, "fs.viewfs.mounttable.archives.link./in", tmp_path.as_uri()):
        records_df = read_layer(
            read_files(spark, "viewfs://archives/in/a.zip"), "L", ["code"]
        ).rows
        with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
            oversized_df = read_layer(
                read_files(spark, "viewfs://archives/in/a.zip"), "L", ["code"]
            ).unusable
    assert_same_rows(
        records_df.select("record_no", "code", "area"), EXPECTED_ACTIVE_RECORDS
    )
    assert "filesystem" in oversized_df.first().detail
