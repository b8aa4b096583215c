import struct

import pytest
from pyspark.sql import functions as F

from demarc.operators.regions import Regions
from demarc.sinks.journal import Journal
from demarc.sinks.regions import read_regions, write_regions
from demarc.sinks.shapefiles import write_layers
from demarc.sinks.staging import publish_records
from demarc.sinks.store import Store
from tests.support import plain_readers
from tests.support.builders import box, cell, create_geometry_df
from tests.support.compare import assert_same_rows


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = Store(spark, tmp_path / "with space")
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "numbers",
            spark.range(50).select(
                F.expr("if(id = 40, raise_error('stopped'), id) AS id")
            ),
        )
    assert_same_rows(store.read("numbers"), [(0,), (1,), (2,)])
    store.write("numbers", store.read("numbers").where("id > 1"))
    assert_same_rows(store.read("numbers"), [(2,)])
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_journal_ignores_replays_and_upserts_by_key_across_compactions(spark, tmp_path):
    journal = Journal(Store(spark, tmp_path), "table", ["key"], compact_after=2)
    batches = [
        [("a", 1), ("a", 2), (None, 3)],
        [("b", 4)],
        [("a", 5)],
        [],
        [(None, 6), (None, 7)],
        [("c", 8)],
    ]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            assert_same_rows(
                journal.add(spark.createDataFrame(rows, "key string, n int"), batch_id),
                rows,
            )
    assert_same_rows(
        journal.read(), [("a", 5), ("b", 4), (None, 6), (None, 7), ("c", 8)]
    )


def test_keyless_journal_supports_compaction_and_index_lookups(spark, tmp_path):
    journal = Journal(Store(spark, tmp_path), "table", index=["id"], compact_after=2)
    for batch_id in range(-1, 6):
        journal.add(
            spark.range(10 * batch_id, 10 * batch_id + 11, numPartitions=1), batch_id
        )
    assert (
        len({path.split("/")[-2] for path in journal.read().inputFiles()}) == 3
        and journal.read().count() == 77
    )
    matched_df = journal.matching(spark.range(19, 21))
    assert_same_rows(matched_df, [(19,), (20,), (20,)])
    assert (
        "EqualTo(index_hash"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(journal.unseen(spark.range(49, 53), 5), [(51,), (52,)])


def test_partial_regions_write_is_ignored(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert read_regions(store, "regions") is None
    write_regions(store, "regions", Regions(spark.range(1), spark.range(2)))
    with pytest.raises(Exception, match="stopped"):
        write_regions(
            store,
            "regions",
            Regions(
                spark.range(3), spark.range(4).where("raise_error('stopped') IS NULL")
            ),
        )
    assert [df.count() for df in read_regions(store, "regions")] == [1, 2]


def test_export_is_split_by_size_and_replaced_on_rerun(spark, jts, tmp_path):
    square_with_hole = [[box(0, 0, 3, 3)[0][0], cell(1, 1)[0][0]]]
    rows = [(f"Öd {n}", cell(n, 0)) for n in range(20)] + [
        (None, square_with_hole),
        ("no shape", []),
    ]
    store = Store(spark, tmp_path / "für alle")
    write_layers(create_geometry_df(spark, rows[:1]), store, "export", "L")
    write_layers(
        create_geometry_df(spark, rows).coalesce(1),
        store,
        "export",
        "L",
        crs="plane",
        layer_bytes=1500,
    )

    assert store.path("export").endswith("v000002")
    entries = [
        path
        for path in (tmp_path / "für alle/export/v000002").iterdir()
        if "_SUCCESS" not in path.name
    ]
    assert len(entries) > 3 and {path.suffix for path in entries} == {".zip"}
    actual = []
    for path in entries:
        files = plain_readers.unzip(path.read_bytes())
        assert max(map(len, files.values())) <= 1500 and files["L.prj"] == b"plane"
        assert all(
            2 * int.from_bytes(files[name][24:28]) == len(files[name])
            for name in ("L.shp", "L.shx")
        )
        for record_no, (offset, length) in enumerate(
            struct.iter_unpack(">2i", files["L.shx"][100:]), 1
        ):
            assert struct.unpack_from(">2i", files["L.shp"], 2 * offset) == (
                record_no,
                length,
            )
        actual += [
            (attrs["key"], jts.shape(geom).area)
            for _, attrs, geom in plain_readers.layer(jts, path.read_bytes(), "L")
        ]
    assert_same_rows(actual, [(key, 1.0) for key, _ in rows[:20]] + [(None, 8.0)])


def test_oversized_value_fails_export_without_partial_output(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(Exception, match="too large for a shapefile"):
        write_layers(
            create_geometry_df(spark, [("9" * 255, cell(0, 0))]), store, "export", "L"
        )
    assert not store.has("export") and not list(tmp_path.rglob("*.zip"))


def test_publish_records_is_atomic_uses_given_extension_and_never_overwrites(
    spark, tmp_path
):
    output_dir = tmp_path / "with space [1]"
    df = spark.range(4, numPartitions=2)
    with pytest.raises(Exception, match="stopped"):
        publish_records(
            df.selectExpr("if(id = 3, raise_error('stopped'), string(id))"),
            str(output_dir),
            ";",
            "rec",
        )
    assert not list(output_dir.iterdir())
    publish_records(df.selectExpr("string(id)"), str(output_dir), ";", "rec")
    with pytest.raises(FileExistsError):
        publish_records(df.selectExpr("string(-id)"), str(output_dir), ";", "rec")
    published = [
        (path.suffix or path.name, path.read_text())
        for path in sorted(output_dir.glob("[!.]*"))
    ]
    assert published == [("_SUCCESS", ""), (".rec", "0;1;"), (".rec", "2;3;")]
