"""Operational tests for the jobs: sorted output, quarantine tables, resumed builds and incremental merges."""

import os
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from demarc.__main__ import main
from demarc.operators.columns import MissingColumnError
from demarc.plans.changes import register, revisions
from demarc.plans.changes.sql import MUNICIPALITY_HISTORY
from demarc.plans.downloads import build, loading
from demarc.plans.registers import cleaning
from demarc.sinks.store import Store
from demarc.sources.tables import read_files, read_table
from tests.support.builders import box, cell, settings, write_tables
from tests.support.compare import assert_same_rows, nulls_last
from tests.support.odd_tables import edge_case_tables
from tests.support.world import ReferenceDataset, to_records


@pytest.fixture
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def utc_day(day):
    return datetime(2024, 1, day, tzinfo=UTC)


def versions(store_dir):
    return {
        table.name: len(list(table.glob("v*/_SUCCESS")))
        for table in store_dir.iterdir()
    }


def test_build_resumes_after_failure_and_reruns_on_input_change(
    spark, small_dir, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for table in (
        "landing_pages",
        "postal_workbooks",
        "register_files",
        "boundary_archives",
    ):
        shutil.copyfile(f"{small_dir}/{table}.parquet", input_dir / f"{table}.parquet")

    def simulate_outage(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(build, "union_rings_at_levels", simulate_outage)
        build.boundary_build_from_files(spark, input_dir, output_dir)
    assert {
        "enriched_boundaries",
        "shared_postal_codes",
        "quarantined_archives",
    } <= versions(output_dir).keys()

    resumed_df = build.boundary_build_from_files(spark, input_dir, output_dir)
    assert "state_regions" in versions(output_dir) and set(
        versions(output_dir).values()
    ) == {1}

    os.utime(input_dir / "register_files.parquet", (0, 0))
    assert_same_rows(
        build.boundary_build_from_files(spark, input_dir, output_dir), resumed_df
    )
    assert set(versions(output_dir).values()) == {2}


def test_late_arriving_change_does_not_restore_retired_code(spark, tmp_path):
    rows = [{"municipality_code": code} for code in ("1", "1", "2", None)]

    def merge_batch(name, *changes):
        columns = ("change_id", "municipality_code", "change_type", "effective_at")
        feed = [dict(zip(columns, change)) for change in changes]
        input_dir = write_tables(
            tmp_path / name, municipality_rows=rows, municipality_changes=feed
        )
        return register.municipality_register_merge(spark, input_dir, tmp_path / "out")

    merge_batch("first", (1, "1", "retire", utc_day(5)), (2, "3", "upsert", utc_day(5)))
    merged_df = merge_batch(
        "second",
        (3, "1", "upsert", utc_day(4)),
        (4, "3", "upsert", utc_day(5)),
        (5, "2", "drop", utc_day(9)),
    )
    assert_same_rows(
        merged_df.select("municipality_code", "change_id"),
        [("2", None), (None, None), ("3", 4)],
    )
    quarantined_df = Store(spark, tmp_path / "out").read("quarantined_changes")
    assert_same_rows(
        quarantined_df.select("change_id", "reason"), [(5, "unknown_type")]
    )


def test_late_arriving_revision_does_not_overwrite_newer_revision(spark, tmp_path):
    features = [
        {"feature_id": n, "g_id": code, "geometry": cell(n, 0)}
        for n, code in enumerate("aab")
    ]

    def upsert_batch(name, *revision_rows):
        feed = [
            dict(zip(("revision_id", "g_id", "valid_from", "geometry"), row))
            for row in revision_rows
        ]
        input_dir = write_tables(
            tmp_path / name, boundary_features=features, boundary_revisions=feed
        )
        return revisions.boundary_revision_upsert(spark, input_dir, tmp_path / "out")

    upsert_batch("first", (1, "a", utc_day(5), box(0, 0, 3, 3)))
    merged_df = upsert_batch(
        "second", (2, "a", utc_day(4), cell(0, 0)), (3, "b", utc_day(9), [])
    )
    assert_same_rows(
        merged_df.select("feature_id", "revision_id", "area"),
        [(None, 1, 9.0), (2, None, 1.0)],
    )
    quarantined_df = Store(spark, tmp_path / "out").read("quarantined_revisions")
    assert_same_rows(quarantined_df.select("revision_id", "reason"), [(3, "no_shape")])


def test_sort_order_and_history_are_correct_across_range_partitions(
    spark, jts, tmp_path
):
    input_dir = write_tables(tmp_path / "in", **edge_case_tables("ranges"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            register.municipality_history(spark, input_dir),
            ReferenceDataset(input_dir, jts).sql(MUNICIPALITY_HISTORY),
        )
        cleaning.postal_directory(spark, input_dir, tmp_path / "out")
    files = sorted((tmp_path / "out").rglob("part-*.parquet"))
    keys = [row[:2] for file in files for row in to_records(pq.read_table(file))]
    assert len(files) > 1 and keys == sorted(keys, key=nulls_last)


def test_missing_required_column_raises_descriptive_error(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/postal_rows.parquet").drop_columns(
        "adressierbar"
    )
    pq.write_table(table, tmp_path / "postal_rows.parquet")
    with pytest.raises(MissingColumnError, match="postal_rows lacks .*adressierbar"):
        cleaning.postal_directory(spark, tmp_path)


def test_archives_load_identically_from_files_and_table(spark, small_dir, tmp_path):
    archives_df = read_table(spark, small_dir, "boundary_archives")
    for archive in archives_df.collect():
        Path(tmp_path, f"{archive.file_id}.zip").write_bytes(archive.content or b"")
    from_files_df = loading.load_features(read_files(spark, f"{tmp_path}/*.zip")).rows
    assert_same_rows(
        from_files_df.drop("file_id"),
        loading.load_features(archives_df).rows.drop("file_id"),
    )


def test_cli_runs_jobs_with_options(spark, small_dir, tmp_path):
    main(["map_layers", small_dir, str(tmp_path), "--width", "100"])
    main(["workbook_links", small_dir, str(tmp_path)])
    store = Store(spark, tmp_path)
    assert store.read("map_layers").selectExpr("max(px_max)").first()[
        0
    ] == pytest.approx(100)
    assert_same_rows(
        store.read("workbook_links"), loading.workbook_links(spark, small_dir)
    )
