"""Tests for the GeoParquet export, verified by reading it back with PyArrow and JTS."""

import hashlib
import json
import struct
from itertools import product

import pyarrow.parquet as pq

from demarc.plans.boundaries.enrichment import ATTRIBUTES
from demarc.plans.maps.geoparquet import export_geoparquet_features
from demarc.sinks.geoparquet import intersects_bbox, write_geoparquet
from demarc.sinks.store import Store
from tests.support.builders import cell, create_geometry_df
from tests.support.compare import assert_same_rows
from tests.support.jts import Shape, as_pairs

BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")


def checksum_and_bbox(geometry):
    if not geometry:
        return [None] * 5
    wkb = struct.pack("<BII", 1, 6, len(geometry))
    for polygon in as_pairs(geometry):
        wkb += struct.pack("<BII", 1, 3, len(polygon))
        for ring in polygon:
            wkb += struct.pack("<I", len(ring)) + b"".join(
                struct.pack("<2d", *vertex) for vertex in ring
            )
    xs, ys = zip(
        *(
            vertex
            for polygon in as_pairs(geometry)
            for ring in polygon
            for vertex in ring
        )
    )
    return hashlib.sha256(wkb).hexdigest(), min(xs), min(ys), max(xs), max(ys)


def test_export_writes_all_rows_partitioned_by_state_with_geo_metadata(
    spark, data_dir, world, jts, tmp_path
):
    expected = [
        (
            row.feature_id,
            *(getattr(row, name) for name in ATTRIBUTES),
            *checksum_and_bbox(row.geometry),
        )
        for row in world.enriched
    ]
    assert_same_rows(export_geoparquet_features(spark, data_dir, tmp_path), expected)

    files = list(tmp_path.rglob("*.parquet"))
    states = {row.state or "__HIVE_DEFAULT_PARTITION__" for row in world.enriched}
    assert {file.parent.name for file in files} == {
        f"state={state}" for state in states
    }
    for file in map(pq.ParquetFile, files):
        rows = [
            row for row in file.read().to_pylist() if row["geometry"] or row["bbox"]
        ]
        column_meta = {
            "encoding": "WKB",
            "geometry_types": ["MultiPolygon"],
            "crs": None,
        }
        column_meta["covering"] = {
            "bbox": {field: ["bbox", field] for field in BBOX_FIELDS}
        }
        if rows:
            column_meta["bbox"] = [
                (min if "min" in field else max)(row["bbox"][field] for row in rows)
                for field in BBOX_FIELDS
            ]
            source_geometry = world.features[rows[0]["feature_id"]].geometry
            assert Shape(
                jts, jts.reader.read(rows[0]["geometry"])
            ).polygons == as_pairs(source_geometry)
        geo_meta = json.loads(file.schema_arrow.metadata[b"geo"])
        assert geo_meta == {
            "version": "1.1.0",
            "primary_column": "geometry",
            "columns": {"geometry": column_meta},
        }


def test_bbox_filter_is_pushed_down_and_prunes_row_groups(spark, tmp_path):
    key = "a/b: 100% ü"
    crs = {"type": "ProjectedCRS", "name": "made up"}
    cells = [(key, x, y, cell(x, y)) for x, y in product(range(64), repeat=2)]
    grid_df = create_geometry_df(spark, cells, "key string, x_min int, `the.row` int")
    written_df = write_geoparquet(
        grid_df,
        Store(spark, tmp_path),
        "grid",
        ["key"],
        crs,
        60_000,
        row_group_bytes=6000,
    )
    filtered_df = written_df.where(intersects_bbox(10.5, 20.5, 11.5, 21.5))
    assert_same_rows(
        filtered_df.drop("geometry", "bbox").collect(),
        [(key, x, y) for x in (10, 11) for y in (20, 21)],
    )
    assert (
        "bbox.xmin"
        in filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("PushedFilters")[2]
    )

    footers = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    assert len(footers) > 4
    assert all(
        json.loads(footer.metadata[b"geo"])["columns"]["geometry"]["crs"] == crs
        for footer in footers
    )
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    bbox_stats = [
        [row_group.column(i).statistics for i in range(3, 7)]
        for row_group in row_groups
    ]
    overlaps_filter = [
        w.min <= 11.5 and s.min <= 21.5 and e.max >= 10.5 and n.max >= 20.5
        for w, s, e, n in bbox_stats
    ]
    assert 0 < sum(overlaps_filter) < len(row_groups) / 10


def test_empty_input_produces_empty_export(spark, tmp_path):
    assert (
        write_geoparquet(
            create_geometry_df(spark, []), Store(spark, tmp_path), "nothing"
        ).collect()
        == []
    )
