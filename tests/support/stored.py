"""Helpers for reading and verifying job output."""

import pyarrow.parquet as pq

from demarc.sinks.regions import read_regions
from tests.support.compare import nulls_last, collect_rows
from tests.support.world import group_by_key, to_records


def rows_in_file_order(output_dir, table):
    return [
        row
        for file in sorted(output_dir.glob(f"{table}/v000001*/part-*"))
        for row in to_records(pq.read_table(file))
    ]


def assert_written_in_order(output_dir, table, *columns):
    sort_keys = [
        [getattr(row, column) for column in columns]
        for row in rows_in_file_order(output_dir, table)
    ]
    assert sort_keys and sort_keys == sorted(sort_keys, key=nulls_last)


def assert_stored_shapes(store, table, key_columns, expected, jts):
    """Assert that the stored rings have unique keys and form valid geometries matching ``expected`` for each region."""
    rings = collect_rows(
        read_regions(store, table).shapes.select(
            *key_columns, "polygon_id", "ring_id", "is_hole", "ring"
        )
    )
    assert len({row[:-2] for row in rings}) == len(rings)
    polygons = group_by_key(
        (row[:-3], row.ring) for row in sorted(rings, key=lambda row: row.is_hole)
    )
    assert len(polygons) == sum(not row.is_hole for row in rings)
    shapes = {
        key: jts.shape(geometry)
        for key, geometry in group_by_key(
            (key[:-1], rings) for key, rings in polygons.items()
        ).items()
    }
    assert shapes.keys() == {key for key, shape in expected.items() if shape.polygons}
    assert all(
        shape.java.isValid() and (shape ^ expected[key]).area < 1e-3
        for key, shape in shapes.items()
    )
