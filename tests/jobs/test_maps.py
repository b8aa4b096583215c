"""Tests for the map jobs, using JTS as the reference."""

import math
import re
from itertools import product
from pathlib import Path

import pytest

from demarc.plans.addresses.sql import COVERING_FEATURES
from demarc.plans.maps import delivery, drawing
from demarc.plans.registers.sql import ENRICHED_FEATURES
from tests.support import brute, plain_readers
from tests.support.builders import box
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jts import as_pairs, find_candidate_pairs
from tests.support.thinning import assert_valid_simplification, stretches
from tests.support.stored import rows_in_file_order


def non_empty_regions(regions):
    return {key: shape for key, shape in regions.items() if shape.polygons}


def test_map_layers(spark, data_dir, world):
    levels = {
        "state": world.states,
        "municipality": world.named_regions,
        "postal_code": world.postal_regions,
    }
    expected, lengths = [], {}
    for level, regions in levels.items():
        x_mins, _, x_maxs, y_maxs = zip(
            *(shape.box for shape in non_empty_regions(regions).values())
        )
        west, north, scale = min(x_mins), max(y_maxs), 650 / (max(x_maxs) - min(x_mins))
        for label, shape in non_empty_regions(regions).items():
            x_min, y_min, x_max, y_max = shape.box
            corners = (x_min - west, north - y_max, x_max - west, north - y_min)
            expected.append(
                (
                    level,
                    label,
                    *(value * scale for value in corners),
                    sum(shape.measures[2:]),
                )
            )
            lengths[level, label] = shape.length * scale
    rows = collect_rows(drawing.map_layers(spark, data_dir))
    assert_same_rows([row[:-1] for row in rows], expected)
    for row in rows:
        subpaths = re.findall(r"M([\d. L]+) Z", row.path)
        rings = [
            [tuple(map(float, point.split())) for point in subpath.split("L")]
            for subpath in subpaths
        ]
        xs, ys = zip(*(point for ring in rings for point in ring))
        assert len(rings) == row.n_rings
        assert (min(xs), min(ys), max(xs), max(ys)) == pytest.approx(
            row[2:6], abs=0.00051
        )
        length = sum(
            math.dist(ring[i - 1], ring[i]) for ring in rings for i in range(len(ring))
        )
        assert length == pytest.approx(lengths[row[:2]], abs=0.0015 * len(xs))


def test_label_points_are_inside_regions_with_near_maximum_clearance(
    spark, data_dir, world, jts
):
    regions = non_empty_regions(world.postal_regions)
    rows = collect_rows(drawing.postal_label_points(spark, data_dir))
    assert sorted(row.postal_code for row in rows) == sorted(regions)
    for code, x, y, clearance in rows:
        region = regions[code]
        label_point = jts.points((x, y)).java
        assert region.java.contains(label_point)
        assert clearance == pytest.approx(region.outline.java.distance(label_point))
        assert (
            clearance
            >= 0.96
            * jts.inscribed_circle(region.java, clearance / 1000)
            .getRadiusLine()
            .getLength()
        )


def test_adjacent_regions_have_different_colours(spark, data_dir, world):
    regions = non_empty_regions(world.postal_regions)
    rows = collect_rows(drawing.postal_map_colours(spark, data_dir))
    edges = [
        (a, b)
        for a, b in find_candidate_pairs(regions)
        if regions[a].java.intersects(regions[b].java)
    ]
    neighbours = brute.build_adjacency(edges)
    assert_same_rows(
        [row[:2] for row in rows],
        [(code, len(neighbours.get(code, ()))) for code in regions],
    )
    brute.assert_greedy_colouring({row.postal_code: row.colour for row in rows}, edges)


def test_postal_map_tiles(spark, data_dir, world, jts, tmp_path):
    size, clipped_shapes = 10_000, {}
    for code, region in non_empty_regions(world.postal_regions).items():
        west, south, east, north = (int(bound // size) for bound in region.box)
        for x, y in product(range(west, east + 1), range(south, north + 1)):
            clipped = region & jts.shape(
                box(x * size, y * size, (x + 1) * size, (y + 1) * size)
            )
            if clipped.area >= 1:
                clipped_shapes[x, y, code] = clipped
    expected = [
        (*key, clipped.area, *clipped.box) for key, clipped in clipped_shapes.items()
    ]
    assert_same_rows(delivery.postal_map_tiles(spark, data_dir, tmp_path), expected)
    written = rows_in_file_order(tmp_path, "postal_map_tiles")
    assert [row[:3] for row in written] == sorted(clipped_shapes)
    assert all(
        (jts.shape(row.geometry) ^ jts.shape(clipped_shapes[row[:3]].polygons)).area
        < 1e-3
        for row in written
    )


def test_state_map_raster(spark, data_dir, world):
    west, south, east, north = (int(bound // 500) for bound in world.land.box)
    expected = world.sql(f"""
        WITH address_points AS (
            SELECT [i, j] AS address_id, 500.0::DOUBLE * i + 250 AS x, 500.0::DOUBLE * j + 250 AS y
            FROM generate_series({west}, {east}) columns(i), generate_series({south}, {north}) lines(j))
        SELECT address_id[1] AS pixel_x, address_id[2] AS pixel_y, min(state) AS state, count(DISTINCT state) n_states
        FROM ({COVERING_FEATURES}) JOIN ({ENRICHED_FEATURES}) USING (feature_id)
        WHERE state IS NOT NULL GROUP BY address_id""")
    assert_same_rows(delivery.state_map_raster(spark, data_dir), expected)


def test_simplified_boundaries(spark, data_dir, world, jts):
    rows = collect_rows(delivery.simplified_boundaries(spark, data_dir))
    before = {key: shape.polygons for key, shape in world.shapes.items()}
    after = {row.feature_id: as_pairs(row.geometry) for row in rows}
    assert_valid_simplification(before, after, 100, jts)

    def count_vertices(polygons):
        return sum(len(ring) for polygon in polygons for ring in polygon)

    counts = [
        (
            key,
            *world.shapes[key].measures[2:],
            count_vertices(before[key]),
            count_vertices(after[key]),
        )
        for key in before
    ]
    assert_same_rows([row[:-1] for row in rows], counts)
    rings = [
        ring for polygons in before.values() for polygon in polygons for ring in polygon
    ]
    n_baseline_vertices = len(rings) + sum(
        brute.count_douglas_peucker_edges(arc, 100) for arc in stretches(rings)
    )
    assert sum(row.n_vertices_after for row in rows) <= 1.1 * n_baseline_vertices


def test_exported_shapefile_archives_contain_postal_regions(
    spark, data_dir, world, jts, tmp_path
):
    expected = [
        (code.strip(" ") or None, *shape.measures)
        for code, shape in non_empty_regions(world.postal_regions).items()
    ]
    assert_same_rows(delivery.export_postal_layers(spark, data_dir, tmp_path), expected)
    actual = []
    for archive in map(Path.read_bytes, tmp_path.rglob("*.zip")):
        assert {name[-3:] for name in plain_readers.unzip(archive)} == {
            "shp",
            "shx",
            "dbf",
            "cpg",
        }
        records = plain_readers.layer(jts, archive, delivery.POSTAL_LAYER)
        actual += [
            (values[delivery.POSTAL_FIELD], *jts.shape(polygons).measures)
            for _, values, polygons in records
        ]
    assert_same_rows(actual, expected)
