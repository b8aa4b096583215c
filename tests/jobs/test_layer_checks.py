"""Tests for polygon layer measures, validation, topology and repair, using JTS as the reference."""

import math
from collections import Counter

import pytest

from demarc.plans.boundaries import quality, repair, service_areas, topology
from demarc.plans.registers.sql import CODE_MENTIONS
from demarc.sinks.store import Store
from tests.support.brute import propagate_labels
from tests.support.builders import box, cell, create_geometry_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jts import find_candidate_pairs
from tests.support.stored import assert_stored_shapes
from tests.support.world import group_by_key


def find_gaps(coverage, jts):
    west, south, east, north = coverage.box
    complement = jts.shape(box(west - 1, south - 1, east + 1, north + 1)) - coverage
    return [
        gap
        for gap in (jts.shape([polygon]) for polygon in complement.polygons)
        if gap.box[0] >= west
    ]


def test_feature_measures(spark, data_dir, world):
    expected = []
    for key, feature in world.features.items():
        if shape := world.shapes.get(key):
            centroid = shape.java.getCentroid()
            expected.append(
                (
                    key,
                    feature.g_id,
                    shape.area,
                    shape.length,
                    centroid.getX(),
                    centroid.getY(),
                    *shape.box,
                )
            )
        else:
            expected.append((key, feature.g_id, 0.0, 0.0, *[None] * 6))
    assert_same_rows(quality.feature_measures(spark, data_dir), expected)


def test_approx_area_quantiles_are_within_tolerance(spark, data_dir, world):
    members = {
        (row.state, row.feature_id)
        for row in world.enriched
        if row.state is not None and row.geometry
    }
    areas_by_state = group_by_key(
        (state, world.shapes[key].area) for state, key in members
    )
    estimates = collect_rows(quality.approx_area_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(state, len(areas)) for state, areas in areas_by_state.items()],
    )
    for state, n, *quantiles in estimates:
        areas = sorted(areas_by_state[state])
        for q, estimate in zip((0.1, 0.5, 0.9), quantiles):
            low = areas[max(math.floor((q - 0.01) * n), 1) - 1]
            high = areas[min(math.ceil((q + 0.01) * n), n) - 1]
            assert low * (1 - 1e-9) <= estimate <= high * (1 + 1e-9)


def test_geometry_validation(spark, data_dir, world, tmp_path):
    expected = {
        (r.revision_id, r.g_id, world.status(r.geometry))
        for r in world.table("boundary_revisions")
    }
    assert_same_rows(quality.geometry_validation(spark, data_dir, tmp_path), expected)
    store = Store(spark, tmp_path)
    geometries = {r.revision_id: r.geometry for r in world.table("boundary_revisions")}
    valid_rows = [
        (key, geometries[key]) for key, _, status in expected if status == "valid"
    ]
    assert_same_rows(
        store.read("valid_revisions").select("revision_id", "geometry"), valid_rows
    )
    invalid_rows = [row for row in expected if row[2] != "valid"]
    assert_same_rows(
        store.read("invalid_revisions").select("revision_id", "g_id", "status"),
        invalid_rows,
    )


def test_feature_overlaps(spark, data_dir, world):
    expected = []
    for a, b in find_candidate_pairs(world.shapes):
        if (overlap := (world.shapes[a] & world.shapes[b]).area) >= 1:
            same_code = world.features[a].g_id == world.features[b].g_id is not None
            expected.append(
                (
                    a,
                    b,
                    overlap,
                    overlap / min(world.shapes[a].area, world.shapes[b].area),
                    same_code,
                )
            )
    assert_same_rows(quality.feature_overlaps(spark, data_dir), expected)


def test_coverage_gaps(spark, data_dir, world, jts, tmp_path):
    gaps = [gap for gap in find_gaps(world.land, jts) if gap.area >= 1]
    store = Store(spark, tmp_path)
    expected = [(*gap.box, gap.area, gap.length) for gap in gaps]
    assert_same_rows(quality.coverage_gaps(spark, data_dir, tmp_path), expected)
    stored = collect_rows(store.read("coverage_gaps"))
    gaps_by_id = {
        row[:1]: min(gaps, key=lambda gap: math.dist(row[1:6], (*gap.box, gap.area)))
        for row in stored
    }
    assert_stored_shapes(store, "coverage_gaps", ["gap_id"], gaps_by_id, jts)


def test_municipality_neighbours(spark, data_dir, world):
    regions = world.municipalities
    borders = [
        (a, b, (regions[a].outline & regions[b].outline).length)
        for a, b in find_candidate_pairs(regions)
    ]
    assert_same_rows(
        topology.municipality_neighbours(spark, data_dir),
        [row for row in borders if row[2] > 0],
    )


def test_state_borders(spark, data_dir, world, jts, tmp_path):
    expected = []
    for a, b in find_candidate_pairs(world.states):
        shape_a = world.states[a]
        shape_b = world.states[b]
        shared_boundary = shape_a.outline & shape_b.outline
        overlap = jts.shape((shape_a & shape_b).polygons)
        same_side_edges = jts.lines_of(shared_boundary) & overlap
        if (length := shared_boundary.length - same_side_edges.length) > 1e-6:
            expected.append((a, b, length))
    assert_same_rows(topology.state_borders(spark, data_dir, tmp_path), expected)
    borders = group_by_key(
        (line[:2], line[2:6])
        for line in collect_rows(Store(spark, tmp_path).read("state_border_lines"))
    )
    assert_same_rows(
        [
            (*pair, sum(math.dist(s[:2], s[2:]) for s in segments))
            for pair, segments in borders.items()
        ],
        expected,
    )
    for pair, segments in borders.items():
        midpoints = (
            jts.points(((x0 + x1) / 2, (y0 + y1) / 2)).java
            for x0, y0, x1, y1 in segments
        )
        assert all(
            world.states[state].outline.java.distance(point) < 1e-6
            for point in midpoints
            for state in pair
        )


def test_state_exclaves(spark, data_dir, world, jts):
    expected = []
    for state, region in world.states.items():
        parts = sorted(
            (jts.shape([polygon]) for polygon in region.polygons),
            key=lambda p: (-p.area, p.box),
        )
        expected += [
            (state, *part.box, part.area, part.java.distance(parts[0].java))
            for part in parts[1:]
        ]
    assert_same_rows(topology.state_exclaves(spark, data_dir), expected)


def test_missing_states_are_propagated_from_neighbours(spark, data_dir, world):
    known_states = group_by_key(
        (row.feature_id, row.state)
        for row in world.enriched
        if row.state is not None and row.geometry
    )
    candidates = (
        pair
        for pair in find_candidate_pairs(world.shapes)
        if not set(pair) <= known_states.keys()
    )
    edges = [
        (a, b) for a, b in candidates if (world.shapes[a] & world.shapes[b]).length > 0
    ]
    propagated = propagate_labels(
        {key: min(states) for key, states in known_states.items()}, edges
    )
    expected = [(key, *propagated.get(key, (None, None))) for key in world.shapes]
    assert_same_rows(topology.fill_missing_states(spark, data_dir), expected)


def test_duplicate_geometries_keep_their_states_and_propagate_as_ordinary_neighbours(
    spark,
):
    rows = [
        (1, "C", cell(0, 0)),
        (2, "B", cell(0, 0)),
        (3, None, cell(0, 0)),
        (4, "A", cell(1, 0)),
    ]
    rows += [
        (5, None, cell(-1, 0)),
        (6, None, cell(-2, 0)),
        (7, None, cell(2, 1)),
        (8, "A", []),
    ]
    expected = [
        (1, "C", 0),
        (2, "B", 0),
        (3, "A", 1),
        (4, "A", 0),
        (5, "B", 1),
        (6, "B", 2),
        (7, None, None),
    ]
    assert_same_rows(
        topology.propagate_states(
            create_geometry_df(spark, rows, "feature_id long, state string")
        ),
        expected,
    )


def test_service_areas(spark, data_dir, world, jts):
    geometries = group_by_key(
        (f.g_id, f.geometry) for f in world.features.values() if f.geometry
    )
    code_pairs = {
        (row.postal_code, row.municipality_code) for row in world.sql(CODE_MENTIONS)
    }
    members = group_by_key(pair for pair in sorted(code_pairs) if pair[1] in geometries)
    unions = {
        codes: jts.union(g for code in codes for g in geometries[code])
        for codes in set(map(tuple, members.values()))
    }
    expected = [
        (key, len(codes), unions[tuple(codes)].area, *unions[tuple(codes)].box)
        for key, codes in members.items()
    ]
    assert_same_rows(service_areas.postal_service_areas(spark, data_dir), expected)


def test_repaired_layer_is_an_exact_coverage(spark, data_dir, world, jts):
    rows = collect_rows(repair.repair_coverage(spark, data_dir))
    revised_codes = {row.g_id for row in rows if row.revision_id is not None}
    unrevised = [f for f in world.features.values() if f.g_id not in revised_codes]
    assert revised_codes >= world.winning_revisions.keys()
    assert Counter(row.feature_id for row in rows) == Counter(
        [f.feature_id for f in unrevised] + [None] * len(revised_codes)
    )

    shapes = [jts.shape(row.geometry) for row in rows]
    coverage = jts.union(row.geometry for row in rows)
    assert all(shape.java.isValid() for shape in shapes)
    assert sum(row.area for row in rows) == pytest.approx(coverage.area, abs=0.01)
    assert (jts.union(f.geometry for f in unrevised) - coverage).area < 0.01
    assert all(
        2 * gap.area / gap.length >= repair.SLIVER_WIDTH
        for gap in find_gaps(coverage, jts)
    )

    # Every edge is either shared by two shapes, with identical vertices, or lies on the coverage boundary.
    rings = (ring for shape in shapes for polygon in shape.polygons for ring in polygon)
    edge_counts = Counter(
        frozenset(edge)
        for ring in rings
        for edge in zip(ring, ring[1:])
        if edge[0] != edge[1]
    )
    assert max(edge_counts.values()) == 2
    assert sum(
        math.dist(*edge) for edge, n in edge_counts.items() if n == 1
    ) == pytest.approx(coverage.length, rel=1e-9)
