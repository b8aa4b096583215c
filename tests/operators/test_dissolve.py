import math
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from demarc.kernels.edges import SECOND_LAYER
from demarc.operators.dissolve import (
    MEASURES,
    assemble,
    dissolve,
    first_non_null,
    measure_rings,
)
from demarc.operators.joins import union_by_name
from demarc.operators.overlay import (
    gap_rings,
    in_both,
    overlay,
    union_rings,
    union_rings_at_levels,
)
from demarc.operators.piles import thin_piles
from demarc.operators.regions import merge_regions
from demarc.operators.tiling import TILE_COLUMNS, TileLoad, assign_tiles
from demarc.operators.unfolding import explode_polygons
from demarc.plans.boundaries.quality import find_gaps
from demarc.sinks.regions import read_regions, write_regions
from demarc.sinks.store import Store
from tests.support.builders import box, cell, ring, create_geometry_df, random_triangle
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.stored import assert_stored_shapes
from tests.support.world import group_by_key

TINY_TILES = TileLoad(target=4, limit=16)
FRAME = [cell(x, y) for x, y in product(range(3), repeat=2) if (x, y) != (1, 1)]
WIDE_FRAME = [cell(x, y) for x, y in product(range(5), repeat=2) if {x, y} & {0, 4}]

# Input geometries and the expected (area, perimeter, part count, hole count) of their union.
CASES = {
    "adjacent": ([cell(0, 0), cell(1, 0)], (2, 6, 1, 0)),
    "apart": ([cell(0, 0), cell(2, 0)], (2, 8, 2, 0)),
    "corner touch": ([cell(0, 0), cell(1, 1)], (2, 8, 2, 0)),
    "copy": ([cell(0, 0), cell(0, 0), cell(1, 0)], (2, 6, 1, 0)),
    "reversed copy": ([cell(0, 0), [[cell(0, 0)[0][0][::-1]]]], (1, 4, 1, 0)),
    "frame": (FRAME, (8, 16, 1, 1)),
    "filled frame": (FRAME + [cell(1, 1)], (9, 12, 1, 0)),
    "hole touching the shell": (FRAME[:-1], (7, 16, 1, 1)),
    "island in a hole": (WIDE_FRAME + [cell(2, 2)], (17, 36, 2, 1)),
    "holes touching at corners": (
        WIDE_FRAME + [cell(1, 1), cell(2, 2), cell(3, 3)],
        (19, 36, 2, 1),
    ),
    "opposite winding": (
        [[[ring(0, 0, 4, 0, 4, 3)]], [[ring(0, 0, 0, 3, 4, 3)]]],
        (12, 14, 1, 0),
    ),
    "unmatched vertex": ([box(0, 0, 1, 2), cell(1, 0)], (3, 8, 1, 0)),
    "repeated vertices": ([[[ring(0, 0, 0, 0, 1, 0, 1, 1, 1, 1, 0, 1)]]], (1, 4, 1, 0)),
    "overlap": ([box(0, 0, 2, 2), box(1, 1, 3, 3)], (7, 12, 1, 0)),
    "containment": ([box(0, 0, 3, 3), cell(1, 1)], (9, 12, 1, 0)),
    "hairline gap": ([cell(0, 0), box(1 + 2**-52, 0, 2, 1)], (2, 8, 2, 0)),
    "negative coordinates": ([cell(-1, -1), box(-0.0, -1, 1, -0.0)], (2, 6, 1, 0)),
    "no shape": ([None, []], (0, 0, 0, 0)),
}


@pytest.mark.parametrize(
    "options", [{}, {"load": TINY_TILES}], ids=["one tile", "many tiles"]
)
def test_known_unions(spark, jts, options):
    shapes = create_geometry_df(
        spark,
        [
            (name, geometry)
            for name, (inputs, _) in CASES.items()
            for geometry in inputs
        ],
    )
    rows = collect_rows(dissolve(shapes, ["key"], **options))
    expected = [
        (name, float(area), float(length), *counts)
        for name, (_, (area, length, *counts)) in CASES.items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(jts.shape(row.geometry).java.isValid() for row in rows)


def test_degenerate_overlaps_match_jts_regardless_of_order_and_tiling(spark, jts):
    rng = Random(1)
    input_rows = [
        (
            str(key),
            random_triangle(
                rng, 6, rng.randint(-spread, spread), rng.randint(-spread, spread)
            ),
        )
        for key, spread in enumerate([0, 2, 5] * 60 + [90])
        for _ in range(3 + spread * spread)
    ]
    merged = collect_rows(dissolve(create_geometry_df(spark, input_rows), ["key"]))
    geometries_by_key = group_by_key(input_rows)
    for row in merged:
        actual = jts.shape(row.geometry)
        expected = jts.union(geometries_by_key[row.key])
        assert actual.java.isValid()
        assert (
            row.area == pytest.approx(expected.area) and (actual ^ expected).area < 1e-6
        )

    rng.shuffle(input_rows)
    tiled = collect_rows(
        dissolve(
            create_geometry_df(spark, input_rows).repartition(3),
            ["key"],
            load=TINY_TILES,
        )
    )
    assert {row.key: row.geometry for row in tiled} == {
        row.key: row.geometry for row in merged
    }

    merged_twice = collect_rows(
        dissolve(
            create_geometry_df(spark, [(row.key, row.geometry) for row in merged]),
            ["key"],
        )
    )
    assert {row.key: row.geometry for row in merged_twice} == {
        row.key: row.geometry for row in merged
    }


def test_area_is_preserved_when_borders_differ_by_rounding_error(spark):
    rng = Random(2)

    def build_rotated_cell(x, y, angle):
        corners = [complex(*vertex) for vertex in cell(x, y)[0][0]]
        fractions = [0, *sorted(rng.random() for _ in range(4))]
        points = [
            a + fraction * (b - a)
            for a, b in zip(corners, corners[1:])
            for fraction in fractions
        ]
        rotated = [
            1e5 + point * 1000 * complex(math.cos(angle), math.sin(angle))
            for point in points
        ]
        return [
            [ring(*(value for point in rotated for value in (point.real, point.imag)))]
        ]

    positions = list(product(range(20), range(6), range(6)))
    rows = [
        (str(key), build_rotated_cell(x, y, key / 7))
        for key, x, y in positions
        for _ in range(2)
    ]
    for options in ({}, {"load": TINY_TILES}):
        areas = dissolve(create_geometry_df(spark, rows), ["key"], **options).select(
            "key", "area"
        )
        assert_same_rows(areas, [(str(key), 36e6) for key in range(20)])


def test_intersection_matches_jts(spark, jts):
    rng = Random(3)
    first, second = (
        [(str(key), random_triangle(rng, 9)) for key in range(80) for _ in range(3)]
        for _ in range(2)
    )
    layers = [
        explode_polygons(create_geometry_df(spark, rows), ["key"], weight)
        for rows, weight in ((first, 1), (second, SECOND_LAYER))
    ]
    rings = overlay(union_by_name(*layers), ["key"], in_both, TINY_TILES)
    areas = {
        key: (jts.union(geometries) & jts.union(group_by_key(second)[key])).area
        for key, geometries in group_by_key(first).items()
    }
    assert_same_rows(
        assemble(rings, ["key"]).select("key", "area"),
        [row for row in areas.items() if row[1] > 1e-9],
    )


def test_stored_region_layout_is_independent_of_tiling(spark, jts, tmp_path):
    rng, store = Random(4), Store(spark, tmp_path)
    maze = [cell(x, y) for x, y in product(range(40), repeat=2) if rng.random() < 0.7]
    shapes = create_geometry_df(
        spark,
        [(None, geometry) for geometry in maze]
        + [("small", cell(0, 0)), ("none", None)],
    )
    unions = {(None,): jts.union(maze), ("small",): jts.shape(cell(0, 0))}
    expected = [
        (None, len(maze), *jts.union(maze).measures),
        ("small", 1, 1.0, 4.0, 1, 0),
        ("none", 1, 0.0, 0.0, 0, 0),
    ]
    for table, load in {
        "whole": TileLoad(10**5, 10**6),
        "tiled": TileLoad(200, 800),
    }.items():
        write_regions(
            store,
            table,
            merge_regions(shapes, ["key"], shapes.groupBy("key").count(), load),
        )
        assert_same_rows(store.read(table), expected)
        assert_stored_shapes(store, table, ["key"], unions, jts)
    assert_same_rows(
        read_regions(store, "whole").shapes, read_regions(store, "tiled").shapes
    )


@pytest.mark.parametrize("spread", [1, 0], ids=["scattered", "in a row"])
def test_thinning_near_duplicates_limits_tile_load_and_preserves_rings(
    spark, jts, monkeypatch, spread
):
    rng = Random(5)
    load = TileLoad(200, 800)
    max_tile_loads = []

    def build_near_duplicate(shift):
        x, y = shift, 0.3 * shift + spread * rng.random()
        return [
            [
                ring(x + 2, y + 1, x + 9, y + 2, x + 8, y + 9, x + 1, y + 7),
                box(x + 4, y + 4, x + 6, y + 6)[0][0],
            ]
        ]

    def thin_piles_spy(*args):
        tiling = thin_piles(*args)
        max_tile_loads.append(
            tiling.rows.groupBy(*TILE_COLUMNS)
            .agg(F.sum("load").alias("load"))
            .agg(F.max("load"))
            .first()[0]
        )
        return tiling

    geometries = [
        build_near_duplicate(n / (150 if spread else 12)) for n in range(150)
    ] + [cell(-9, -9)]
    shapes = create_geometry_df(spark, [("a", geometry) for geometry in geometries])
    (expected,) = collect_rows(dissolve(shapes, ["key"]))
    monkeypatch.setattr("demarc.operators.overlay.thin_piles", thin_piles_spy)
    assert_same_rows(dissolve(shapes, ["key"], load=load), [expected])
    assert max_tile_loads[0] <= load.limit and expected[1:5] == pytest.approx(
        jts.union(geometries).measures
    )


def test_dense_overlap_is_detected_despite_low_vertex_count(spark):
    overlapping_df = create_geometry_df(
        spark, [("a", box(n / 2000, n / 3000, 5, 5)) for n in range(700)]
    )
    adjacent_df = create_geometry_df(spark, [("a", cell(n, 0)) for n in range(700)])
    load = TileLoad(10**5, 10**6)
    assert [
        assign_tiles(explode_polygons(shapes, ["key"]), ["key"], load).has_piles
        for shapes in (overlapping_df, adjacent_df)
    ] == [True, False]


def test_gap_rings_exclude_outer_boundary_and_include_islands(spark):
    land = [
        cell(x, y)
        for x, y in product(range(40), repeat=2)
        if not 3 < max(abs(x - 20), abs(y - 20)) < 8
    ]
    shapes = create_geometry_df(spark, [("", geometry) for geometry in land])
    load = TileLoad(50, 200)
    assert_same_rows(gap_rings(shapes, load).select("area"), [(225.0,), (-49.0,)])
    assert_same_rows(
        find_gaps(shapes, F.lit(True)).measures.select("area", "perimeter"),
        [(176.0, 88.0)],
    )


def test_small_region_fast_path_matches_tiled_result(spark):
    rng = Random(6)
    rows = [(str(key), random_triangle(rng, 9)) for key in range(40)] + [
        (None, cell(0, 0)),
        ("null", None),
        ("empty", []),
    ]
    shapes = create_geometry_df(
        spark,
        rows
        + [
            (name, geometry)
            for name, (inputs, _) in CASES.items()
            for geometry in inputs
        ],
    )
    tiled = assemble(union_rings(shapes, ["key"]), ["key"], shapes.select("key"))
    assert_same_rows(dissolve(shapes, ["key"], drop_null_keys=False), tiled)


@pytest.mark.parametrize("pile", [1, 60], ids=["spread out", "piled up"])
def test_merges_multiple_levels_at_once(spark, pile):
    rows = [(f"a{n}", cell(0, 0)) for n in range(pile)] + [
        (f"b{x}", cell(x, 0)) for x in range(1, 40)
    ]
    shapes = create_geometry_df(spark, rows).selectExpr(
        "array(struct(key), struct(left(key, 1) AS key)) regions", "geometry"
    )
    regions = measure_rings(union_rings_at_levels(shapes, TileLoad(25, 100)), ["key"])
    expected = [(key, 1.0, 4.0, 1, 0) for key, _ in rows] + [
        ("a", 1.0, 4.0, 1, 0),
        ("b", 39.0, 80.0, 1, 0),
    ]
    assert_same_rows(regions, expected)


def test_supports_struct_keys(spark):
    cells = [((0.5, "a"), cell(x, 0)) for x in [*range(30), 5000]]
    shapes = create_geometry_df(spark, cells, "key struct<rank:double,name:string>")
    assert_same_rows(
        dissolve(shapes, ["key"], load=TileLoad(25, 100)).select(*MEASURES),
        [(31.0, 66.0, 2, 0)],
    )


def test_null_keys_are_dropped_or_kept(spark):
    shapes = create_geometry_df(
        spark, [("a", cell(0, 0)), (None, cell(1, 0)), (None, cell(2, 0))]
    )
    assert_same_rows(
        dissolve(shapes, ["key"]).select("key", *MEASURES), [("a", 1.0, 4.0, 1, 0)]
    )
    assert_same_rows(
        dissolve(shapes, ["key"], drop_null_keys=False).select("key", "area"),
        [("a", 1.0), (None, 2.0)],
    )


def test_first_non_null_skips_nulls_and_sorts_null_keys_last(spark):
    rows = [
        ("a", "1", None, cell(0, 0)),
        ("a", "2", "Tyrol", None),
        ("a", "3", "Styria", None),
        ("a", None, "B", None),
    ]
    shapes = create_geometry_df(spark, rows, "key string, code string, state string")
    assert (
        dissolve(shapes, ["key"], first_non_null("state", ["code"])).first().state
        == "Tyrol"
    )


def test_dense_cluster_is_subdivided_until_tiles_are_within_load_limit(spark):
    dense_boxes = [
        box(x / 64, y / 64, (x + 1) / 64, (y + 1) / 64)
        for x, y in product(range(40), repeat=2)
    ]
    sparse_boxes = [
        box(x * 999, y * 999, x * 999 + 2, y * 999 + 2)
        for x, y in product(range(1, 30), repeat=2)
    ]
    shapes = create_geometry_df(
        spark, [("a", geometry) for geometry in dense_boxes + sparse_boxes]
    )
    load = TileLoad(200, 800)
    tile_loads = (
        assign_tiles(explode_polygons(shapes, ["key"]), ["key"], load)
        .rows.groupBy(*TILE_COLUMNS)
        .agg(F.sum("load").alias("load"))
    )
    assert tile_loads.agg(F.max("load")).first()[0] <= load.limit
    expected = (
        len(sparse_boxes) * 4 + (40 / 64) ** 2,
        len(sparse_boxes) * 8 + 4 * 40 / 64,
        len(sparse_boxes) + 1,
        0,
    )
    assert_same_rows(dissolve(shapes, ["key"], load=load).select(*MEASURES), [expected])
