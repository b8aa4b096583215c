import math
from itertools import combinations, product
from random import Random

import pytest

from demarc.functions.shapes import bbox_around_point
from demarc.operators.batches import map_batches
from demarc.operators.box_join import box_join, box_self_join, choose_cell_sizes
from demarc.operators.box_tree import BoxTree, with_z_order_rank
from demarc.operators.contacts import contacts, find_shared_segments
from demarc.operators.containment import covering, assign_holes_to_shells
from demarc.operators.labels import find_label_points
from demarc.operators.nearest import find_nearest_neighbours
from demarc.operators.overlay import union_rings, union_segments
from demarc.operators.raster import rasterize
from demarc.operators.territories import build_voronoi_regions
from demarc.operators.tiling import TileLoad
from demarc.operators.unfolding import checkpoint_polygons
from tests.support.builders import box, cell, ring, create_geometry_df, random_triangle
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.world import group_by_key

BOX_SCHEMA = "id int, x_min double, y_min double, x_max double, y_max double"


def mixed_boxes(rng):
    """Yield many small clustered boxes and a few that are a thousand times larger."""
    for box_id in range(700):
        extent, max_size = (4000, 2000) if box_id < 40 else (30, 2)
        x = float(rng.randint(-extent, extent))
        y = float(rng.randint(-extent, extent))
        yield box_id, x, y, x + rng.randint(0, max_size), y + rng.randint(0, max_size)


def boxes_intersect(a, b):
    return a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]


def clustered_positions(rng, count):
    """Return lattice positions at three densities, with many distance ties, plus one distant outlier."""
    steps = [0.125, 4.0, 64.0] * (count // 3)
    return sorted(
        {(rng.randint(-9, 9) * step, rng.randint(-9, 9) * step) for step in steps}
        | {(-1e6, 5.0)}
    )


def test_box_joins_find_each_pair_once_across_grids(spark):
    left = list(mixed_boxes(Random(1)))
    right = list(mixed_boxes(Random(2)))
    left_df = spark.createDataFrame(left, BOX_SCHEMA)
    right_df = spark.createDataFrame(right, BOX_SCHEMA)
    assert len(choose_cell_sizes(left_df)) > 1
    expected = [(a[0], b[0]) for a, b in product(left, right) if boxes_intersect(a, b)]
    assert_same_rows(box_join(left_df, right_df).select("id", "other_id"), expected)
    pairs = box_self_join(left_df, "id").selectExpr(
        "least(id, other_id) a", "greatest(id, other_id) b"
    )
    assert_same_rows(
        pairs, [(a[0], b[0]) for a, b in combinations(left, 2) if boxes_intersect(a, b)]
    )


def test_point_and_pixel_coverage_includes_boundaries_and_excludes_holes(spark, jts):
    rng = Random(3)
    zigzag_ring = ring(
        *(value for y in range(-150, 151) for value in (5 + 4 * (y % 2), y / 8)),
        -9,
        18.75,
        -9,
        -18.75,
    )
    geometries = [random_triangle(rng, 14, -7, -7) for _ in range(12)]
    geometries += [
        [[zigzag_ring, box(-5, -5, 1, 3)[0][0]]],
        box(-3, -3, 1, 1) + box(1, 1, 5, 5),
    ]
    points = [
        (2.0 * i + 1, 2.0 * j + 1) for i, j in product(range(-6, 6), range(-10, 10))
    ]
    jts_shapes = [jts.shape(geometry).java for geometry in geometries]
    jts_points = {p: jts.points(p).java for p in points}
    expected = [
        (*point, key)
        for key, shape in enumerate(jts_shapes)
        for point in points
        if shape.covers(jts_points[point])
    ]

    geometry_df = create_geometry_df(spark, enumerate(geometries), "key int")
    actual = covering(
        spark.createDataFrame(points, "x double, y double"),
        checkpoint_polygons(geometry_df, ["key"]),
        "key",
    )
    assert_same_rows(actual, expected)
    pixels = rasterize(geometry_df, ["key"], 2).selectExpr(
        "2D * pixel_x + 1 AS x", "2D * pixel_y + 1 AS y", "key"
    )
    assert_same_rows(pixels.distinct(), expected)


def test_contacts_match_jts(spark, jts):
    rng = Random(4)
    geometries = [
        random_triangle(rng, 3, rng.randint(0, 9), rng.randint(0, 9)) for _ in range(70)
    ]
    geometries.append([[box(0, 0, 12, 12)[0][0], box(2, 2, 9, 9)[0][0]]])
    shapes = [jts.shape(geometry) for geometry in geometries]
    expected = []
    for (a, first), (b, second) in combinations(enumerate(shapes), 2):
        if first.is_near(second.box) and first.java.intersects(second.java):
            expected.append((a, b, (first & second).length > 0, (first & second).area))
    contacts_df = contacts(
        checkpoint_polygons(
            create_geometry_df(spark, enumerate(geometries), "key int"), ["key"]
        ),
        "key",
    )
    actual = contacts_df.selectExpr(
        "least(key, other_key) a", "greatest(key, other_key) b", "adjoin", "common_area"
    )
    assert_same_rows(actual, expected)


def test_shared_segments_do_not_require_common_vertices(spark):
    rows = [
        ("a", [[ring(0, 0, 12, 9, 0, 9)]]),
        ("b", [[ring(4, 3, 8, 6, 8, 3)]]),
        ("c", box(-2, 1, 0, 4)),
        ("d", box(0, 7, 1, 9)),
        ("e", cell(12, 9)),
    ]
    shared_segments = find_shared_segments(
        union_segments(create_geometry_df(spark, rows), ["key"]), "key"
    )
    totals = (
        shared_segments.groupBy("first_key", "second_key", "opposite")
        .sum("length")
        .toDF("a", "b", "opposite", "length")
    )
    assert_same_rows(
        totals, [("a", "b", True, 5.0), ("a", "c", True, 3.0), ("a", "d", False, 3.0)]
    )


def test_holes_are_assigned_to_smallest_enclosing_shell(spark):
    frames = [
        ("a", [[box(-n, -n, n, n)[0][0], box(1 - n, 1 - n, n - 1, n - 1)[0][0]]])
        for n in (2, 4, 6)
    ]
    rings = assign_holes_to_shells(
        union_rings(
            create_geometry_df(spark, frames + [("b", box(-3, -3, 3, 3))]), ["key"]
        ),
        ["key"],
    )
    areas = (
        rings.groupBy("piece_id", "key")
        .sum("area")
        .drop("piece_id")
        .toDF("key", "area")
    )
    assert_same_rows(areas, [("a", 12.0), ("a", 28.0), ("a", 44.0), ("b", 36.0)])


def test_box_tree_prunes_candidates_to_nearest_target(spark):
    rng = Random(5)
    targets = clustered_positions(rng, 1500)
    queries = [
        (rng.gauss(0, 10**scale), rng.gauss(0, 10**scale))
        for scale in range(5)
        for _ in range(20)
    ]
    tree = BoxTree(
        spark.createDataFrame(targets, "x double, y double").select(
            *bbox_around_point()
        ),
        [],
    )
    candidates = tree.candidates(
        spark.createDataFrame(queries, "x double, y double").select(
            "*", *bbox_around_point()
        ),
        ["x", "y"],
    )
    expected = [
        (*query, min(math.dist(query, target) for target in targets) ** 2)
        for query in queries
    ]
    assert_same_rows(candidates.select("x", "y", "near"), expected)


def test_nearest_neighbours_across_tiles_with_ties(spark):
    rng = Random(6)
    sites = {
        position: rng.choice([None, rng.randrange(999)])
        for position in clustered_positions(rng, 900)
    }

    def find_nearest_value(site):
        return min(
            (math.dist(site, p), value)
            for p, value in sites.items()
            if p != site and value is not None
        )[1]

    sites_df = spark.createDataFrame(
        [(*site, value) for site, value in sites.items()],
        "x double, y double, value int",
    )
    assert_same_rows(
        find_nearest_neighbours(sites_df, "value", TileLoad(16, 64)),
        [(*site, find_nearest_value(site)) for site in sites],
    )


@pytest.mark.parametrize("count", [0, 600], ids=["one far site", "clustered sites"])
def test_voronoi_regions_match_jts(spark, jts, count):
    rng = Random(7)
    sites = {
        position: rng.choice("abcdefgh") for position in clustered_positions(rng, count)
    }
    land = [
        [[ring(-700, -650, 800, -500, 90, 900), box(-20, -20, -3, 30)[0][0]]],
        box(2000, 2000, 2100, 2100),
    ]
    sites_df = spark.createDataFrame(
        [(*site, code) for site, code in sites.items()],
        "x double, y double, code string",
    )
    parts = collect_rows(
        build_voronoi_regions(
            sites_df,
            "code",
            create_geometry_df(spark, [("", g) for g in land]),
            TileLoad(32, 96),
        )
    )
    expected = [
        row for row in jts.nearest_site_areas(sites, jts.union(land)).items() if row[1]
    ]
    assert_same_rows(
        [
            (code, sum(areas))
            for code, areas in group_by_key(row[:2] for row in parts).items()
        ],
        expected,
    )
    assert all(jts.shape(row.geometry).java.isValid() for row in parts)


@pytest.mark.parametrize(
    "options", [{}, {"load": TileLoad(32, 64)}], ids=["whole", "by tile"]
)
def test_labels_avoid_holes_and_gaps(spark, jts, options):
    rng = Random(8)
    rows = [
        ("maze", cell(x, y))
        for x, y in product(range(48), repeat=2)
        if rng.random() < 0.8
    ]
    rows += [("frame", [[box(0, 0, 9, 9)[0][0], box(1, 1, 8, 7)[0][0]]])]
    rows += [("sliver", [[ring(0, 0, 900, 700, 0, 0.5)]])]
    rows += [("isles", box(0, 0, 500, 500))] + [
        ("isles", cell(600 + 2 * x, 0)) for x in range(30)
    ]
    labels = collect_rows(
        find_label_points(
            union_rings(create_geometry_df(spark, rows), ["key"]), ["key"], **options
        )
    )
    assert sorted(row.key for row in labels) == sorted(group_by_key(rows))
    for key, x, y, clearance in labels:
        region = jts.union(group_by_key(rows)[key])
        label = jts.points((x, y)).java
        assert region.java.contains(label) and clearance == pytest.approx(
            region.outline.java.distance(label)
        )
        assert (
            clearance
            >= 0.96
            * jts.inscribed_circle(region.java, clearance / 500)
            .getRadiusLine()
            .getLength()
        )


def test_dense_cell_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("demarc.operators.box_join.BOXES_PER_LOT", 5)
    skewed_df = spark.createDataFrame(
        [(n, 1.0, 1.0, 2.0, 2.0) for n in range(200)] + [(200, 9.0, 9.0, 9.5, 9.5)],
        BOX_SCHEMA,
    )
    pairs = collect_rows(
        box_join(skewed_df, skewed_df).selectExpr(
            "id", "other_id", "spark_partition_id() AS task"
        )
    )
    assert_same_rows(
        [pair[:2] for pair in pairs], [*product(range(200), repeat=2), (200, 200)]
    )
    assert (
        max(map(len, group_by_key((pair.task, pair) for pair in pairs).values()))
        < len(pairs) / 3
    )


def test_long_polygon_is_not_replicated_per_neighbour(spark, monkeypatch):
    total_loads = []

    def map_batches_spy(df, *args):
        total_loads.append(df.selectExpr("sum(load)").first()[0])
        return map_batches(df, *args)

    monkeypatch.setattr("demarc.operators.contacts.map_batches", map_batches_spy)
    for count in (500, 1000):
        long_polygon = [
            [
                ring(
                    *(
                        value
                        for step in range(8 * count + 1)
                        for value in (step / 8, 0)
                    ),
                    count,
                    -1,
                    0,
                    -1,
                )
            ]
        ]
        shapes = create_geometry_df(
            spark,
            enumerate([long_polygon, *(cell(x, 0) for x in range(count))]),
            "key int",
        )
        assert (
            contacts(checkpoint_polygons(shapes, ["key"]), "key")
            .where("adjoin")
            .count()
            == 2 * count - 1
        )
    assert total_loads[1] < 2.1 * total_loads[0] < 50 * 500


@pytest.mark.parametrize(
    "options", [{}, {"load": TileLoad(4, 16)}], ids=["one tile", "many tiles"]
)
def test_shared_segments_are_exact_despite_computed_intersection_points(spark, options):
    rows = [
        ("a", [[ring(1e6, 1e6, 1e6 + 1000, 1e6 + 1000, 1e6, 1e6 + 1000)]]),
        (
            "b",
            [[ring(1e6 + 1e-9, 1e6, 1e6 + 1000 + 1e-9, 1e6 + 1000, 1e6 + 2000, 1e6)]],
        ),
        ("c", [[ring(-7, -3, 7, 3, -7, 3)]]),
        ("c", box(0.1, -9, 1, 2)),
        ("d", [[ring(-14, -6, 14, 6, 14, -6)]]),
    ]
    shared_segments = find_shared_segments(
        union_segments(create_geometry_df(spark, rows), ["key"], **options), "key"
    )
    expected = [("c", "d", width * math.hypot(7, 3) / 7) for width in (7.1, 6)]
    assert_same_rows(
        shared_segments.select("first_key", "second_key", "length"), expected
    )


def test_distant_sites_do_not_affect_voronoi_regions(spark, jts):
    sites = {
        position: f"s{index % 5}"
        for index, position in enumerate(clustered_positions(Random(9), 100))
    }
    outliers = [
        (1e15, 1e15, "far"),
        (-3.4028235e38, -3.4028235e38, "no data"),
        (1e300, 0.0, "farthest"),
    ]
    rows = [(*site, code) for site, code in sites.items()]
    sites_df = spark.createDataFrame(rows + outliers, "x double, y double, code string")
    land = box(-700, -650, 800, 900)
    parts = build_voronoi_regions(
        sites_df, "code", create_geometry_df(spark, [("", land)]), TileLoad(32, 96)
    )
    expected = [
        row for row in jts.nearest_site_areas(sites, jts.shape(land)).items() if row[1]
    ]
    assert_same_rows(parts.groupBy("code").sum("area").toDF("code", "area"), expected)


def test_outlier_does_not_degrade_z_order_locality(spark):
    points = [(float(x), float(y)) for x, y in product(range(32), repeat=2)] + [
        (-3.4e38, -3.4e38)
    ]
    ranked = collect_rows(
        with_z_order_rank(
            spark.createDataFrame(points, "x double, y double").select(
                "*", *bbox_around_point()
            ),
            [],
        )
    )
    ys = [row.y for row in sorted(ranked, key=lambda row: row.place) if row.x >= 0]
    heights = [
        max(ys[start : start + 32]) - min(ys[start : start + 32])
        for start in range(0, 1024, 32)
    ]
    assert sorted(heights)[16] < 12
