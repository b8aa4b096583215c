import math
from collections import Counter
from itertools import product
from random import Random

from demarc.operators.dissolve import dissolve
from demarc.operators.simplify import simplify
from demarc.operators.validity import make_valid, with_validity
from tests.support.builders import box, cell, ring, create_geometry_df, random_triangle
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jts import as_pairs
from tests.support.thinning import assert_valid_simplification

SQUARE = box(0, 0, 4, 4)[0][0]

# Synthetic cases, most deliberately invalid: (geometry, expected validity status, area after repair).
VALIDITY_CASES = [
    (None, "no_shape", 0),
    ([], "no_shape", 0),
    ([[[*SQUARE[:2], None, *SQUARE[2:]]]], "bad_coordinate", 16),
    ([[[*SQUARE[:2], (None, 1.0), *SQUARE[2:]]]], "bad_coordinate", 16),
    ([None, [[(math.nan, 0.0)]]], "bad_coordinate", 0),
    ([[ring(0, 0, 4, 0, math.inf, 2, 4, 4)]], "bad_coordinate", 8),
    ([None], "short_ring", 0),
    ([[SQUARE], []], "short_ring", 16),
    ([[SQUARE, None]], "short_ring", 16),
    ([[ring(0, 0, 1, 1)]], "short_ring", 0),
    ([[SQUARE[:-1]]], "open_ring", 16),
    ([[ring(0, 0, 4, 4, 4, 0, 0, 4)]], "bad_topology", 8),
    ([[ring(0, 0, 1, 1, 2, 2)]], "bad_topology", 0),
    ([[ring(1, 1, 1, 1, 1, 1)]], "bad_topology", 0),
    ([[ring(0, 0, 4, 0, 9, 0, 4, 0, 4, 4, 0, 4)]], "bad_topology", 16),
    ([[SQUARE, cell(50, 50)[0][0]]], "bad_topology", 17),
    ([[SQUARE, ring(0, 2, 2, 1, 4, 2, 2, 3)]], "bad_topology", 12),
    ([[SQUARE], box(2, 2, 6, 6)[0]], "bad_topology", 28),
    (cell(0, 0) + cell(1, 0), "bad_topology", 2),
    (cell(0, 0) + cell(1, 1), "valid", 2),
    ([[SQUARE[::-1], ring(0, 2, 2, 1, 2, 3)]], "valid", 14),
    ([[ring(0, 0, 0, 0, 4, 0, 4, 0, 4, 4)]], "valid", 8),
]


def test_reports_first_validity_error(spark):
    geometry_df = create_geometry_df(
        spark, [(key, case[0]) for key, case in enumerate(VALIDITY_CASES)], "key int"
    )
    assert_same_rows(
        with_validity(geometry_df).drop("geometry"),
        [(key, case[1]) for key, case in enumerate(VALIDITY_CASES)],
    )


def test_repaired_geometries_are_valid(spark, jts):
    geometry_df = create_geometry_df(
        spark, [(key, case[0]) for key, case in enumerate(VALIDITY_CASES)], "key int"
    )
    repaired = {
        key: jts.shape(geometry)
        for key, geometry in collect_rows(make_valid(geometry_df, "key"))
    }
    assert all(shape.java.isValid() for shape in repaired.values())
    assert {key: shape.area for key, shape in repaired.items()} == {
        key: case[2] for key, case in enumerate(VALIDITY_CASES) if case[2]
    }


def test_topology_validation_matches_jts_on_degenerate_shapes(spark, jts):
    rng = Random(1)

    def build_small_triangle():
        return random_triangle(rng, 2, rng.randint(0, 2), rng.randint(0, 2))[0]

    factories = [
        lambda: [[ring(*(rng.randint(0, 3) for _ in range(2 * rng.randint(3, 6))))]],
        lambda: [
            [SQUARE, *(build_small_triangle()[0] for _ in range(rng.randint(1, 3)))]
        ],
        lambda: [build_small_triangle() for _ in range(rng.randint(2, 3))],
        lambda: [
            [box(-1, -1, 5, 5)[0][0], ring(0, 0, 4, 0, 4, 3, 0, 4)],
            build_small_triangle(),
        ],
    ]
    geometries = [factory() for factory in factories * 600]
    expected = [
        (key, "valid" if jts.shape(g).java.isValid() else "bad_topology")
        for key, g in enumerate(geometries)
    ]
    assert min(Counter(status for _, status in expected).values()) > 500
    assert_same_rows(
        with_validity(create_geometry_df(spark, enumerate(geometries), "key int")).drop(
            "geometry"
        ),
        expected,
    )


def test_simplify_preserves_validity_and_shared_borders_of_interlocking_regions(
    spark, jts
):
    rng = Random(2)
    cells = [
        (f"{x // 12}{y // 12}{rng.choice('aab')}", cell(x, y))
        for x, y in product(range(36), repeat=2)
    ]
    layer = (
        dissolve(create_geometry_df(spark, cells), ["key"])
        .select("key", "geometry")
        .checkpoint()
    )
    before, after = (
        {key: as_pairs(g) for key, g in collect_rows(df)}
        for df in (layer, simplify(layer, "key", 1.5))
    )
    assert_valid_simplification(before, after, 1.5, jts)
    assert len(repr(after)) < 0.8 * len(repr(before))
