"""Test densely overlapping near-duplicate polygons on Spark, comparing single-task, distributed and JTS results."""

from collections import Counter
from random import Random

import pytest

from demarc.kernels.edges import SECOND_LAYER
from demarc.operators.dissolve import assemble, dissolve, first_non_null, measure_rings
from demarc.operators.joins import union_by_name
from demarc.operators.overlay import (
    VERTICES_PER_TILE,
    in_both,
    overlay,
    allocate_by_priority,
)
from demarc.operators.tiling import TileLoad, assign_tiles
from demarc.operators.unfolding import explode_polygons
from tests.support.builders import (
    as_geometries,
    box,
    cell,
    near_duplicate_rings,
    create_geometry_df,
    random_triangle,
)
from tests.support.compare import assert_same_rows, collect_rows

ONE_TASK = TileLoad(1 << 30, 1 << 30)
SMALL_LOTS = TileLoad(500, 2000)


def overlapping_geometries(count, seed=0):
    return as_geometries(near_duplicate_rings(count, 40, redrawn=True, seed=seed))


def test_dense_overlap_is_detected_by_crossings_not_vertex_count(spark):
    def has_dense_overlap(n_overlapping, n_adjacent):
        x_min_expr = f"if(id < {n_overlapping}, id * 0.001D, id * 100D) AS x_min"
        boxes = spark.range(n_overlapping + n_adjacent).selectExpr(
            x_min_expr, "0D AS y_min", "x_min + 100 AS x_max", "100D AS y_max"
        )
        return assign_tiles(
            boxes.selectExpr("*", "500 AS load"), [], VERTICES_PER_TILE
        ).has_piles

    assert [
        has_dense_overlap(300, 0),
        has_dense_overlap(300, 1500),
        has_dense_overlap(30, 0),
        has_dense_overlap(0, 1800),
    ] == [True, True, False, False]


def test_distributed_dissolve_preserves_rings_composite_keys_and_first_non_null_values(
    spark, jts, lots
):
    geometries_by_key = {
        (None, "a"): overlapping_geometries(120),
        ("a", None): overlapping_geometries(90, 1),
        (None, None): overlapping_geometries(20, 2),
        ("a", "a"): [None],
    }
    # The first code has only null states, and the second has two distinct states.
    rows = [
        (
            *key,
            str(100 + index // 2),
            f"state {99 - index}" if index > 1 else None,
            geometry,
        )
        for key, geometries in geometries_by_key.items()
        for index, geometry in enumerate(geometries)
    ]
    shapes = create_geometry_df(
        spark, rows, "province string, name string, code string, state string"
    )
    single_task, distributed = (
        collect_rows(
            dissolve(
                shapes,
                ["province", "name"],
                first_non_null("state", ["code"]),
                drop_null_keys=False,
                load=load,
            )
        )
        for load in (ONE_TASK, SMALL_LOTS)
    )
    assert len(lots) > 1 and lots[0].n_tasks > 4
    assert_same_rows(distributed, single_task)
    expected = [
        (*key, "state 96" if geometries[0] else None, *jts.union(geometries).measures)
        for key, geometries in geometries_by_key.items()
    ]
    assert_same_rows([row[:-1] for row in distributed], expected)


def test_subdividing_dense_overlap_preserves_neighbours_and_islands(spark, jts, lots):
    rng = Random(1)
    islands = [
        cell(399_000 + 9 * (n % 20), 299_000 + 9 * (n // 20)) for n in range(400)
    ]
    neighbours = [
        box(400_000 + 500 * n, 299_900, 400_500 + 500 * n, 300_100 + rng.random())
        for n in range(40)
    ]
    geometries = (
        overlapping_geometries(150)
        + overlapping_geometries(1) * 200
        + islands
        + neighbours
    )
    shapes = create_geometry_df(spark, [("a", geometry) for geometry in geometries])
    (expected,) = collect_rows(dissolve(shapes, ["key"], load=ONE_TASK))
    assert_same_rows(dissolve(shapes, ["key"], load=TileLoad(60, 400)), [expected])
    assert lots[-1].tile_size < lots[0].tile_size and expected[1:5] == pytest.approx(
        jts.union(geometries).measures
    )


def test_input_is_evaluated_once_across_tiled_and_untiled_paths(spark):
    n_evaluated_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_evaluated_rows.add(len(batch))
            yield batch

    shapes = create_geometry_df(
        spark,
        [("large", geometry) for geometry in overlapping_geometries(60)]
        + [("small", cell(0, 0)), ("no", None)],
    )
    merged = collect_rows(
        dissolve(shapes.mapInArrow(count_rows, shapes.schema), ["key"], load=SMALL_LOTS)
    )
    assert (
        sorted(row.key for row in merged) == ["large", "no", "small"]
        and n_evaluated_rows.value == 62
    )


def test_intersection_of_layers_with_dense_overlap_matches_jts(spark, jts, lots):
    first = overlapping_geometries(60)
    second = as_geometries(near_duplicate_rings(60, 40, seed=1) + 700)
    layer_dfs = (
        create_geometry_df(spark, [("a", geometry) for geometry in geometries])
        for geometries in (first, second)
    )
    layers = union_by_name(
        *(
            explode_polygons(df, ["key"], weight)
            for df, weight in zip(layer_dfs, (1, SECOND_LAYER))
        )
    )
    actual = measure_rings(overlay(layers, ["key"], in_both, SMALL_LOTS), ["key"])
    assert_same_rows(actual, [("a", *(jts.union(first) & jts.union(second)).measures)])
    assert lots


def test_area_is_allocated_to_lowest_weight_regardless_of_tiling(spark, jts, lots):
    rng = Random(2)
    geometries = overlapping_geometries(70) + [
        random_triangle(rng, 6, 401_000 + rng.randint(0, 9), 301_000) for _ in range(40)
    ]
    rng.shuffle(geometries)
    polygons = explode_polygons(
        create_geometry_df(spark, enumerate(geometries, 1), "rank long"), ["rank"]
    )
    polygons = polygons.drop("weight").withColumnRenamed("rank", "weight")
    single_task, distributed = (
        collect_rows(assemble(allocate_by_priority(polygons, load), ["weight"]))
        for load in (ONE_TASK, TileLoad(60, 400))
    )
    assert lots
    assert_same_rows(distributed, single_task)

    allocations = {row.weight: jts.shape(row.geometry) for row in single_task}
    running_union = jts.shape([])
    for rank, geometry in enumerate(geometries, 1):
        assert (
            allocations.get(rank, jts.shape([])) ^ (jts.shape(geometry) - running_union)
        ).area < 1e-4
        running_union = jts.union([running_union.polygons, geometry])
    rings = (
        ring
        for allocation in allocations.values()
        for polygon in allocation.polygons
        for ring in polygon
    )
    edge_counts = Counter(edge for ring in rings for edge in zip(ring, ring[1:]))
    boundary_edges = [edge for edge in edge_counts if edge[::-1] not in edge_counts]
    assert max(edge_counts.values()) == 1
    assert sum(
        abs(complex(*a) - complex(*b)) for a, b in boundary_edges
    ) == pytest.approx(running_union.length)
