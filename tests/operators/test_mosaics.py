"""Compare the tree merge with a single sweep over all edges, without Spark."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from demarc.kernels import edges, merging, mosaics
from demarc.kernels.edges import SECOND_LAYER, compute_interior_side
from demarc.kernels.exact import compute_signed_areas
from demarc.kernels.merging import Members, compute_merged_outline
from demarc.kernels.outlines import (
    compute_outline_by_sweep,
    trace_tile_outline,
    trace_full_outline,
)
from demarc.kernels.ragged import Paths, counts_to_offsets
from demarc.operators.overlay import covered, in_both, uncovered
from tests.support.builders import near_duplicate_rings, random_triangle


def build_members(rings, group=0, weight=1):
    paths = Paths(np.concatenate(rings), counts_to_offsets([*map(len, rings)]))
    polygon_ids = np.arange(len(rings))
    interior_side = compute_interior_side(compute_signed_areas(paths), polygon_ids)
    empty_mosaics = mosaics.read_mosaics(pa.nulls(0))
    return Members(
        paths,
        polygon_ids,
        interior_side,
        empty_mosaics,
        0 * polygon_ids + group,
        0 * polygon_ids + weight,
    )


def lattice_triangles(seed, count):
    rng = Random(seed)
    return [
        np.array([complex(*vertex) for vertex in random_triangle(rng, 7)[0][0]])
        for _ in range(count)
    ]


def tilted_triangles(seed, count):
    """Return rotated, scaled and shifted lattice triangles, whose coincident edges now differ by rounding error."""
    return [
        1e5 + 1000 * np.exp(1j * (1 + seed)) * ring
        for ring in lattice_triangles(seed, count)
    ]


def upright_boxes(seed, count):
    x, y = np.sort(
        np.random.default_rng(seed).permuted(
            np.tile(np.arange(9) / 10, (2, count, 1)), axis=2
        )[..., :2]
    )
    return list(x[:, [0, 1, 1, 0, 0]] + 1j * y[:, [0, 0, 1, 1, 0]])


def redrawn_shapes(seed, count):
    return list(near_duplicate_rings(count, 12, redrawn=True, seed=seed))


def nudged_triangles(seed, count):
    """Return copies of three triangles, with each coordinate perturbed by up to two ULPs."""
    corners = np.resize(
        1.1 * (np.array(lattice_triangles(seed, 3))[:, :3] + 1 + 1j), (count, 3)
    )
    dx, dy = np.random.default_rng(seed).integers(-2, 3, (2, count, 3)) * np.spacing(
        [corners.real, corners.imag]
    )
    return list((corners + dx + 1j * dy)[:, [0, 1, 2, 0]])


SHAPE_GENERATORS = [
    lattice_triangles,
    tilted_triangles,
    upright_boxes,
    redrawn_shapes,
    nudged_triangles,
]
GROUPS = np.repeat(np.arange(40), [60, 1, *range(2, 21), *range(2, 21)])


def listed(found):
    """Convert rings and their areas, or open paths and their end edges, to a sorted list for exact comparison."""
    paths = np.split(found.paths.points + 0, found.paths.offsets[1:-1])
    return sorted(
        (group, path.tobytes(), metadata.tobytes())
        for group, path, metadata in zip(found.group, paths, found[2])
    )


@pytest.fixture(params=[-1, 9], ids=["all polygons", "the most crossed"])
def always_a_tree(request, monkeypatch):
    monkeypatch.setattr(merging, "CROSSINGS_PER_EDGE", request.param)
    monkeypatch.setattr(merging, "FEW_POLYGONS", 0)


@pytest.mark.parametrize("shapes", SHAPE_GENERATORS)
@pytest.mark.parametrize("seed, rule", [(0, covered), (1, uncovered)])
def test_tree_merge_and_sweep_produce_identical_rings_and_open_paths(
    always_a_tree, shapes, seed, rule
):
    members = build_members(shapes(seed, len(GROUPS)), GROUPS)
    tree_outline = compute_merged_outline(members, rule)
    sweep_outline = compute_outline_by_sweep(members.slabs(), rule)
    assert (
        listed(trace_full_outline(tree_outline))
        == listed(trace_full_outline(sweep_outline))
        != []
    )

    corners = np.random.default_rng(seed).choice(
        members.rings.points, (2, GROUPS.max() + 1)
    )
    low, high = np.sort(corners.real, axis=0) + 1j * np.sort(corners.imag, axis=0)
    members = members.trimmed(low, high)
    tree_outline = compute_merged_outline(members, rule)
    sweep_outline = compute_outline_by_sweep(members.slabs(), rule)
    assert [*map(listed, trace_tile_outline(tree_outline, low, high))] == [
        *map(listed, trace_tile_outline(sweep_outline, low, high))
    ]


@pytest.mark.parametrize("shapes", SHAPE_GENERATORS)
def test_tree_merge_and_sweep_agree_on_intersection_edges_and_corners(
    always_a_tree, shapes
):
    def get_corners(outline):
        edge_keys = outline.group[outline.tail], outline.source, outline.target
        return set(zip(*edge_keys, outline.points[outline.tail])) ^ set(
            zip(*edge_keys, outline.points[outline.head])
        )

    members = build_members(
        shapes(2, len(GROUPS)), GROUPS, np.resize([1, SECOND_LAYER], len(GROUPS))
    )
    assert (
        get_corners(compute_merged_outline(members, in_both))
        == get_corners(compute_outline_by_sweep(members.slabs(), in_both))
        != set()
    )


@pytest.mark.parametrize("redrawn", [False, True], ids=["shifted", "redrawn"])
def test_merge_cost_scales_linearly_with_overlap_depth(monkeypatch, redrawn):
    cost_by_depth = {}
    original_pairs = edges.SlabIndex.pairs

    def pairs_spy(slabs):
        cost_by_depth[depth] += slabs.possible_crossings().sum() + len(slabs.edges.a)
        return original_pairs(slabs)

    monkeypatch.setattr(edges.SlabIndex, "pairs", pairs_spy)
    for depth in (100, 200, 400, 800):
        cost_by_depth[depth] = 0
        compute_merged_outline(
            build_members(near_duplicate_rings(depth, 100, redrawn)), covered
        )
    # The cost per polygon levels off as the tree grows. With a single sweep it would increase eightfold.
    assert all(
        cost_by_depth[depth] / depth < 1.3 * cost_by_depth[100] / 100
        for depth in cost_by_depth
    )
    assert (
        cost_by_depth[800]
        < build_members(near_duplicate_rings(800, 100, redrawn))
        .slabs()
        .possible_crossings()
        .sum()
        / 25
    )


def test_tree_merge_of_dense_overlap_excludes_neighbours_and_includes_duplicates(
    monkeypatch,
):
    leaf_counts, original_merged = [], mosaics.merged
    monkeypatch.setattr(
        mosaics,
        "merged",
        lambda parts, target: leaf_counts.append(len(target))
        or original_merged(parts, target),
    )
    cells = [x + np.array([0, 1, 1 + 1j, 1j, 0]) for x in range(50)]
    near_duplicates = list(near_duplicate_rings(60, 100))
    for rings in (cells + near_duplicates, near_duplicates * 10):
        compute_merged_outline(build_members(rings), covered)
    assert leaf_counts == [60, 0, 600, 0]


def test_neighbours_and_exact_duplicates_do_not_trigger_tree_merge(monkeypatch):
    monkeypatch.setattr(
        mosaics, "merged", lambda *_: pytest.fail("A sweep would have done.")
    )
    cells = [
        complex(x, y) + np.array([0, 1, 1 + 1j, 1j, 0])
        for x, y in product(range(60), repeat=2)
    ]
    members = build_members(cells + [*near_duplicate_rings(1)] * 300)
    assert len(trace_full_outline(compute_merged_outline(members, covered)).area) == 2


@pytest.mark.parametrize("shapes", SHAPE_GENERATORS)
def test_overlaps_resolve_to_minimum_value_regardless_of_merge_order(shapes):
    def allocate_regions(order):
        members = build_members([rings[index] for index in order], weight=order + 1)
        outline, _, values = mosaics.extract_region_outlines(
            mosaics.merge_split_segments(members.merged())
        )
        traced_rings = trace_full_outline(outline)
        return traced_rings._replace(group=values[traced_rings.group])

    for seed in range(4):
        rings = shapes(seed, 25)
        ordered = allocate_regions(np.arange(25))
        shuffled = allocate_regions(np.random.default_rng(seed).permutation(25))
        assert listed(ordered) == listed(shuffled)
        union_areas = [
            trace_full_outline(
                compute_outline_by_sweep(build_members(rings[:n]).slabs(), covered)
            ).area.sum()
            for n in range(1, 26)
        ]
        assert np.bincount(
            ordered.group - 1, ordered.area, 25
        ).cumsum() == pytest.approx(union_areas, rel=1e-9)
