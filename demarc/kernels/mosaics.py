"""Merge polygons pairwise without rounding intermediate results.

``n`` overlapping polygons have ``n`` times as many intersections as edges, nearly all in the interior of their
union. A pairwise tree merge sees only about as many intersections as edges, because each merge keeps only an
outline. A polygon cannot represent that outline exactly: a computed vertex lies slightly off its edges, which would
create spurious slivers in the next merge and make the result depend on the merge order.

Partial results are therefore stored as *mosaics*: regions that each have a positive value, with 0 for the exterior.
A mosaic stores its boundaries as segments of input edges, and each vertex as the two input edges that intersect there.
Where regions overlap, the smallest value takes precedence. If all values are equal, the result is their union.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from demarc.kernels.edges import (
    SECOND_LAYER,
    Edges,
    SlabIndex,
    split_edges,
    unpack_layer_coverage,
    assign_node_ids,
    sweep,
)
from demarc.kernels.exact import (
    intersect_lines,
    rank_intersections,
    compute_orientation,
    compute_intersection_orientation,
)
from demarc.kernels.outlines import Outline
from demarc.kernels.ragged import (
    Paths,
    iter_bounded_slices,
    find_edge_starts,
    counts_to_offsets,
    offsets_to_parent_indices,
    mark_run_starts,
)

# A segment lies on an ``edge``, runs between two ``corners`` and has the ``values`` below and above it. Edge and
# segment endpoints are in ascending order. A corner is stored as its rounded position followed by the endpoints of
# both intersecting edges, or by four zeros for an input vertex.
SEGMENT_DTYPE = np.dtype(
    [("edge", "<c16", 2), ("corners", "<c16", (2, 5)), ("values", "<i8", 2)]
)

# Combines the values of two mosaics at the same location into one.
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_SEGMENTS_PER_BATCH = 1 << 14


class Mosaics(NamedTuple):
    """The ``SEGMENT_DTYPE`` records of a batch of mosaics, and the ``group`` that each record belongs to."""

    stretches: np.ndarray
    group: np.ndarray

    def where(self, selection: np.ndarray) -> Mosaics:
        return Mosaics(self.stretches[selection], self.group[selection])


def polygons_to_mosaics(
    rings: Paths, polygon: np.ndarray, turn: np.ndarray, value: np.ndarray
) -> Mosaics:
    """Convert each polygon from ``read_polygons`` to a mosaic whose interior has the polygon's ``value``."""
    edge_starts, ring = find_edge_starts(rings)
    endpoints = rings.points[np.column_stack([edge_starts, edge_starts + 1])]
    is_ascending = endpoints[:, 0] < endpoints[:, 1]
    edges = np.where(is_ascending[:, None], endpoints, endpoints[:, ::-1])
    return Mosaics(
        _edges_to_segments(
            edges, is_ascending == (turn[ring] > 0), value[polygon[ring]]
        ),
        polygon[ring],
    )


def union_by_sweep(edges: Edges, value: int) -> Mosaics:
    """Union each group's polygons in a single sweep over their edges. All polygons must have weight ``value``."""
    segments = _edges_to_segments(
        edges.points[np.column_stack([edges.a, edges.b])], edges.weight > 0, value
    )
    return _overlay_in_batches(
        Mosaics(segments, edges.group[edges.a]),
        np.abs(edges.weight) // value,
        strongest,
    )


def concat_mosaics(*parts: Mosaics) -> Mosaics:
    return Mosaics(*map(np.concatenate, zip(*parts)))


def read_mosaics(blobs: pa.Array) -> Mosaics:
    """Deserialize one mosaic per blob from ``write_mosaics``. A null becomes an empty mosaic."""
    buffers = [blob or b"" for blob in blobs.to_pylist()]
    sizes = np.fromiter(map(len, buffers), np.int64) // SEGMENT_DTYPE.itemsize
    return Mosaics(
        np.frombuffer(b"".join(buffers), SEGMENT_DTYPE),
        offsets_to_parent_indices(counts_to_offsets(sizes)),
    )


def write_mosaics(mosaics: Mosaics) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Serialize mosaics, returning the non-empty groups, their segment counts and their bytes."""
    groups, sizes = np.unique(mosaics.group, return_counts=True)
    parts = np.split(
        mosaics.stretches[np.argsort(mosaics.group, kind="stable")], np.cumsum(sizes)
    )[:-1]
    return groups, sizes, pa.array([part.tobytes() for part in parts], pa.binary())


def strongest(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the smallest positive value of each pair, or 0 if both are 0."""
    return np.where((first > 0) & ((first < second) | (second == 0)), first, second)


def merged(mosaics: Mosaics, target: np.ndarray) -> Mosaics:
    """Merge each mosaic ``i`` into the group ``target[i]`` by combining adjacent pairs in a balanced tree."""
    order = np.argsort(target, kind="stable")
    segments = mosaics.stretches
    group = np.argsort(order)[mosaics.group]
    target = target[order]
    while (
        is_second := (np.arange(len(target)) - np.searchsorted(target, target)) % 2 == 1
    ).any():
        pair_id = np.cumsum(~is_second) - 1
        segments, group = _overlay_in_batches(
            Mosaics(segments, pair_id[group]),
            SECOND_LAYER ** is_second[group],
            strongest,
        )
        target = target[~is_second]
    return Mosaics(segments, target[group])


def overlay_mosaics(first: Mosaics, second: Mosaics, combine: CombineFn) -> Mosaics:
    """Overlay the two mosaics of each group, merging their values with ``combine``."""
    weight = np.repeat([1, SECOND_LAYER], [len(first.group), len(second.group)])
    return _overlay_in_batches(concat_mosaics(first, second), weight, combine)


def clip_mosaics(mosaics: Mosaics, box_min: np.ndarray, box_max: np.ndarray) -> Mosaics:
    """Clip each group's mosaic to its rectangle from ``box_min`` to ``box_max``."""
    corners = np.column_stack(
        [
            box_min,
            box_max.real + 1j * box_min.imag,
            box_max,
            box_min.real + 1j * box_max.imag,
            box_min,
        ]
    )
    ones = np.ones(len(box_min), np.int64)
    clip_boxes = polygons_to_mosaics(
        Paths(corners.ravel(), counts_to_offsets(5 * ones)),
        np.arange(len(box_min)),
        ones,
        ones,
    )
    return overlay_mosaics(
        mosaics, clip_boxes, lambda value, box_value: value * (box_value > 0)
    )


def merge_split_segments(mosaics: Mosaics) -> Mosaics:
    """Merge consecutive segments of an edge that were split by a boundary that has since been dissolved."""
    segments, group = mosaics
    node, _ = _assign_exact_node_ids(
        segments["corners"].reshape(-1, 5), np.repeat(group, 2)
    )
    order = np.lexsort((node[::2], *segments["edge"].T, group))
    (segments, group), (a, b) = mosaics.where(order), node.reshape(-1, 2)[order].T
    is_run_start = (
        mark_run_starts(*segments["edge"].T)
        | (a != np.roll(b, 1))
        | (np.bincount(node)[a] > 2)
    )
    merged_segments = segments[is_run_start]
    merged_segments["corners"][:, 1] = segments["corners"][np.roll(is_run_start, -1), 1]
    return Mosaics(merged_segments, group[is_run_start])


def extract_region_outlines(mosaics: Mosaics) -> tuple[Outline, np.ndarray, np.ndarray]:
    """Return the outlines of all regions, with rounded vertices, and the group and value of each region."""
    segment_idx, is_above = np.nonzero(mosaics.stretches["values"])
    keys = np.column_stack(
        [mosaics.group[segment_idx], mosaics.stretches["values"][segment_idx, is_above]]
    )
    order = np.lexsort(keys.T[::-1])
    segment_idx = segment_idx[order]
    is_above = is_above[order]
    keys = keys[order]
    is_region_start = mark_run_starts(*keys.T)
    endpoint_idx = segment_idx[:, None], np.column_stack([1 - is_above, is_above])
    points = mosaics.stretches["corners"][(*endpoint_idx, 0)].ravel()
    region = np.repeat(np.cumsum(is_region_start) - 1, 2)
    node, first_idx = assign_node_ids(points, region)
    has_length = node[::2] != node[1::2]
    segment_fields = (
        *node.reshape(-1, 2)[has_length].T,
        *mosaics.stretches["edge"][endpoint_idx][has_length].T,
    )
    return (
        Outline(points[first_idx], region[first_idx], *segment_fields),
        *keys[is_region_start].T,
    )


def _edges_to_segments(
    edges: np.ndarray, is_interior_above: np.ndarray, value: np.ndarray | int
) -> np.ndarray:
    segments = np.zeros(len(edges), SEGMENT_DTYPE)
    segments["edge"] = segments["corners"][:, :, 0] = edges
    segments["values"][np.arange(len(edges)), is_interior_above.astype(int)] = value
    return segments


def _overlay_in_batches(
    mosaics: Mosaics, weight: np.ndarray, combine: CombineFn
) -> Mosaics:
    """Apply ``_overlay_batch`` to a few groups at a time and concatenate the results."""
    order = np.argsort(mosaics.group, kind="stable")
    sizes = np.bincount(mosaics.group)
    offsets = counts_to_offsets(sizes)
    batches = (
        order[offsets[batch.start] : offsets[batch.stop]]
        for batch in iter_bounded_slices(sizes, _SEGMENTS_PER_BATCH)
    )
    overlays = (
        _overlay_batch(*mosaics.where(batch), weight[batch], combine)
        for batch in batches
    )
    return concat_mosaics(mosaics.where(order[:0]), *overlays)


def _overlay_batch(
    segments: np.ndarray, group: np.ndarray, weight: np.ndarray, combine: CombineFn
) -> Mosaics:
    """Overlay segments in one sweep. ``weight`` selects the layer, and a layer's coverage is the rank of its value."""
    values, codes = np.unique(np.append(segments["values"], 0), return_inverse=True)
    weight = weight * (codes[1::2] - codes[:-1:2])
    corners = segments["corners"].reshape(-1, 5)
    node, first_idx = _assign_exact_node_ids(corners, np.repeat(group, 2))
    order = np.argsort(node[::2] * len(first_idx) + node[1::2])
    corners, lines, (a, b) = (
        corners[first_idx],
        segments["edge"][order],
        node.reshape(-1, 2)[order].T,
    )
    edges = Edges(corners[:, 0], group[first_idx // 2], a, b, weight[order], order)
    is_intersection = corners[:, 1] != corners[:, 2]

    def compute_node_orientation(edge: np.ndarray, node: np.ndarray) -> np.ndarray:
        sign = np.zeros(len(edge), np.int64)
        needs_test = (node != a[edge]) & (node != b[edge])
        original = np.flatnonzero(needs_test & ~is_intersection[node])
        computed = np.flatnonzero(needs_test & is_intersection[node])
        sign[original] = compute_orientation(
            *lines[edge[original]].T, edges.points[node[original]]
        )
        sign[computed] = compute_intersection_orientation(
            *lines[edge[computed]].T, corners[node[computed]]
        )
        return sign

    splits = sweep(SlabIndex(edges), compute_node_orientation)
    line_pairs = np.hstack(lines[splits.crossers])
    corners = np.vstack(
        [corners, np.column_stack([intersect_lines(*line_pairs.T), line_pairs])]
    )
    group = np.append(edges.group, edges.group[a[splits.crossers[0]]])
    node, first_idx = _assign_exact_node_ids(corners, group)
    noded = split_edges(
        edges,
        splits,
        np.lexsort((node[splits.point], splits.edge)),
        node,
        corners[first_idx, 0],
        group[first_idx],
    )

    # A boundary shared by both mosaics yields coincident segments. Keep the edge of the region that takes precedence.
    noded_order = np.argsort(noded.a * len(first_idx) + noded.b, kind="stable")
    is_lowest = mark_run_starts(noded.a[noded_order], noded.b[noded_order])
    lowest = noded_order[is_lowest]
    highest = noded_order[np.roll(is_lowest, -1)]
    layer_coverage = unpack_layer_coverage(
        np.column_stack([noded.below[lowest], noded.above[highest]])
    )
    side_values = combine(*(values.take(code, mode="clip") for code in layer_coverage))
    is_boundary = side_values[:, 0] != side_values[:, 1]
    lowest, lower_edge, upper_edge = (
        lowest[is_boundary],
        noded.edge[lowest[is_boundary]],
        noded.edge[highest[is_boundary]],
    )
    result = np.empty(len(lowest), SEGMENT_DTYPE)
    result["edge"] = lines[
        _min_by_keys(
            lower_edge, upper_edge, strongest(*segments["values"][order].T), *lines.T
        )
    ]
    result["corners"] = corners[
        first_idx[np.column_stack([noded.a[lowest], noded.b[lowest]])]
    ]
    result["values"] = side_values[is_boundary]
    return Mosaics(result, noded.group[noded.a[lowest]])


def _min_by_keys(left: np.ndarray, right: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return the index from each pair that sorts first by ``keys``."""
    result = left
    for key in reversed(keys):
        result = np.where(
            key[left] < key[right],
            left,
            np.where(key[right] < key[left], right, result),
        )
    return result


def _assign_exact_node_ids(
    corners: np.ndarray, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``assign_node_ids`` by exact position. Rounding preserves order unless points round to the same x."""
    points = corners[:, 0].copy()
    node, first_idx = assign_node_ids(points, group)
    is_bucket_start = mark_run_starts(group[first_idx], points.real[first_idx])
    x_bucket = (np.cumsum(is_bucket_start) - 1)[node]

    def expand_to_buckets(selection: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            np.bincount(x_bucket[selection], minlength=len(first_idx))[x_bucket]
        )

    candidates = expand_to_buckets(corners[:, 1] != corners[:, 2])
    uncertain = expand_to_buckets(
        candidates[
            (
                corners[candidates]
                != corners[first_idx[is_bucket_start][x_bucket[candidates]]]
            ).any(axis=1)
        ]
    )
    if not len(uncertain):
        return node, first_idx
    points.imag[uncertain] = rank_intersections(corners[uncertain])
    return assign_node_ids(points, group)
