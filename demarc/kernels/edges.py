"""Split a batch of polygon edges at their intersections (noding) and compute each segment's coverage depth.

A batch contains many independent *groups*. Node ids are assigned in order of group, ``x`` and ``y``, and each edge
is directed from its lower to its higher id. This acts as a symbolic shear of the plane, so vertical edges need no
special case: every edge has a side *below* it (on its right) and a side *above* it. The *coverage* of a point is the
total weight of the polygons containing it, and crossing an edge upwards adds that edge's weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from demarc.kernels.exact import (
    intersect_lines,
    compute_orientation,
    compute_signed_areas,
)
from demarc.kernels.links import find_roots
from demarc.kernels.ragged import (
    Paths,
    iter_bounded_slices,
    find_edge_starts,
    expand_ranges,
    filter_points,
    counts_to_offsets,
    offsets_to_parent_indices,
    read_paths,
    mark_run_starts,
    take_paths,
    unnest,
)

# Weight of second-layer polygons. First-layer polygons have weight 1, so one sum packs the coverage of both layers.
SECOND_LAYER = 1 << 32
_PAIRS_PER_BATCH = 1 << 18
# Slab height as a multiple of the group's mean edge height. Slabs are not worth building with few pairs per edge.
_EDGES_PER_SLAB = 4
_FEW_PAIRS = 8
_MAX_SLABS = 1 << 24
_WINDOW_SPLIT_THRESHOLD = 16


class Edges(NamedTuple):
    """Edges from node ``a`` to node ``b``, sorted by ``(a, b)``. ``points`` and ``group`` are indexed by node id."""

    points: np.ndarray
    group: np.ndarray
    a: np.ndarray
    b: np.ndarray
    weight: np.ndarray
    ring: np.ndarray


class Segments(NamedTuple):
    """Edge segments from node ``a`` to node ``b``, with no intersection nodes between their endpoints.

    Segments of overlapping edges share a ``line`` id. They are treated as stacked in edge order, each with its own
    coverage ``below`` and ``above``.
    """

    points: np.ndarray
    group: np.ndarray
    a: np.ndarray
    b: np.ndarray
    edge: np.ndarray
    line: np.ndarray
    below: np.ndarray
    above: np.ndarray


class EdgeSplits(NamedTuple):
    """Sweep result: each edge's ``line`` id, the coverage below its start, and the points at which to split it.

    ``crossers`` is a two-row array of crossing edge pairs. Each split lies on an ``edge`` at a ``point`` and changes
    the coverage below the edge by ``step``. Point ids refer to the edge nodes, followed by the crossings.
    """

    line: np.ndarray
    start_cover: np.ndarray
    crossers: np.ndarray
    edge: np.ndarray
    point: np.ndarray
    step: np.ndarray


def unpack_layer_coverage(coverage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack combined coverage into first-layer and second-layer coverage."""
    second_coverage = (coverage + SECOND_LAYER // 2) // SECOND_LAYER
    return coverage - second_coverage * SECOND_LAYER, second_coverage


def read_polygons(polygons: pa.Array) -> tuple[Paths, np.ndarray, np.ndarray]:
    """Return the rings of an Arrow polygon array, their polygon indices and their ``compute_interior_side`` signs."""
    ring_lists, offsets = unnest(polygons)
    rings = read_paths(ring_lists)
    polygon = offsets_to_parent_indices(offsets)
    return rings, polygon, compute_interior_side(compute_signed_areas(rings), polygon)


def compute_interior_side(signed_area: np.ndarray, polygon: np.ndarray) -> np.ndarray:
    """Return 1 for each ring with the polygon interior on its left, and -1 if the interior is on its right."""
    return np.where((signed_area >= 0) == mark_run_starts(polygon), 1, -1)


def trim_rings(rings: Paths, window_min: np.ndarray, window_max: np.ndarray) -> Paths:
    """Drop redundant vertices outside each ring's window, preserving the edges and coverage inside it."""
    ring = offsets_to_parent_indices(rings.offsets)
    from_min = rings.points - window_min[ring]
    from_max = rings.points - window_max[ring]
    outcode = (
        (from_min.real < 0)
        + 2 * (from_max.real > 0)
        + 4 * (from_min.imag < 0)
        + 8 * (from_max.imag > 0)
    )
    is_run_start = mark_run_starts(outcode, ring)
    return filter_points(
        rings, (outcode == 0) | is_run_start | np.roll(is_run_start, -1)
    )


def trim_to_windows(
    rings: Paths,
    polygon: np.ndarray,
    host: np.ndarray,
    window_min: np.ndarray,
    window_max: np.ndarray,
) -> tuple[Paths, np.ndarray, np.ndarray]:
    """Apply ``trim_rings`` to the rings of polygon ``host[i]`` for each window ``i``.

    Returns the trimmed rings with their window indices and original ring indices. Rings that collapse are dropped.
    ``polygon`` and ``host`` must be sorted in ascending order. Each polygon is trimmed to progressively smaller
    clusters of its windows, which avoids copying its vertices once per window.
    """
    ring, cluster, parent = np.arange(len(polygon)), polygon, host
    order, starts = np.arange(len(host)), np.flatnonzero(mark_run_starts(host))
    while True:
        cluster_min, cluster_max = (
            ufunc.reduceat(points.real[order], starts)
            + 1j * ufunc.reduceat(points.imag[order], starts)
            for ufunc, points in ((np.minimum, window_min), (np.maximum, window_max))
        )
        ring_start, ring_stop = (
            np.searchsorted(cluster, parent[starts], side) for side in ("left", "right")
        )
        cluster, parent_ring = expand_ranges(ring_start, ring_stop - ring_start)
        rings = trim_rings(
            take_paths(rings, parent_ring), cluster_min[cluster], cluster_max[cluster]
        )
        has_area = np.diff(rings.offsets) > 3
        rings, ring, cluster = (
            take_paths(rings, has_area),
            ring[parent_ring][has_area],
            cluster[has_area],
        )
        if len(starts) == len(host):
            return rings, order[cluster], ring

        # Split each cluster at the median of its longer axis.
        sizes = np.diff(starts, append=len(host))
        extent = cluster_max - cluster_min
        parent, centre = (
            np.repeat(np.arange(len(starts)), sizes),
            (window_min + window_max)[order],
        )
        order = order[
            np.lexsort(
                (
                    np.where(
                        (extent.real > extent.imag)[parent], centre.real, centre.imag
                    ),
                    parent,
                )
            )
        ]
        starts = (
            np.union1d(starts, starts + sizes // 2)
            if sizes.max() > _WINDOW_SPLIT_THRESHOLD
            else np.arange(len(host))
        )


def assign_node_ids(
    points: np.ndarray, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign node ids to each group's distinct points in sorted order. Also return one point index per node."""
    order = np.argsort(points)
    order = order[
        np.argsort(
            group[order].astype(np.min_scalar_type(group.max(initial=0))), kind="stable"
        )
    ]
    is_new_node = mark_run_starts(points[order], group[order])
    node = np.empty(len(points), np.int64)
    node[order] = np.cumsum(is_new_node) - 1
    return node, order[is_new_node]


def build_ring_edges(rings: Paths, group: np.ndarray, weight: np.ndarray) -> Edges:
    """Build edges from rings, where each ring adds its ``weight`` to the coverage on its left."""
    vertex_group = group[offsets_to_parent_indices(rings.offsets)]
    node, unique_idx = assign_node_ids(rings.points, vertex_group)
    edge_starts, ring = find_edge_starts(rings)
    src = node[edge_starts]
    dst = node[edge_starts + 1]
    a, b = np.minimum(src, dst), np.maximum(src, dst)
    signed_weight = np.where(src < dst, weight[ring], -weight[ring])
    order = np.argsort(a * len(unique_idx) + b)
    return Edges(
        rings.points[unique_idx],
        vertex_group[unique_idx],
        a[order],
        b[order],
        signed_weight[order],
        ring[order],
    )


def merge_duplicate_edges(edges: Edges) -> Edges:
    """Merge duplicate edges by summing their weights. A border shared exactly by two polygons cancels out."""
    starts = np.flatnonzero(mark_run_starts(edges.a, edges.b))
    weight = np.add.reduceat(edges.weight, starts)
    starts = starts[weight != 0]
    weight = weight[weight != 0]
    a, b = edges.a[starts], edges.b[starts]
    is_used = np.zeros(len(edges.points), bool)
    is_used[a] = is_used[b] = True
    node = np.cumsum(is_used) - 1
    return Edges(
        edges.points[is_used],
        edges.group[is_used],
        node[a],
        node[b],
        weight,
        edges.ring[starts],
    )


def split(edges: Edges, slab_index: SlabIndex | None = None) -> Segments:
    """Split edges wherever another edge in their group crosses or touches them, reusing ``slab_index`` if given."""
    start = edges.points[edges.a]
    end = edges.points[edges.b]
    splits = sweep(
        slab_index or SlabIndex(edges),
        lambda edge, node: compute_orientation(
            start[edge], end[edge], edges.points[node]
        ),
    )
    active, incoming = splits.crossers
    points = np.concatenate(
        [
            edges.points,
            intersect_lines(start[active], end[active], start[incoming], end[incoming]),
        ]
    )
    group = np.concatenate([edges.group, edges.group[edges.a[active]]])
    split_points = points[splits.point]
    y_sign = np.where(end.imag < start.imag, -1, 1)
    split_order = np.lexsort(
        (split_points.imag * y_sign[splits.edge], split_points.real, splits.edge)
    )
    node, unique_idx = assign_node_ids(points, group)
    return split_edges(
        edges, splits, split_order, node, points[unique_idx], group[unique_idx]
    )


def split_edges(
    edges: Edges,
    splits: EdgeSplits,
    split_order: np.ndarray,
    node: np.ndarray,
    *node_attrs: np.ndarray,
) -> Segments:
    """Apply ``splits`` along the edges in ``split_order``.

    ``node`` maps each point to its node id, and ``node_attrs`` holds the node positions and groups.
    """
    n_edges = len(edges.a)
    edge = np.concatenate(
        [np.arange(n_edges), splits.edge[split_order], np.arange(n_edges)]
    )
    order = np.argsort(edge, kind="stable")
    edge = edge[order]
    endpoints = node[
        np.concatenate([edges.a, splits.point[split_order], edges.b])[order]
    ]
    cumulative_delta = np.cumsum(np.pad(splits.step[split_order], n_edges)[order])
    below = (
        splits.start_cover[edge]
        + cumulative_delta
        - cumulative_delta[mark_run_starts(edge)][edge]
    )

    starts = np.flatnonzero((edge[:-1] == edge[1:]) & (endpoints[:-1] != endpoints[1:]))
    edge, below = edge[starts], below[starts]
    return Segments(
        *node_attrs,
        endpoints[starts],
        endpoints[starts + 1],
        edge,
        splits.line[edge],
        below,
        below + edges.weight[edge],
    )


class SlabIndex:
    """Spatial index of edges by horizontal slab, which limits candidate pairs to edges that are close on both axes."""

    def __init__(self, edges: Edges):
        self.edges = edges
        start_y = edges.points.imag[edges.a]
        end_y = edges.points.imag[edges.b]
        self.bottom = np.minimum(start_y, end_y)
        self.top = np.maximum(start_y, end_y)
        self._rises = start_y < end_y
        self._first, last_slab = self._reach()
        edge, slab = expand_ranges(self._first, last_slab - self._first + 1)
        order = np.argsort(slab, kind="stable")
        self._edge, self._slab = edge[order], slab[order]
        start_keys, end_keys = (
            self._place(self._slab, node[self._edge]) for node in (edges.a, edges.b)
        )
        self._n_followers = np.searchsorted(start_keys, end_keys) - np.arange(
            1, len(start_keys) + 1
        )

    def possible_crossings(self) -> np.ndarray:
        """Return a per-edge upper bound on the ``pairs`` in which it comes first, without enumerating them."""
        return np.bincount(self._edge, self._n_followers, len(self.edges.a))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of distinct edge pairs that share a slab, where the second starts while the first is active."""
        is_first_slab = self._slab == self._first[self._edge]
        for batch in iter_bounded_slices(self._n_followers, _PAIRS_PER_BATCH):
            first, second = expand_ranges(
                np.arange(batch.start, batch.stop) + 1, self._n_followers[batch]
            )
            is_first_match = is_first_slab[batch][first] | is_first_slab[second]
            yield self._edge[batch][first[is_first_match]], self._edge[
                second[is_first_match]
            ]

    def cover_from_lower_slabs(self) -> np.ndarray:
        """Return, per edge, the total weight of edges that pass under its start and end below its lowest slab.

        Because rings are closed, this equals the weight that crosses the slab's lower boundary downwards before that
        point, minus the weight that crosses it upwards.
        """
        edge, slab = (
            values[self._slab > self._first[self._edge]]
            for values in (self._edge, self._slab)
        )
        is_upward = self._rises[edge]
        weight = self.edges.weight[edge]
        bottom_keys = self._place(
            slab, np.where(is_upward, self.edges.a[edge], self.edges.b[edge])
        )
        order = np.argsort(bottom_keys)
        net_downward_weight = counts_to_offsets(
            np.where(is_upward, -weight, weight)[order]
        )
        return net_downward_weight[
            np.searchsorted(bottom_keys[order], self._place(self._first, self.edges.a))
        ]

    def _place(self, slab: np.ndarray, node: np.ndarray) -> np.ndarray:
        return slab * len(self.edges.points) + node

    def _reach(self) -> np.ndarray:
        """Return the lowest and highest slab of each edge."""
        a, n_edges = self.edges.a, len(self.edges.a)
        if (
            np.searchsorted(a, self.edges.b).sum() - n_edges * (n_edges + 1) // 2
            <= _FEW_PAIRS * n_edges
        ):
            return np.zeros((2, n_edges), np.int64)
        starts = np.flatnonzero(mark_run_starts(self.edges.group[a]))
        sizes = np.diff(starts, append=n_edges)
        with np.errstate(all="ignore"):
            y_min = np.repeat(np.minimum.reduceat(self.bottom, starts), sizes)
            slab_height = np.repeat(
                _EDGES_PER_SLAB
                * np.add.reduceat(self.top - self.bottom, starts)
                / sizes,
                sizes,
            )
            slabs = np.nan_to_num(
                (np.stack([self.bottom, self.top]) - y_min) / slab_height
            )
        return slabs.clip(max=_MAX_SLABS).astype(np.int64)


def sweep(
    slab_index: SlabIndex, orientation: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> EdgeSplits:
    """Find edge intersections. The only predicate needed is ``orientation``: which side of an edge a node lies on."""
    a = slab_index.edges.a
    b = slab_index.edges.b
    weight = slab_index.edges.weight
    n_points = len(slab_index.edges.points)
    bottom = slab_index.bottom
    top = slab_index.top
    coverage = slab_index.cover_from_lower_slabs()
    line = np.arange(len(a))
    splits = [(a[:0], a[:0], weight[:0])]
    crossing_pairs = [np.empty((2, 0), np.int64)]
    for active, incoming in slab_index.pairs():
        is_fully_below = top[active] < bottom[incoming]
        np.add.at(coverage, incoming, weight[active] * is_fully_below)
        y_overlaps = np.flatnonzero(~is_fully_below & (bottom[active] <= top[incoming]))
        active = active[y_overlaps]
        incoming = incoming[y_overlaps]

        start_side = orientation(active, a[incoming])
        end_side = orientation(active, b[incoming])
        is_above = (start_side > 0) | ((start_side == 0) & (end_side >= 0))
        np.add.at(coverage, incoming, weight[active] * is_above)
        np.add.at(
            coverage,
            active,
            weight[incoming] * (~is_above & (a[active] == a[incoming])),
        )
        collinear = (start_side == 0) & (end_side == 0)
        np.minimum.at(line, incoming[collinear], active[collinear])

        candidates = np.flatnonzero(
            collinear
            | (
                (start_side != end_side)
                & (a[active] != a[incoming])
                & (b[active] != b[incoming])
            )
        )
        active = active[candidates]
        incoming = incoming[candidates]
        start_side = start_side[candidates]
        end_side = end_side[candidates]
        is_above = is_above[candidates]
        active_start_side = orientation(incoming, a[active])
        active_end_side = orientation(incoming, b[active])
        for touches, edge, point, delta in (
            (
                (start_side == 0) & (a[active] < a[incoming]),
                active,
                a[incoming],
                weight[incoming] * (end_side < 0),
            ),
            (
                (end_side == 0) & (b[incoming] < b[active]),
                active,
                b[incoming],
                -weight[incoming] * (start_side < 0),
            ),
            (
                (active_end_side == 0) & (b[active] < b[incoming]),
                incoming,
                b[active],
                -weight[active] * is_above,
            ),
        ):
            splits.append((edge[touches], point[touches], delta[touches]))
        crosses = (start_side * end_side < 0) & (
            active_start_side * active_end_side < 0
        )
        active = active[crosses]
        incoming = incoming[crosses]
        crossing_sign = start_side[crosses]
        point = n_points + np.arange(len(active))
        n_points = n_points + len(active)
        crossing_pairs.append(np.stack([active, incoming]))
        splits += [
            (active, point, weight[incoming] * crossing_sign),
            (incoming, point, -weight[active] * crossing_sign),
        ]
    return EdgeSplits(
        find_roots(line),
        coverage,
        np.hstack(crossing_pairs),
        *map(np.concatenate, zip(*splits)),
    )
