"""Build outlines from split edges: trace them per tile, join them across tiles and assemble the rings into polygons.

Outlines keep the region on their left, so shells run counter-clockwise and holes clockwise. An outline that leaves
its tile is not clipped, because a computed intersection would lie slightly off the edge and create spurious slivers.
It ends at its last vertex inside the tile and records the input edges on which it enters and exits.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from demarc.kernels.edges import (
    Segments,
    SlabIndex,
    unpack_layer_coverage,
    assign_node_ids,
    split,
)
from demarc.kernels.exact import compute_orientation, compute_signed_areas
from demarc.kernels.links import order_by_successor
from demarc.kernels.ragged import (
    Paths,
    argmax_per_group,
    iter_bounded_slices,
    find_edge_starts,
    expand_ranges,
    filter_points,
    nest,
    counts_to_offsets,
    offsets_to_parent_indices,
    mark_run_starts,
    take_paths,
    write_paths,
)

CoveragePredicate = Callable[[np.ndarray], np.ndarray]
_PROBES_PER_BATCH = 1 << 20


class Rings(NamedTuple):
    """Closed simple rings. The area of a hole is negative."""

    paths: Paths
    group: np.ndarray
    area: np.ndarray
    length: np.ndarray


class OpenChains(NamedTuple):
    """Unclosed outlines. Each row of ``ends`` holds the endpoints of the entry edge, then those of the exit edge."""

    paths: Paths
    group: np.ndarray
    ends: np.ndarray


class Outline(NamedTuple):
    """Unordered segments from node ``tail`` to node ``head``, on the input edges from ``source`` to ``target``.

    ``points`` and ``group`` describe the nodes.
    """

    points: np.ndarray
    group: np.ndarray
    tail: np.ndarray
    head: np.ndarray
    source: np.ndarray
    target: np.ndarray

    def beside(self, other: Outline) -> Outline:
        """Concatenate two outlines, which must belong to different groups."""
        reindexed = other._replace(
            tail=other.tail + len(self.points), head=other.head + len(self.points)
        )
        return Outline(*map(np.concatenate, zip(self, reindexed)))


def select_boundary_segments(
    segments: Segments, is_inside: CoveragePredicate
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the segments with the region on exactly one side, and whether that side is above.

    Among coincident segments, select the lowest that bounds the first layer, or failing that the second. A tree merge
    selects the same edge, so tiles merged with different strategies agree on where outlines exit them.
    """
    delta = is_inside(segments.above).astype(np.int64) - is_inside(segments.below)
    coincident = np.flatnonzero(
        np.isin(segments.line, segments.line[segments.line != segments.edge])
    )
    coincident = coincident[
        np.lexsort((segments.a[coincident], segments.line[coincident]))
    ]
    is_run_start = mark_run_starts(segments.line[coincident], segments.a[coincident])
    run_starts = np.flatnonzero(is_run_start)
    run_id = np.cumsum(is_run_start) - 1
    priority = np.zeros(len(coincident))
    for layer_priority, below, above in zip(
        (2, 1),
        unpack_layer_coverage(segments.below[coincident]),
        unpack_layer_coverage(segments.above[coincident]),
    ):
        is_layer_boundary = (
            np.add.reduceat((above > 0).astype(np.int64) - (below > 0), run_starts) != 0
        )
        priority = np.maximum(
            priority, layer_priority * (is_layer_boundary[run_id] & (above != below))
        )
    net_delta = np.add.reduceat(delta[coincident], run_starts)
    delta[coincident] = 0
    delta[coincident[argmax_per_group(run_id, priority)]] = net_delta
    boundary = np.flatnonzero(delta)
    return boundary, delta[boundary] > 0


def compute_outline_by_sweep(slabs: SlabIndex, is_inside: CoveragePredicate) -> Outline:
    """Compute the outline of each group's region in a single sweep over all its edges."""
    edges = slabs.edges
    segments = split(slabs.edges, slabs)
    boundary, is_forward = select_boundary_segments(segments, is_inside)
    edge = segments.edge[boundary]
    source, target = _orient_edges(
        edges.points[edges.a[edge]], edges.points[edges.b[edge]], is_forward
    )
    return Outline(
        segments.points,
        segments.group,
        *_orient_edges(segments.a[boundary], segments.b[boundary], is_forward),
        source,
        target,
    )


def nodes_in_tile(
    outline: Outline, tile_min: np.ndarray, tile_max: np.ndarray
) -> np.ndarray:
    """Return whether each node lies in its group's half-open tile ``[tile_min, tile_max)``."""
    from_min = outline.points - tile_min[outline.group]
    from_max = outline.points - tile_max[outline.group]
    return (
        (from_min.real >= 0)
        & (from_min.imag >= 0)
        & (from_max.real < 0)
        & (from_max.imag < 0)
    )


def trace_tile_outline(
    outline: Outline, tile_min: np.ndarray, tile_max: np.ndarray
) -> tuple[Rings, OpenChains]:
    """Trace each group's outline within its half-open tile ``[tile_min, tile_max)``."""
    points, group, tail, head, source, target = outline
    successor = _find_sharpest_left_turns(tail, head, target - source)

    # Each segment that ends in the tile represents its head vertex.
    ends_in_tile = nodes_in_tile(outline, tile_min, tile_max)[head]
    incoming = np.flatnonzero(ends_in_tile)
    outgoing = successor[incoming]
    order, offsets, is_closed = order_by_successor(
        np.where(ends_in_tile[outgoing], np.cumsum(ends_in_tile)[outgoing] - 1, -1)
    )
    first = incoming[order[offsets[:-1]]]
    last = outgoing[order[offsets[1:] - 1]]
    endpoints = np.column_stack(
        [source[first], target[first], source[last], target[last]]
    )
    paths = Paths(points[head[incoming[order]]], offsets)
    return _split_rings_and_chains(
        OpenChains(paths, group[head[first]], endpoints), is_closed
    )


def trace_full_outline(outline: Outline) -> Rings:
    """Trace the whole outline by calling ``trace_tile_outline`` with unbounded tiles."""
    infinite_bound = np.full(outline.group.max(initial=0) + 1, complex(np.inf, np.inf))
    return trace_tile_outline(outline, -infinite_bound, infinite_bound)[0]


def join(chains: OpenChains) -> tuple[Rings, OpenChains]:
    """Connect each chain to the next chain that enters along its exit edge."""
    (points, offsets), n_chains = chains.paths, len(chains.group)
    group = np.tile(chains.group, 2)
    source, target = np.concatenate([chains.ends[:, :2], chains.ends[:, 2:]]).T
    position = points[np.concatenate([offsets[:-1], offsets[1:] - 1])]
    direction = target - source
    edge_order = np.lexsort(
        (
            position.imag * np.sign(direction.imag),
            position.real * np.sign(direction.real),
            target,
            source,
            group,
        )
    )
    same_edge = ~mark_run_starts(
        group[edge_order], source[edge_order], target[edge_order]
    )[1:]
    is_match = same_edge & (edge_order[:-1] >= n_chains) & (edge_order[1:] < n_chains)
    successor = np.full(n_chains, -1)
    successor[edge_order[:-1][is_match] - n_chains] = edge_order[1:][is_match]

    order, starts, is_closed = order_by_successor(successor)
    first = order[starts[:-1]]
    last = order[starts[1:] - 1]
    ordered_paths = take_paths(chains.paths, order)
    endpoints = np.hstack([chains.ends[first, :2], chains.ends[last, 2:]])
    return _split_rings_and_chains(
        OpenChains(
            Paths(ordered_paths.points, ordered_paths.offsets[starts]),
            chains.group[first],
            endpoints,
        ),
        is_closed,
    )


def assemble_geometries(
    rings: Paths, group: np.ndarray, area: np.ndarray, n_groups: int
) -> pa.Array:
    """Build one geometry per group: its shells in the given order, each followed by its holes.

    ``group`` must be sorted in ascending order. A hole with no enclosing shell is treated as a shell.
    """
    shell = find_enclosing_shells(rings, group, area)
    shell = np.where(shell < 0, np.arange(len(shell)), shell)
    is_shell = shell == np.arange(len(shell))
    order = np.lexsort((~is_shell, shell))
    polygons = nest(
        write_paths(take_paths(rings, order)),
        np.append(np.flatnonzero(is_shell[order]), len(order)),
    )
    return nest(
        polygons, counts_to_offsets(np.bincount(group[is_shell], minlength=n_groups))
    )


def find_enclosing_shells(
    rings: Paths, group: np.ndarray, area: np.ndarray
) -> np.ndarray:
    """Map each hole (negative ``area``) to its group's smallest enclosing shell, or -1. Shells map to themselves."""
    is_hole = area < 0
    enclosing_shell = np.where(is_hole, -1, np.arange(len(area)))
    if not is_hole.any():
        return enclosing_shell
    group_has_holes = np.isin(group, group[is_hole])
    rings = filter_points(
        rings, group_has_holes[offsets_to_parent_indices(rings.offsets)]
    )
    node, first_idx = assign_node_ids(
        rings.points, group[offsets_to_parent_indices(rings.offsets)]
    )
    points = rings.points[first_idx]
    edge_starts, ring = find_edge_starts(rings)
    a = np.minimum(node[edge_starts], node[edge_starts + 1])
    b = np.maximum(node[edge_starts], node[edge_starts + 1])

    # Cast a ray down from the start of one edge of each hole; it crosses an enclosing shell an odd number of times.
    probes = np.flatnonzero(mark_run_starts(ring) & is_hole[ring])
    probes = probes[np.argsort(a[probes])]
    shell_edges = np.flatnonzero(~is_hole[ring])
    probe_start = np.searchsorted(a[probes], a[shell_edges])
    probe_stop = np.searchsorted(a[probes], b[shell_edges])
    odd_pairs = np.empty(0, np.int64)
    for batch in iter_bounded_slices(probe_stop - probe_start, _PROBES_PER_BATCH):
        edge, probe = expand_ranges(
            probe_start[batch], (probe_stop - probe_start)[batch]
        )
        edge, probe = shell_edges[batch][edge], probes[probe]
        start_side, end_side = (
            compute_orientation(
                points[a[edge]], points[b[edge]], points[endpoint[probe]]
            )
            for endpoint in (a, b)
        )
        is_hit = (start_side > 0) | ((start_side == 0) & (end_side > 0))
        pairs, hit_counts = np.unique(
            np.append(odd_pairs, ring[probe[is_hit]] * len(area) + ring[edge[is_hit]]),
            return_counts=True,
        )
        odd_pairs = pairs[hit_counts % 2 == 1]
    hole, shell = np.divmod(odd_pairs, len(area))
    smallest = argmax_per_group(hole, -area[shell])
    enclosing_shell[hole[smallest]] = shell[smallest]
    return enclosing_shell


def lengths(paths: Paths) -> np.ndarray:
    edge_starts, path = find_edge_starts(paths)
    edge_lengths = np.abs(paths.points[edge_starts + 1] - paths.points[edge_starts])
    return np.bincount(path, edge_lengths, len(paths.offsets) - 1).astype(float)


def _orient_edges(
    a: np.ndarray, b: np.ndarray, is_forward: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.where(is_forward, a, b), np.where(is_forward, b, a)


def _find_sharpest_left_turns(
    tail: np.ndarray, head: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    """Return the successor of each segment. Turning left separates parts that touch at a point."""
    n_nodes = tail.max(initial=-1) + 1
    outgoing_by_node = np.empty(n_nodes, np.int64)
    outgoing_by_node[tail] = np.arange(len(tail))
    successor = outgoing_by_node[head]

    is_junction = np.bincount(tail, minlength=n_nodes) > 1
    incoming = np.flatnonzero(is_junction[head])
    outgoing = np.flatnonzero(is_junction[tail])
    # Subtracting from zero avoids a negative zero, which would give the negative x direction an angle of -pi, not pi.
    in_angle = np.angle(0 - direction[incoming])
    out_angle = np.angle(direction[outgoing] + 0)
    in_order = np.lexsort((in_angle, head[incoming]))
    out_order = np.lexsort((out_angle, tail[outgoing]))
    starts = np.flatnonzero(mark_run_starts(head[incoming[in_order]]))
    degree = np.diff(starts, append=len(incoming))
    junction, angle_rank = expand_ranges(np.zeros_like(starts), degree)
    shift = in_angle[in_order[starts]] < out_angle[out_order[starts]]
    successor[incoming[in_order]] = outgoing[
        out_order[starts[junction] + (angle_rank - shift[junction]) % degree[junction]]
    ]
    return successor


def _split_rings_and_chains(
    chains: OpenChains, is_closed: np.ndarray
) -> tuple[Rings, OpenChains]:
    open_chains = OpenChains(
        take_paths(chains.paths, ~is_closed),
        chains.group[~is_closed],
        chains.ends[~is_closed],
    )
    return (
        _build_simple_rings(
            take_paths(chains.paths, is_closed), chains.group[is_closed]
        ),
        open_chains,
    )


def _build_simple_rings(cycles: Paths, group: np.ndarray) -> Rings:
    """Split cycles at repeated vertices, rotate each ring to start at its minimum vertex and close it."""
    cycle = offsets_to_parent_indices(cycles.offsets)
    node, _ = assign_node_ids(cycles.points, cycle)
    ring = cycle.copy()
    next_ring = len(group)
    last_seen = {}
    for position in np.flatnonzero(np.bincount(node)[node] > 1).tolist():
        previous = last_seen.get(node[position])
        if previous is not None and ring[previous] == cycle[position]:
            loop = ring[previous:position]
            loop[loop == cycle[position]] = next_ring
            next_ring += 1
        last_seen[node[position]] = position

    order = np.argsort(ring, kind="stable")
    starts = np.flatnonzero(mark_run_starts(ring[order]))
    sizes = np.diff(starts, append=len(order))
    ring_idx, vertex_idx = expand_ranges(
        argmax_per_group(ring[order], -node[order]) - starts, sizes + 1
    )
    # Adding zero removes negative zeros, which would otherwise depend on the order of the input.
    paths = Paths(
        cycles.points[order[starts[ring_idx] + vertex_idx % sizes[ring_idx]]] + 0,
        counts_to_offsets(sizes + 1),
    )
    area = compute_signed_areas(paths)
    paths = take_paths(paths, area != 0)
    return Rings(
        paths, group[cycle[order[starts]]][area != 0], area[area != 0], lengths(paths)
    )
