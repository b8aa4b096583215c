"""Point-to-edge distance kernels for poles of inaccessibility and boundary simplification."""

from __future__ import annotations

import numpy as np

from demarc.kernels.ragged import (
    Paths,
    argmax_per_group,
    iter_bounded_slices,
    find_edge_starts,
    expand_ranges,
    counts_to_offsets,
    offsets_to_parent_indices,
)

_QUADRANTS = np.array([-1 - 1j, -1 + 1j, 1 - 1j, 1 + 1j])
_PAIRS_PER_BATCH = 1 << 15


def offset_from_edge(point: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the vector to ``point`` from the nearest point on the edge from ``a`` to ``b``."""
    direction = b - a
    length_sq = direction.real**2 + direction.imag**2
    fraction = ((point - a) * direction.conj()).real / np.where(
        length_sq > 0, length_sq, 1
    )
    return np.where(
        fraction >= 1, point - b, point - a - np.maximum(fraction, 0) * direction
    )


def find_poles_of_inaccessibility(
    boundary: Paths,
    group: np.ndarray,
    centre: np.ndarray,
    half_size: np.ndarray,
    min_clearance: np.ndarray,
    quality: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's approximate pole of inaccessibility within its square cell, and its boundary distance.

    Uses a quadtree search. A cell is subdivided while it could contain a point that reaches ``min_clearance`` and
    improves on the current best by more than ``quality`` allows. Child cells inherit only the edges that could be
    nearest to a point in the parent cell.
    """
    edge_starts, path = find_edge_starts(boundary)
    a = boundary.points[edge_starts]
    b = boundary.points[edge_starts + 1]
    midpoint = (a + b) / 2
    rotation = (b - a).conj() / np.abs(b - a)
    half_length = np.abs(b - a) / 2
    epsilon = 1e-14 * np.abs(a).max()
    best_point = centre.copy()
    best_clearance = np.zeros(len(centre))
    counts = np.bincount(group[path], minlength=len(centre))
    stack = [
        (
            np.arange(len(centre)),
            centre,
            half_size,
            counts_to_offsets(counts)[:-1],
            counts,
            np.arange(len(a)),
        )
    ]
    while stack:
        cell_group, centre, half_size, offsets, counts, edges = stack.pop()
        cell, edge_pos = expand_ranges(offsets, counts)
        edge = edges[edge_pos]
        # In edge-local coordinates the origin is the midpoint, the edge lies on the real axis and the interior is above.
        local_point = (centre[cell] - midpoint[edge]) * rotation[edge]
        distance_sq = (
            np.maximum(np.abs(local_point.real) - half_length[edge], 0) ** 2
            + local_point.imag**2
        )
        min_distance = np.sqrt(
            np.minimum.reduceat(distance_sq, counts_to_offsets(counts)[:-1])
        )
        # When a vertex is nearest, the tied edge with the largest perpendicular offset determines the sign.
        tied = np.flatnonzero(distance_sq <= ((min_distance + epsilon) ** 2)[cell])
        normal_offset = local_point.imag[tied]
        clearance = min_distance * np.sign(
            normal_offset[argmax_per_group(cell[tied], np.abs(normal_offset))]
        )

        best_cell = argmax_per_group(cell_group, clearance)
        best_cell = best_cell[
            clearance[best_cell] > best_clearance[cell_group[best_cell]]
        ]
        best_clearance[cell_group[best_cell]], best_point[cell_group[best_cell]] = (
            clearance[best_cell],
            centre[best_cell],
        )

        radius = half_size * np.sqrt(2) + epsilon
        should_split = (quality * (clearance + radius) > best_clearance[cell_group]) & (
            clearance + radius >= min_clearance[cell_group]
        )
        should_split &= half_size > epsilon
        candidates = np.flatnonzero(
            distance_sq
            <= np.where(should_split, (min_distance + 2 * radius) ** 2, -1)[cell]
        )
        counts = np.bincount(cell[candidates], minlength=len(cell_group))
        edges = edge[candidates]
        parent = np.repeat(np.flatnonzero(should_split), 4)
        child_centre = (
            centre[parent] + np.resize(_QUADRANTS, len(parent)) * half_size[parent] / 2
        )
        children = (
            cell_group[parent],
            child_centre,
            half_size[parent] / 2,
            counts_to_offsets(counts)[parent],
            counts[parent],
        )
        for batch in iter_bounded_slices(counts[parent], _PAIRS_PER_BATCH):
            stack.append((*(values[batch] for values in children), edges))
    return best_point, best_clearance


def compute_vertex_tolerances(
    rings: Paths, rank: np.ndarray, is_pinned: np.ndarray
) -> np.ndarray:
    """Return the tolerance below which Douglas-Peucker (1973) keeps each vertex, or infinity for pinned vertices.

    Each ring must omit its closing vertex and have at least one pinned vertex. ``rank`` orders vertices by position
    and breaks all ties, so a chain between two pinned vertices gets the same tolerances in any ring or direction.
    """
    ring = offsets_to_parent_indices(rings.offsets)
    tolerance = np.where(is_pinned, np.inf, 0.0)
    pins, pending = np.flatnonzero(is_pinned), np.flatnonzero(~is_pinned)
    pin_start, pin_stop = (
        np.searchsorted(pins, rings.offsets)[ring[pending] + shift] for shift in (0, 1)
    )
    next_pin = np.searchsorted(pins, pending)
    chain_start = pins[np.where(next_pin == pin_start, pin_stop, next_pin) - 1]
    chain_end = pins[np.where(next_pin == pin_stop, pin_start, next_pin)]
    order = np.lexsort((pending < chain_start, chain_start))
    pending, chain_start, chain_end = (
        pending[order],
        chain_start[order],
        chain_end[order],
    )

    while len(pending):
        ascending = rank[chain_start] < rank[chain_end]
        a, b = (
            rings.points[np.where(ascending, *ends)]
            for ends in ((chain_start, chain_end), (chain_end, chain_start))
        )
        deviation = np.abs(offset_from_edge(rings.points[pending], a, b))
        chain = np.cumsum(np.diff(chain_start, prepend=chain_start[0]) != 0)
        max_deviation = deviation[argmax_per_group(chain, deviation)]
        pivot = argmax_per_group(
            chain, np.where(deviation == max_deviation[chain], rank[pending], -1)
        )
        tolerance[pending[pivot]] = np.minimum(
            max_deviation,
            np.minimum(tolerance[chain_start[pivot]], tolerance[chain_end[pivot]]),
        )
        pivot_offset = np.arange(len(pending)) - pivot[chain]
        chain_start = np.where(pivot_offset > 0, pending[pivot][chain], chain_start)
        chain_end = np.where(pivot_offset < 0, pending[pivot][chain], chain_end)
        unresolved = (pivot_offset != 0) & (max_deviation[chain] > 0)
        pending, chain_start, chain_end = (
            pending[unresolved],
            chain_start[unresolved],
            chain_end[unresolved],
        )
    return tolerance
