"""Compute the Voronoi cells of the sites around one tile by repeatedly clipping the tile against bisectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from demarc.kernels.exact import intersect_bisectors
from demarc.kernels.ragged import (
    Paths,
    expand_ranges,
    counts_to_offsets,
    mark_run_starts,
)

_CORNERS = np.array([0, 1, 1 + 1j, 1j])
_OUTWARD_NORMALS = np.array([-1j, 1, 1j, -1])
_DISTANCES_PER_BATCH = 1 << 21
_TESTS_PER_BATCH = 1 << 13
# To absorb floating-point error, a corner is clipped only if it lies this fraction of the tile size past a bisector.
_TOLERANCE = 1e-13


class _Corners(NamedTuple):
    """Cell corners, counter-clockwise per ``site``. ``rival`` is the neighbour across each corner's outgoing edge.

    ``rival`` values -4 to -1 denote the sides of the tile.
    """

    site: np.ndarray
    point: np.ndarray
    rival: np.ndarray

    def take(self, indexer: np.ndarray) -> _Corners:
        return _Corners(*(values[indexer] for values in self))


def find_border_sites(sites: np.ndarray, origin: complex, size: float) -> np.ndarray:
    """Return the indices of sites nearest to some point on a tile's border. No other site's cell crosses the border."""
    sites_per_side = []
    for corner, normal in zip(_CORNERS, _OUTWARD_NORMALS):
        local_coords = (sites - origin - corner * size) / (1j * normal)
        candidates = np.lexsort((np.abs(local_coords.imag), local_coords.real))
        candidates = candidates[mark_run_starts(local_coords.real[candidates])]
        while True:
            x = local_coords.real[candidates]
            y = local_coords.imag[candidates]
            breaks = (x[:-1] + x[1:]) / 2 + np.diff(y) * (y[:-1] + y[1:]) / (
                2 * np.diff(x)
            )
            is_valid = (
                np.append(0, np.maximum(breaks, 0))
                <= np.append(np.minimum(breaks, size), size) + 1e-9 * size
            )
            if is_valid.all():
                break
            candidates = candidates[is_valid]
        sites_per_side.append(candidates)
    return np.unique(np.concatenate(sites_per_side))


def compute_voronoi_cells(
    sites: np.ndarray, origin: complex, size: float
) -> tuple[Paths, np.ndarray]:
    """Return the closed, counter-clockwise cells of distinct ``sites`` within a tile, and each cell's site index.

    Corners are recomputed exactly from the sites that define them, so adjacent cells share identical vertices, even
    across tiles.
    """
    step = max(_DISTANCES_PER_BATCH // len(sites), 1)
    batches = (
        np.arange(start, min(start + step, len(sites)))
        for start in range(0, len(sites), step)
    )
    clipped = [
        corners
        for batch in batches
        for corners in _clip_cells_by_neighbours(sites - origin, batch, size)
    ]
    site, _, neighbour = map(np.concatenate, zip(*clipped))
    next_idx = _next_corner_indices(site)

    # Represent each side of the tile as the bisector of two points reflected across it.
    sides = origin + _CORNERS * size
    far = np.append(sites, sides + _OUTWARD_NORMALS * size)[neighbour]
    near = np.append(sites, sides - _OUTWARD_NORMALS * size)[
        np.where(neighbour < 0, neighbour, site)
    ]
    site_triples = np.sort([site, neighbour, neighbour[next_idx]], axis=0) + 4
    corner_keys = np.ravel_multi_index(site_triples, [len(sites) + 4] * 3)
    _, first, inverse = np.unique(corner_keys, return_index=True, return_inverse=True)
    points = intersect_bisectors(
        near[first], far[first], near[next_idx[first]], far[next_idx[first]]
    )[inverse]

    starts = np.flatnonzero(mark_run_starts(site))
    sizes = np.diff(starts, append=len(site))
    cell, position = expand_ranges(np.zeros_like(starts), sizes + 1)
    return (
        Paths(
            points[starts[cell] + position % sizes[cell]], counts_to_offsets(sizes + 1)
        ),
        site[starts],
    )


def _clip_cells_by_neighbours(
    sites: np.ndarray, batch: np.ndarray, size: float
) -> list[_Corners]:
    """Clip each cell by its neighbours, nearest first, until the next is over twice as far as the farthest corner."""
    by_distance = _sort_sites_by_distance(sites, batch)
    n_tested = np.ones(len(sites), np.int64)
    corners = _Corners(
        np.repeat(batch, 4),
        np.tile(_CORNERS * size, len(batch)),
        np.tile(np.arange(-4, 0), len(batch)),
    )
    finished = []
    while len(corners.site):
        is_first = mark_run_starts(corners.site)
        starts = np.flatnonzero(is_first)
        cell = np.cumsum(is_first) - 1
        site = corners.site[starts]
        radial = corners.point - sites[corners.site]
        width = int(np.clip(_TESTS_PER_BATCH // len(cell), 1, len(sites)))
        neighbours = by_distance[
            (site - batch[0])[:, None],
            np.minimum(n_tested[site, None] + np.arange(width), len(sites) - 1),
        ]
        delta = sites[neighbours] - sites[site, None]
        dist = np.abs(delta)
        excess = (
            delta.real[cell] * radial.real[:, None]
            + delta.imag[cell] * radial.imag[:, None]
            - (dist**2 / 2)[cell]
        )
        is_outside = excess > (_TOLERANCE * size * dist)[cell]
        clips = np.logical_or.reduceat(is_outside, starts)
        first_clip = clips.argmax(axis=1)
        is_clipped = clips.any(axis=1)
        n_tested[site] += np.where(is_clipped, first_clip + 1, width)

        out_of_range = dist[:, -1] > 2.001 * np.maximum.reduceat(np.abs(radial), starts)
        done = (~is_clipped & (out_of_range | (n_tested[site] >= len(sites))))[cell]
        finished.append(corners.take(done))
        active = np.flatnonzero(~done)
        col = first_clip[cell[~done]]
        corners = _clip(
            corners.take(active),
            excess[active, col],
            is_outside[active, col],
            neighbours[cell[active], col],
        )
    return finished


def _sort_sites_by_distance(sites: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Sort site indices by distance from each ``batch`` site. For speed, indices are packed into the keys' low bits."""
    keys = sum(
        np.subtract.outer(axis[batch], axis) ** 2
        for axis in np.stack([sites.real, sites.imag])
    ).view(np.int64)
    index_mask = (1 << len(sites).bit_length()) - 1
    keys &= ~index_mask
    keys |= np.arange(len(sites))
    keys.sort()
    return keys & index_mask


def _clip(
    corners: _Corners,
    excess: np.ndarray,
    is_outside: np.ndarray,
    clipping_site: np.ndarray,
) -> _Corners:
    """Drop the corners outside the half-plane and add one wherever an edge crosses the bisector."""
    next_idx = _next_corner_indices(corners.site)
    crosses = is_outside != is_outside[next_idx]
    fraction = np.clip(excess / np.where(crosses, excess - excess[next_idx], 1), 0, 1)
    intersections = _Corners(
        corners.site,
        corners.point + fraction * (corners.point[next_idx] - corners.point),
        np.where(is_outside, corners.rival, clipping_site),
    )
    interleaved = _Corners(
        *(np.column_stack(pair).ravel() for pair in zip(corners, intersections))
    )
    return interleaved.take(np.column_stack([~is_outside, crosses]).ravel())


def _next_corner_indices(site: np.ndarray) -> np.ndarray:
    is_first = mark_run_starts(site)
    next_idx = np.arange(1, len(site) + 1)
    next_idx[np.roll(is_first, -1)] = np.flatnonzero(is_first)
    return next_idx
