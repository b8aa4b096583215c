"""Spatial relations between polygons and geometry validity checks, computed from split edges."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from demarc.kernels.edges import (
    Edges,
    Segments,
    compute_interior_side,
    unpack_layer_coverage,
    build_ring_edges,
    split,
)
from demarc.kernels.exact import compute_signed_areas
from demarc.kernels.links import find_connected_components
from demarc.kernels.outlines import CoveragePredicate, select_boundary_segments
from demarc.kernels.ragged import Paths, filter_points, offsets_to_parent_indices


class LayerRelation(NamedTuple):
    """The spatial relation between the two layers of each group.

    ``touch`` is true if they share any point, ``adjoin`` if they share more than isolated points, and ``clash`` if
    they overlap or one has a vertex on their shared boundary that the other lacks.
    """

    touch: np.ndarray
    adjoin: np.ndarray
    clash: np.ndarray
    common_area: np.ndarray


def relate_layers(
    edges: Edges, in_both: CoveragePredicate, origin: np.ndarray
) -> LayerRelation:
    """Compute the relation between each group's two layers. ``origin`` is a nearby reference point for its area."""
    segments, n_groups = split(edges), len(origin)
    group = segments.group[segments.a]
    in_first, in_second = (
        coverage != 0
        for coverage in unpack_layer_coverage(segments.above - segments.below)
    )

    def mark_groups(groups: np.ndarray) -> np.ndarray:
        return np.bincount(groups, minlength=n_groups) > 0

    def mark_nodes(in_layer: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                np.append(segments.a[in_layer], segments.b[in_layer]),
                minlength=len(segments.points),
            )
            > 0
        )

    is_shared_node = mark_nodes(in_first) & mark_nodes(in_second)
    segment_key = segments.a * len(segments.points) + segments.b
    is_candidate = (
        is_shared_node[segments.a]
        & is_shared_node[segments.b]
        & (in_first != in_second)
    )
    is_shared_segment = in_first & in_second
    is_shared_segment[is_candidate & in_first] = np.isin(
        segment_key[is_candidate & in_first], segment_key[is_candidate & in_second]
    )
    split_idx = np.flatnonzero(segments.edge[1:] == segments.edge[:-1])

    boundary, is_forward = select_boundary_segments(segments, in_both)
    a, b = (
        segments.points[endpoint[boundary]] - origin[group[boundary]]
        for endpoint in (segments.a, segments.b)
    )
    area = np.bincount(
        group[boundary],
        np.where(is_forward, 0.5, -0.5) * (a.real * b.imag - a.imag * b.real),
        n_groups,
    )
    has_overlap = mark_groups(group[boundary])
    return LayerRelation(
        has_overlap | mark_groups(segments.group[is_shared_node]),
        has_overlap | mark_groups(group[is_shared_segment]),
        has_overlap
        | mark_groups(group[split_idx][is_shared_node[segments.b[split_idx]]]),
        area.astype(float),
    )


def check_ogc_validity(
    rings: Paths, polygon: np.ndarray, geometry: np.ndarray, n_geometries: int
) -> np.ndarray:
    """Return whether each geometry is a valid OGC multipolygon.

    ``rings`` must be closed and finite. ``polygon`` and ``geometry`` hold the parent indices of each ring.
    """
    area = compute_signed_areas(rings)
    interior_side = compute_interior_side(area, polygon)
    invalid_rings = [np.flatnonzero(area == 0)]

    edges = build_ring_edges(rings, polygon, interior_side)
    segments = split(edges)
    invalid_rings += [
        edges.ring[_find_invalid_edges(segments)],
        _find_invalid_touching_rings(
            segments, edges.ring[segments.edge], len(interior_side)
        ),
    ]

    is_multipart = np.isin(
        geometry,
        geometry[1:][(geometry[1:] == geometry[:-1]) & (polygon[1:] != polygon[:-1])],
    )
    edges = build_ring_edges(
        filter_points(rings, is_multipart[offsets_to_parent_indices(rings.offsets)]),
        geometry,
        interior_side,
    )
    invalid_rings.append(edges.ring[_find_invalid_edges(split(edges))])
    return (
        np.bincount(geometry[np.concatenate(invalid_rings)], minlength=n_geometries)
        == 0
    )


def _find_invalid_edges(segments: Segments) -> np.ndarray:
    """Return edges that overlap another edge, or that do not separate coverage 1 from coverage 0."""
    return segments.edge[
        (segments.line != segments.edge) | (segments.below + segments.above != 1)
    ]


def _find_invalid_touching_rings(
    segments: Segments, ring: np.ndarray, n_rings: int
) -> np.ndarray:
    """Return rings that touch themselves, or that touch others in a cycle and disconnect their polygon's interior."""
    node = np.append(segments.a, segments.b)
    ring = np.tile(ring, 2)
    is_touch_node = np.bincount(node)[node] > 2
    node_ring_keys, degree = np.unique(
        node[is_touch_node] * n_rings + ring[is_touch_node], return_counts=True
    )
    node, ring = np.divmod(node_ring_keys, max(n_rings, 1))
    touch_nodes, touch_idx = np.unique(node, return_inverse=True)
    component = find_connected_components(
        n_rings + len(touch_nodes), ring, n_rings + touch_idx
    )
    has_cycle = np.bincount(component[ring], minlength=len(component)) >= np.bincount(
        component, minlength=len(component)
    )
    return ring[(degree > 2) | has_cycle[component[ring]]]
