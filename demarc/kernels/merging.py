"""Choose a merge strategy for each group: a single sweep over all polygons, or a pairwise tree merge."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from demarc.kernels import mosaics
from demarc.kernels.edges import (
    SECOND_LAYER,
    SlabIndex,
    merge_duplicate_edges,
    read_polygons,
    build_ring_edges,
    trim_rings,
)
from demarc.kernels.mosaics import Mosaics
from demarc.kernels.outlines import Outline, CoveragePredicate, compute_outline_by_sweep
from demarc.kernels.ragged import Paths, offsets_to_parent_indices, take_paths, unnest

# A tree merge breaks even at about this many candidate intersections per edge. Groups this small never need one.
CROSSINGS_PER_EDGE = 24
FEW_POLYGONS = 8


class Members(NamedTuple):
    """The members of a batch of groups, each with its ``group`` and ``weight``.

    A member is either a polygon from ``read_polygons`` or a mosaic that was ``premerged`` from many polygons.
    """

    rings: Paths
    polygon: np.ndarray
    turn: np.ndarray
    premerged: Mosaics
    group: np.ndarray
    weight: np.ndarray

    def trimmed(self, window_min: np.ndarray, window_max: np.ndarray) -> Members:
        """Return the members unchanged within each group's window, with fewer vertices outside it."""
        ring_group = self.group[self.polygon]
        return self._replace(
            rings=trim_rings(self.rings, window_min[ring_group], window_max[ring_group])
        )

    def slabs(self, mask: np.ndarray | None = None) -> SlabIndex:
        """Build the slab index for one sweep over all polygons, or over the members selected by ``mask``."""
        rings, polygon, turn = self[:3] if mask is None else self._polygons(mask)
        return SlabIndex(
            merge_duplicate_edges(
                build_ring_edges(
                    rings, self.group[polygon], turn * self.weight[polygon]
                )
            )
        )

    def merged(self, mask: np.ndarray | None = None) -> Mosaics:
        """Merge all members, or those selected by ``mask``, into one mosaic per group, with their weights as values."""
        mask = np.ones(len(self.group), bool) if mask is None else mask
        premerged = self.premerged.where(mask[self.premerged.group])
        parts = mosaics.concat_mosaics(
            mosaics.polygons_to_mosaics(*self._polygons(mask), self.weight), premerged
        )
        return mosaics.merged(
            parts._replace(group=(np.cumsum(mask) - 1)[parts.group]), self.group[mask]
        )

    def layers(self, mask: np.ndarray) -> list[Mosaics]:
        """Return the per-group union of the members selected by ``mask``, for each of the two layers.

        Only polygons that intersect many others need the tree merge. The rest are combined in a single sweep and
        merged in at the root of the tree.
        """
        unions = []
        for weight in (1, SECOND_LAYER):
            in_layer = mask & (self.weight == weight)
            slabs = self.slabs(in_layer)
            is_sparse = in_layer.copy()
            is_sparse[
                _find_dense_groups(
                    slabs, self.polygon[in_layer[self.polygon]][slabs.edges.ring]
                )
            ] = False
            is_sparse[self.premerged.group] = False
            # An edge shared by several polygons was counted for only one of them, so the rest may still be dense.
            is_sparse &= ~np.isin(self.group, _find_dense_groups(self.slabs(is_sparse)))
            sparse = mosaics.union_by_sweep(self.slabs(is_sparse).edges, weight)
            dense = self.merged(in_layer & ~is_sparse)
            unions.append(
                mosaics.overlay_mosaics(sparse, dense, mosaics.strongest)
                if is_sparse.any()
                else dense
            )
        return unions

    def _polygons(self, mask: np.ndarray) -> tuple[Paths, np.ndarray, np.ndarray]:
        ring_mask = mask[self.polygon]
        return (
            take_paths(self.rings, ring_mask),
            self.polygon[ring_mask],
            self.turn[ring_mask],
        )


def read_members(list_array: pa.Array) -> Members:
    """Read members from one list of structs per group, each with a ``weight`` and a ``polygon`` or ``mosaic``."""
    members, offsets = unnest(list_array)
    blobs = members.field("mosaic") if "mosaic" in members.type.names else pa.nulls(0)
    weight = members.field("weight").to_numpy()
    return Members(
        *read_polygons(members.field("polygon")),
        mosaics.read_mosaics(blobs),
        offsets_to_parent_indices(offsets),
        weight,
    )


def compute_merged_outline(members: Members, rule: CoveragePredicate) -> Outline:
    """Return the outline of the region selected by ``rule``, which must depend only on whether each layer covers it.

    A sweep has to test every pair of edges that may intersect, and those pairs can be counted in advance. A group with
    too many is dense, and each of its layers is tree-merged first. Both strategies give bit-identical vertices, except
    that a sweep leaves an extra vertex where an edge interior to one layer crosses the outline of the other.
    """
    slabs = members.slabs()
    is_dense = np.isin(members.group, _find_dense_groups(slabs)) & (
        np.bincount(members.group)[members.group] > FEW_POLYGONS
    )
    is_dense |= np.isin(members.group, members.group[members.premerged.group])
    if not is_dense.any():
        return compute_outline_by_sweep(slabs, rule)
    selected = mosaics.overlay_mosaics(
        *members.layers(is_dense), lambda first, second: rule(first + second)
    )
    outline, group, _ = mosaics.extract_region_outlines(selected)
    return compute_outline_by_sweep(members.slabs(~is_dense), rule).beside(
        outline._replace(group=group[outline.group])
    )


def _find_dense_groups(
    slabs: SlabIndex, group_key: np.ndarray | None = None
) -> np.ndarray:
    """Return the groups with too many candidate intersections. ``group_key`` overrides the group of each edge."""
    group_key = slabs.edges.group[slabs.edges.a] if group_key is None else group_key
    return np.flatnonzero(
        np.bincount(group_key, slabs.possible_crossings() - CROSSINGS_PER_EDGE) > 0
    )
