"""Ragged arrays stored as flat values with offsets, matching the Arrow list layout.

Points are complex numbers ``x + iy``, which NumPy compares and sorts by ``x`` and then ``y``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Paths(NamedTuple):
    """Concatenated vertex lists: path ``i`` is ``points[offsets[i]:offsets[i + 1]]``."""

    points: np.ndarray
    offsets: np.ndarray


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand index ranges into two flat arrays: the range that each index belongs to, and the index itself."""
    offsets = counts_to_offsets(counts)
    return offsets_to_parent_indices(offsets), np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], counts
    )


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal ``keys``."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def argmax_per_group(group: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Return the index of the first element with the highest score in each run of equal ``group``."""
    is_run_start = mark_run_starts(group)
    max_score = np.maximum.reduceat(score, np.flatnonzero(is_run_start))
    max_idx = np.flatnonzero(score == max_score[np.cumsum(is_run_start) - 1])
    return max_idx[mark_run_starts(group[max_idx])]


def iter_bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``limit`` plus one element, to bound memory per batch."""
    starts = np.flatnonzero(
        mark_run_starts(counts_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return map(slice, starts, starts[1:] + [len(weights)])


def take_paths(paths: Paths, selection: np.ndarray) -> Paths:
    counts = np.diff(paths.offsets)[selection]
    return Paths(
        paths.points[expand_ranges(paths.offsets[:-1][selection], counts)[1]],
        counts_to_offsets(counts),
    )


def filter_points(paths: Paths, mask: np.ndarray) -> Paths:
    return Paths(paths.points[mask], counts_to_offsets(mask)[paths.offsets])


def reverse_paths(paths: Paths, mask: np.ndarray) -> Paths:
    """Reverse the paths selected by ``mask``."""
    path = offsets_to_parent_indices(paths.offsets)
    point_idx = np.arange(len(paths.points))
    reversed_idx = paths.offsets[path] + paths.offsets[path + 1] - 1 - point_idx
    return Paths(
        paths.points[np.where(mask[path], reversed_idx, point_idx)], paths.offsets
    )


def find_edge_starts(paths: Paths) -> tuple[np.ndarray, np.ndarray]:
    """Return the start vertex index and the path index of each edge of positive length."""
    path = offsets_to_parent_indices(paths.offsets)
    edge_starts = np.flatnonzero(
        (path[:-1] == path[1:]) & (paths.points[:-1] != paths.points[1:])
    )
    return edge_starts, path[edge_starts]


def unnest(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array, treating null lists as empty."""
    return list_array.flatten(), counts_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def nest(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_points(x: pa.Array, y: pa.Array) -> np.ndarray:
    return x.to_numpy(zero_copy_only=False) + 1j * y.to_numpy(zero_copy_only=False)


def read_paths(list_array: pa.Array) -> Paths:
    vertices, offsets = unnest(list_array)
    return Paths(to_points(*vertices.flatten()), offsets)


def write_paths(paths: Paths) -> pa.Array:
    return nest(
        pa.StructArray.from_arrays([paths.points.real, paths.points.imag], ["x", "y"]),
        paths.offsets,
    )
