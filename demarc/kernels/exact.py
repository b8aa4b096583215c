"""Robust geometric predicates whose results never depend on floating-point error.

Each is evaluated in floating point together with an error bound (Shewchuk, "Adaptive Precision Floating-Point
Arithmetic and Fast Robust Geometric Predicates", 1997). The few uncertain cases fall back to exact integer arithmetic.
"""

from __future__ import annotations

import numpy as np

from demarc.kernels.ragged import Paths, find_edge_starts

_RELATIVE_ERROR_BOUND = 4 * np.finfo(float).eps
_INTERSECTIONS_PER_BATCH = 1 << 12


def compute_orientation(a: np.ndarray, b: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return 1 where ``point`` is left of the line from ``a`` to ``b``, -1 where it is right, and 0 if collinear."""
    ab, ap = b - a, point - a
    with np.errstate(over="ignore", invalid="ignore"):
        left, right = ab.real * ap.imag, ab.imag * ap.real
        is_certain = np.isfinite(left - right) & (
            np.abs(left - right)
            >= _RELATIVE_ERROR_BOUND * (np.abs(left) + np.abs(right))
        )
    sign = (left > right).astype(np.int64) - (left < right)
    uncertain = np.flatnonzero(~is_certain & (point != b))
    if len(uncertain):
        (ax, bx, px), (ay, by, py), _ = _to_scaled_integers(
            np.stack([a[uncertain], b[uncertain], point[uncertain]])
        )
        sign[uncertain] = np.sign((bx - ax) * (py - ay) - (by - ay) * (px - ax))
    return sign


def intersect_lines(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return the intersection of lines ``ab`` and ``cd``, rounded to the nearest floating-point coordinates.

    The result depends only on the exact intersection, so it is identical for all edges through that point, in any task.
    """
    endpoints = np.stack([a, b, c, d])
    points = np.empty(len(a), complex)
    for start in range(0, len(a), _INTERSECTIONS_PER_BATCH):
        batch = slice(start, start + _INTERSECTIONS_PER_BATCH)
        x, y, denominator = _intersect_lines_exact(endpoints[:, batch])
        points[batch] = (x / denominator).astype(float) + 1j * (y / denominator).astype(
            float
        )
    return points


def compute_intersection_orientation(
    a: np.ndarray, b: np.ndarray, intersections: np.ndarray
) -> np.ndarray:
    """Return the orientation of exact intersection points, as in ``compute_orientation``.

    Each row of ``intersections`` holds the result of ``intersect_lines`` followed by its four arguments.
    """
    point = intersections[:, 0]
    ab, ap = b - a, point - a
    with np.errstate(over="ignore", invalid="ignore"):
        left, right = ab.real * ap.imag, ab.imag * ap.real
        magnitude = (
            np.abs(left)
            + np.abs(right)
            + np.abs(ab.real * point.imag)
            + np.abs(ab.imag * point.real)
        )
        uncertain = np.flatnonzero(
            ~(np.abs(left - right) > _RELATIVE_ERROR_BOUND * magnitude)
        )
    sign = (left > right).astype(np.int64) - (left < right)
    if len(uncertain):
        (ax, bx), (ay, by), scale = _to_scaled_integers(
            np.stack([a[uncertain], b[uncertain]])
        )
        x, y, denominator = _intersect_lines_exact(intersections[uncertain, 1:].T)
        determinant = (bx - ax) * (y * scale - ay * denominator) - (by - ay) * (
            x * scale - ax * denominator
        )
        sign[uncertain] = np.sign(determinant) * np.sign(denominator)
    return sign


def rank_intersections(intersections: np.ndarray) -> np.ndarray:
    """Return the dense rank of each intersection, ordered by exact ``x`` and then ``y``.

    Rows are laid out as in ``compute_intersection_orientation``. A row whose line endpoints are all zero represents
    exactly the point in its first column.
    """
    (x,), (y,), denominator = _to_scaled_integers(intersections[None, :, 0])
    is_computed = intersections[:, 1] != intersections[:, 2]
    x[is_computed], y[is_computed], denominator[is_computed] = _intersect_lines_exact(
        intersections[is_computed, 1:].T
    )
    # Two distinct fractions differ by at least one over the product of their denominators.
    precision_bits = 2 * max(map(int.bit_length, denominator))
    positions = list(
        zip((x << precision_bits) // denominator, (y << precision_bits) // denominator)
    )
    rank_by_position = {
        position: rank for rank, position in enumerate(sorted(set(positions)))
    }
    return np.fromiter(map(rank_by_position.get, positions), np.int64)


def intersect_bisectors(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return the intersection of the perpendicular bisectors of ``ab`` and ``cd``, rounded to the nearest floats."""
    (ax, bx, cx, dx), (ay, by, cy, dy), scale = _to_scaled_integers(
        np.stack([a, b, c, d])
    )
    ux = bx - ax
    uy = by - ay
    vx = dx - cx
    vy = dy - cy
    u = ux * (ax + bx) + uy * (ay + by)
    v = vx * (cx + dx) + vy * (cy + dy)
    denominator = 2 * scale * (ux * vy - uy * vx)
    return ((u * vy - v * uy) / denominator).astype(float) + 1j * (
        (v * ux - u * vx) / denominator
    ).astype(float)


def compute_signed_areas(rings: Paths) -> np.ndarray:
    """Return the area of each closed ring, negative if clockwise. The sign is exact, even for slivers."""
    edge_starts, ring = find_edge_starts(rings)
    origin = rings.points[rings.offsets[ring]]
    a = rings.points[edge_starts] - origin
    b = rings.points[edge_starts + 1] - origin
    left = a.real * b.imag
    right = a.imag * b.real
    sizes = np.diff(rings.offsets)
    areas = np.bincount(ring, left - right, len(sizes)) / 2
    error_bound = (
        _RELATIVE_ERROR_BOUND
        * sizes
        * np.bincount(ring, np.abs(left) + np.abs(right), len(sizes))
    )
    for i in np.flatnonzero(np.abs(areas) < error_bound):
        x, y, scale = _to_scaled_integers(
            rings.points[rings.offsets[i] : rings.offsets[i + 1], None]
        )
        areas[i] = (x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / (2 * scale[0] ** 2)
    return areas


def _intersect_lines_exact(
    endpoints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intersect the lines given by each column of four ``endpoints``, as Python integers ``(x + iy) / denominator``."""
    (ax, bx, cx, dx), (ay, by, cy, dy), scale = _to_scaled_integers(endpoints)
    ux = bx - ax
    uy = by - ay
    vx = dx - cx
    vy = dy - cy
    denominator = ux * vy - uy * vx
    numerator = (cx - ax) * vy - (cy - ay) * vx
    return (
        ax * denominator + numerator * ux,
        ay * denominator + numerator * uy,
        denominator * scale,
    )


def _to_scaled_integers(
    points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return Python integers ``x`` and ``y`` and one ``scale`` per column such that ``points = (x + iy) / scale``."""
    mantissa, exponent = np.frexp(np.stack([points.real, points.imag]))
    min_exponent = exponent.min(axis=(0, 1), initial=53)
    x, y = np.ldexp(mantissa, 53).astype(np.int64).astype(object) << (
        exponent - min_exponent
    ).astype(object)
    return x, y, 1 << (53 - min_exponent).astype(object)
