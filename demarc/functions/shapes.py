"""Column expressions for geometries.

A *geometry* is an array of polygons, a *polygon* is an array of closed rings with the shell first, and a *ring* or
*path* is an array of planar ``(x, y)`` vertices. Rings may have either winding order. Null and the empty array both
represent a missing geometry. Functions take their input columns by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_TYPE = "array<struct<x:double,y:double>>"
GEOMETRY_TYPE = f"array<array<{PATH_TYPE}>>"
BBOX_COLUMNS = ("x_min", "y_min", "x_max", "y_max")


def has_shape(geometry: str = "geometry") -> Column:
    return F.expr(f"{geometry} IS NOT NULL AND size({geometry}) > 0")


def geometry_fingerprint(geometry: str = "geometry") -> Column:
    """Return a fingerprint that is equal for geometries that match vertex for vertex.

    It combines a 64-bit hash of all vertices with a second hash of the ring sizes and the first vertex.
    """
    ring_sizes = f"transform({geometry}, polygon -> xxhash64(transform(polygon, ring -> size(ring))))"
    return F.expr(
        f"concat(hex(xxhash64({geometry})), '-', hex(xxhash64({ring_sizes}, {geometry}[0][0][0])))"
    )


def n_parts(geometry: str = "geometry") -> Column:
    return F.expr(f"coalesce(array_size({geometry}), 0L)")


def n_holes(geometry: str = "geometry") -> Column:
    return F.expr(
        f"coalesce(aggregate({geometry}, 0L, (n, polygon) -> n + array_size(polygon) - 1), 0L)"
    )


def n_vertices(geometry: str = "geometry") -> Column:
    """Count all stored vertices, including each ring's closing vertex."""
    return F.expr(
        f"coalesce(aggregate(flatten({geometry}), 0L, (n, ring) -> n + array_size(ring)), 0L)"
    )


def area(geometry: str = "geometry") -> Column:
    """Return the area of the shells minus the holes, or 0 for a missing geometry."""
    shoelace_term = (
        "(ring[i].x - ring[i - 1].x) * (ring[i].y + ring[i - 1].y - 2 * ring[0].y)"
    )
    return _sum_over_rings(
        geometry,
        f"if(ring_no = 0, 0.5D, -0.5D) * abs({_sum_over_edges(shoelace_term)})",
    )


def perimeter(geometry: str = "geometry") -> Column:
    """Return the total length of all rings, including holes, or 0 for a missing geometry."""
    edge_length = (
        "sqrt(pow(ring[i].x - ring[i - 1].x, 2) + pow(ring[i].y - ring[i - 1].y, 2))"
    )
    return _sum_over_rings(geometry, _sum_over_edges(edge_length))


def box(path: str) -> list[Column]:
    """Return the bounding box of an array of vertices as ``BBOX_COLUMNS``."""
    return [
        F.expr(f"array_{name[2:]}({path}.{name[0]}) AS {name}") for name in BBOX_COLUMNS
    ]


def bbox_around_point(x: str = "x", y: str = "y", margin: float = 0.0) -> list[Column]:
    """Return the bounding box of a point, padded by ``margin``, as ``BBOX_COLUMNS``."""
    bounds = (
        f"{x} - {margin}D",
        f"{y} - {margin}D",
        f"{x} + {margin}D",
        f"{y} + {margin}D",
    )
    return [F.expr(f"{bound} AS {name}") for bound, name in zip(bounds, BBOX_COLUMNS)]


def bbox_union_aggs() -> list[Column]:
    """Return aggregate expressions for the bounding box that encloses a group of bounding boxes."""
    return [F.expr(f"{name[2:]}({name}) AS {name}") for name in BBOX_COLUMNS]


def rectangle(x_min: str, y_min: str, x_max: str, y_max: str) -> Column:
    """Build an axis-aligned rectangle geometry from SQL expressions for its bounds."""
    corners = (
        (x_min, y_min),
        (x_max, y_min),
        (x_max, y_max),
        (x_min, y_max),
        (x_min, y_min),
    )
    ring = ", ".join(
        f"named_struct('x', double({x}), 'y', double({y}))" for x, y in corners
    )
    return F.expr(f"array(array(array({ring})))")


def has_finite_coordinates(x: str = "x", y: str = "y") -> Column:
    """Check that both coordinates are finite. Spark orders NaN above infinity, so one comparison rejects both."""
    return F.expr(
        f"coalesce(abs({x}) < double('inf') AND abs({y}) < double('inf'), false)"
    )


def distance_to_edge(x: str, y: str) -> Column:
    """Return the distance from a point to the edge ``(x0, y0)`` to ``(x1, y1)``, which must have non-zero length."""
    dx = "(x1 - x0)"
    dy = "(y1 - y0)"
    px = f"({x} - x0)"
    py = f"({y} - y0)"
    return F.expr(f"""CASE
        WHEN {px} * {dx} + {py} * {dy} <= 0 THEN sqrt({px} * {px} + {py} * {py})
        WHEN ({x} - x1) * {dx} + ({y} - y1) * {dy} >= 0 THEN sqrt(({x} - x1) * ({x} - x1) + ({y} - y1) * ({y} - y1))
        ELSE abs({dx} * {py} - {dy} * {px}) / sqrt({dx} * {dx} + {dy} * {dy}) END""")


def _sum_over_edges(term: str) -> str:
    return f"aggregate(sequence(1, size(ring) - 1), 0D, (sum, i) -> sum + {term})"


def _sum_over_rings(geometry: str, term: str) -> Column:
    terms = f"flatten(transform({geometry}, polygon -> transform(polygon, (ring, ring_no) -> {term})))"
    return F.expr(
        f"coalesce(aggregate({terms}, 0D, (total, term) -> total + term), 0D)"
    )
