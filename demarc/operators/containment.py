"""Spatial joins on containment: points in polygons, and holes in shells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.functions.shapes import BBOX_COLUMNS, box
from demarc.operators.box_join import points_in_boxes
from demarc.operators.joins import lookup_join, materialize_lookup
from demarc.operators.unfolding import split_edge_runs, explode_edges
from demarc.workspace import checkpoint

_VERTICES_PER_BAND = 128

# Positive if the point lies left of the edge, and zero if it is collinear with the edge.
_CROSS_PRODUCT = "((x1 - x0) * (y - y0) - (y1 - y0) * (x - x0))"
_IS_ON_EDGE = f"{_CROSS_PRODUCT} = 0 AND x BETWEEN least(x0, x1) AND greatest(x0, x1)"
_RAY_CROSSES_EDGE = (
    f"if(y0 <= y, y < y1 AND {_CROSS_PRODUCT} > 0, y1 <= y AND {_CROSS_PRODUCT} < 0)"
)


def covering(
    points: DataFrame, polygons: DataFrame, shape: str, on: Sequence[str] = ()
) -> DataFrame:
    """Join distinct rows with a point ``x``, ``y`` to the shapes that cover it and match on the join keys ``on``.

    ``polygons`` comes from ``checkpoint_polygons``, and ``shape`` names its shape ID column. The result includes all
    columns retained in that checkpoint. A shape covers its boundary but not the interior of its holes.

    Candidates are found by bounding box, joined to the edges in their horizontal band of the polygon, and tested by
    ray casting in the +x direction, so the cost per point does not grow with polygon size.
    """
    banded = polygons.selectExpr(
        "*",
        f"(y_max - y_min) * 1.001 / ceil(load / {_VERTICES_PER_BAND}) AS band_height",
    )
    candidates = points_in_boxes(points, banded.drop("polygon", "load"), on).selectExpr(
        f"* EXCEPT ({', '.join(BBOX_COLUMNS)}, band_height)",
        "floor((y - y_min) / band_height) AS band",
    )

    rings = banded.selectExpr(
        "polygon_id", "y_min AS bottom", "band_height", "explode(polygon) AS ring"
    )
    edge_runs = split_edge_runs(
        rings, ["polygon_id", "bottom", "band_height"]
    ).selectExpr(
        "* EXCEPT (bottom, band_height)",
        "explode(sequence(floor((y_min - bottom) / band_height), floor((y_max - bottom) / band_height))) AS band",
    )
    attributes = [
        name
        for name in candidates.columns
        if name not in (*points.columns, shape, "polygon_id", "band")
    ]
    runs_in_band = lookup_join(
        candidates, edge_runs.hint("merge"), ["polygon_id", "band"], "inner"
    )
    return (
        explode_edges(runs_in_band.where("y BETWEEN y_min AND y_max AND x <= x_max"))
        .where("y BETWEEN least(y0, y1) AND greatest(y0, y1)")
        .groupBy(*points.columns, shape, *attributes)
        .agg(
            F.expr(
                f"bool_or({_IS_ON_EDGE}) OR count_if({_RAY_CROSSES_EDGE}) % 2 = 1 AS is_covered"
            )
        )
        .where("is_covered")
        .drop("is_covered")
    )


def assign_holes_to_shells(rings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a bounding box, ``ring_id`` and ``piece_id`` to overlay rings. A shell and its holes share a ``piece_id``.

    Each hole is assigned to its smallest enclosing shell, and holes without one are dropped. This is a spatial join,
    so a key's rings never have to fit in one partition. Unlike the IDs, ``shell_hash`` is deterministic across runs.
    """
    rings = checkpoint(
        rings.select(
            "*", *box("ring"), F.monotonically_increasing_id().alias("ring_id")
        )
    )
    shells = rings.where("area > 0").selectExpr(
        "*", "ring_id AS piece_id", "xxhash64(ring) AS shell_hash"
    )
    holes = rings.where("area < 0")
    # Rings touch only at their vertices, so an edge's midpoint is strictly inside or outside any other ring.
    probe_points = holes.selectExpr(
        *by,
        "ring_id",
        "-area AS hole_area",
        "(ring[0].x + ring[1].x) / 2 AS x",
        "(ring[0].y + ring[1].y) / 2 AS y",
    )
    polygon_exprs = (
        "ring_id AS polygon_id",
        "array(ring) AS polygon",
        "size(ring) AS load",
    )
    # Most keys have no holes, so filter out their shells before the join. Hash collisions only add candidates.
    key_hash = F.xxhash64(F.lit(0), *by).alias("_key_hash")
    candidate_shells = lookup_join(
        shells.select("*", key_hash),
        materialize_lookup(holes.select(key_hash).distinct()),
        "_key_hash",
        "semi",
    )
    shell_polygons = candidate_shells.selectExpr(
        *by, *BBOX_COLUMNS, "piece_id", "shell_hash", "area", *polygon_exprs
    )
    hole_to_shell = (
        covering(probe_points, shell_polygons, "piece_id", by)
        .where("area >= hole_area")
        .groupBy("ring_id")
        .agg(
            F.expr("min_by(piece_id, area) AS piece_id"),
            F.expr("min_by(shell_hash, area) AS shell_hash"),
        )
    )
    return shells.unionByName(lookup_join(holes, hole_to_shell, "ring_id", "inner"))
