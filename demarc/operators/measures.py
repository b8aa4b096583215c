"""Compute geometric measures for every shape in a layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.functions.shapes import BBOX_COLUMNS, bbox_union_aggs


def measure_shapes(df: DataFrame) -> DataFrame:
    """Replace ``geometry`` with its ``area``, ``perimeter``, ``centroid_x``, ``centroid_y`` and bounding box.

    The other columns must form a unique key. Rows without a shape get 0 for area and perimeter and null for the rest.

    Vertices are exploded and summed in generated code, which is several times faster than aggregating the nested
    arrays in place. Only one partial sum per ring is shuffled, and measures that are not selected are never computed.
    """
    keys = [name for name in df.columns if name != "geometry"]
    # Use coordinates relative to the ring's first vertex, so shapes far from the origin lose no precision.
    edges = (
        df.selectExpr(*keys, "posexplode_outer(geometry) AS (polygon_no, polygon)")
        .selectExpr(*keys, "polygon_no", "posexplode_outer(polygon) AS (ring_no, ring)")
        .selectExpr("*", "posexplode_outer(ring) AS (place, vertex)")
        .selectExpr(
            *keys,
            "polygon_no",
            "ring_no",
            "vertex.*",
            *(f"ring[0].{axis} AS origin_{axis}" for axis in "xy"),
            *(
                f"ring[greatest(place - 1, 0)].{axis} - ring[0].{axis} AS {axis}0"
                for axis in "xy"
            ),
            *(f"vertex.{axis} - ring[0].{axis} AS {axis}1" for axis in "xy"),
        )
    )
    cross_product = "(x0 * y1 - x1 * y0)"
    rings = edges.groupBy(*keys, "polygon_no", "ring_no").agg(
        F.expr(f"if(ring_no = 0, 1, -1) * abs(sum({cross_product})) / 2 AS area"),
        F.expr("sum(sqrt((x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0))) AS perimeter"),
        *(
            F.expr(
                f"min(origin_{axis}) + try_divide(sum({cross_product} * ({axis}0 + {axis}1)), 3 * sum({cross_product})) AS {axis}"
            )
            for axis in "xy"
        ),
        *(F.expr(f"{name[2:]}({name[0]}) AS {name}") for name in BBOX_COLUMNS),
    )
    return rings.groupBy(*keys).agg(
        F.expr("coalesce(sum(area), 0D) AS area"),
        F.expr("coalesce(sum(perimeter), 0D) AS perimeter"),
        *(
            F.expr(f"try_divide(sum(area * {axis}), sum(area)) AS centroid_{axis}")
            for axis in "xy"
        ),
        *bbox_union_aggs(),
    )
