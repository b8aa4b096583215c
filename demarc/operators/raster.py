"""Scanline rasterization of polygons to the pixels whose centres they cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.operators.unfolding import explode_edges


def rasterize(
    shapes: DataFrame, id_columns: Sequence[str], pixel_size: float
) -> DataFrame:
    """Return ``id_columns``, ``pixel_x`` and ``pixel_y`` for each pixel centre inside a valid shape or on its outline.

    Pixel ``(0, 0)`` has its lower left corner at the origin, and ``id_columns`` must form a unique key. Pixels on the
    outline may be duplicated. The cost scales with edges plus pixels, not with their product.
    """
    size = f"{float(pixel_size)!r}D"

    def explode_pixel_range(low: str, high: str) -> str:
        first = f"ceil(({low} - {size} / 2) / {size})"
        last = f"floor(({high} - {size} / 2) / {size})"
        return f"explode(if({first} <= {last}, sequence({first}, {last}), array()))"

    edges = explode_edges(
        shapes.selectExpr(*id_columns, "explode(flatten(geometry)) AS path")
    )
    y = f"(pixel_y * {size} + {size} / 2)"
    x = f"if({y} = y1, x1, x0 + ({y} - y0) * (x1 - x0) / (y1 - y0))"
    intersections = edges.selectExpr(
        "*", f"{explode_pixel_range('least(y0, y1)', 'greatest(y0, y1)')} AS pixel_y"
    ).selectExpr(
        *id_columns,
        "pixel_y",
        f"if(y0 = y1, least(x0, x1), {x}) AS west",
        f"if(y0 = y1, greatest(x0, x1), {x}) AS east",
        f"(y0 <= {y}) <> (y1 <= {y}) AS crosses",
    )
    scanlines = intersections.groupBy(*id_columns, "pixel_y").agg(
        F.expr("sort_array(collect_list(if(crosses, west, null))) AS crossings"),
        F.expr("collect_list(if(crosses, null, struct(west, east))) AS touches"),
    )
    interior_spans = """transform(slice(crossings, 1, int(size(crossings) div 2)), (unused, i) ->
        named_struct('west', crossings[2 * i], 'east', crossings[2 * i + 1]))"""
    spans = scanlines.selectExpr(
        *id_columns, "pixel_y", f"inline(concat({interior_spans}, touches))"
    )
    return spans.selectExpr(
        *id_columns, f"{explode_pixel_range('west', 'east')} AS pixel_x", "pixel_y"
    )
