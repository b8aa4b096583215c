"""Deduplicate geometries and explode them into polygons, short edge runs and individual edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.workspace import checkpoint

EDGES_PER_RUN = 16


def shape_members(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``shape_key`` and the given columns for each row that has a geometry."""
    return df.where(shapes.has_shape()).select(
        shapes.geometry_fingerprint().alias("shape_key"), *columns
    )


def deduplicate_shapes(
    df: DataFrame, *agg_exprs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key and distinct ``geometry``, with its ``shape_key`` and aggregates over its duplicates.

    Duplicates are combined before the shuffle, so spatial operations run only once per distinct geometry.
    """
    return (
        shape_members(df, "*")
        .groupBy("shape_key", *by)
        .agg(F.expr("first(geometry) AS geometry"), *agg_exprs)
    )


def explode_polygons(
    df: DataFrame, keep_cols: Sequence[str], weight: int = 1, outer: bool = False
) -> DataFrame:
    """Explode ``geometry`` into one row per ``polygon``, with its bounding box, vertex count (``load``) and ``weight``.

    If ``outer`` is true, rows without a geometry are kept, with a null polygon.
    """
    return df.selectExpr(
        *keep_cols, f"{'explode_outer' if outer else 'explode'}(geometry) AS polygon"
    ).select(
        "*",
        F.expr(f"{weight}L AS weight"),
        F.expr("aggregate(polygon, 0, (n, ring) -> n + size(ring)) AS load"),
        *shapes.box("polygon[0]"),
    )


def checkpoint_polygons(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Add a ``polygon_id`` to the output of ``explode_polygons`` and checkpoint it to keep the IDs stable."""
    polygons = explode_polygons(df, keep_cols)
    return checkpoint(
        polygons.selectExpr(
            "* EXCEPT (weight)", "monotonically_increasing_id() AS polygon_id"
        )
    )


def split_edge_runs(rings: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Split each ``ring`` into short ``path`` rows with bounding boxes, to keep rows small and spatially compact."""
    starts = rings.selectExpr(
        *keep_cols,
        "ring",
        f"explode(sequence(1, size(ring) - 1, {EDGES_PER_RUN})) AS start",
    )
    paths = starts.selectExpr(
        *keep_cols, f"slice(ring, start, {EDGES_PER_RUN + 1}) AS path"
    )
    return paths.select("*", *shapes.box("path"))


def explode_edges(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Explode a vertex array into one row (``x0``, ``y0``, ``x1``, ``y1``) per edge, dropping zero-length edges."""
    keep_cols = [name for name in df.columns if name != path_col]
    prev_vertex = f"{path_col}[greatest(_place - 1, 0)]"
    return (
        df.selectExpr("*", f"posexplode({path_col}) AS (_place, _head)")
        .selectExpr(
            *keep_cols,
            f"{prev_vertex}.x AS x0",
            f"{prev_vertex}.y AS y0",
            "_head.x AS x1",
            "_head.y AS y1",
        )
        .where("x0 <> x1 OR y0 <> y1")
    )
