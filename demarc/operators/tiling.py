"""Spatial partitioning into square tiles, which bounds group size regardless of key skew and density.

Tile sizes are powers of two, so tile borders are exactly representable and small tiles nest in large ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarc.functions.shapes import bbox_union_aggs
from demarc.operators.joins import (
    lookup_join,
    materialize_lookup_with_stats,
    union_by_name,
)
from demarc.workspace import checkpoint

TILE_COLUMNS = ("tile_size", "tile_x", "tile_y")
MIN_TILE_SIZE = 2.0**-20
_MAX_OVERLAP_DEPTH = 512
# Maximum edge crossings per tile, as a multiple of its target vertex count.
_MAX_CROSSINGS = 128
_SIGNATURES_PER_CLUSTER = 8

# Load for rows that are included only to ensure that tiles cover their bounding boxes.
NEGLIGIBLE_LOAD = 1e-12


class TileLoad(NamedTuple):
    """Target load per tile, the limit above which a tile is subdivided, and the maximum fan-out per axis and pass."""

    target: int
    limit: int
    fan: int = 1024


class Tiling(NamedTuple):
    """Rows with their ``TILE_COLUMNS``, the smallest tile size, and the side length of their bounding square.

    ``has_piles`` is true if a tile is still overloaded because its bounding boxes overlap heavily.
    """

    rows: DataFrame
    smallest: float
    extent: float
    has_piles: bool = False


def explode_to_grid(rows: DataFrame, tile_size: float) -> DataFrame:
    """Replicate each row to every tile of a uniform grid that its bounding box intersects."""
    return (
        rows.withColumn("tile_size", F.lit(float(tile_size)))
        .withColumn(
            "tile_x",
            _explode_range("floor(x_min / tile_size)", "floor(x_max / tile_size)"),
        )
        .withColumn(
            "tile_y",
            _explode_range("floor(y_min / tile_size)", "floor(y_max / tile_size)"),
        )
    )


def assign_tiles(rows: DataFrame, by: Sequence[str], load: TileLoad) -> Tiling:
    """Replicate each row to every tile that its bounding box intersects. Rows must have a ``load`` column.

    The grid is sized for the average density; tiles that are overloaded for a ``by`` key are subdivided.
    """
    extent = "greatest(max(x_max) - min(x_min), max(y_max) - min(y_min))"
    summary = with_box_hash(rows).selectExpr(
        is_overloaded(load), extent, _tile_size_expr(extent, load.target)
    )
    overloaded, extent, tile_size = summary.first()
    tiling = Tiling(explode_to_grid(rows, tile_size), tile_size, extent or 0.0)
    return refine_tiling(tiling, by, load) if overloaded else tiling


def assign_tiles_over_land(
    land: DataFrame, points: DataFrame, load: TileLoad
) -> DataFrame:
    """Tile ``land`` and ``points`` together like ``assign_tiles``, keeping only the tiles that the land intersects.

    Land rows must have a load of ``NEGLIGIBLE_LOAD``. Points far from the land do not affect the tile size.
    """
    west, south, east, north = (
        bound or 0.0 for bound in land.select(*bbox_union_aggs()).first()
    )
    max_tile_size = 2.0 ** math.ceil(
        math.log2(max(east - west, north - south, MIN_TILE_SIZE))
    )
    # Every tile that intersects the land lies within its bounding box expanded by the maximum tile size.
    in_x_range = F.col("x_min").between(west - max_tile_size, east + max_tile_size)
    nearby_rows = union_by_name(
        points.where(
            in_x_range
            & F.col("y_min").between(south - max_tile_size, north + max_tile_size)
        ),
        land,
    )
    tile_size = nearby_rows.selectExpr(
        f"least({_tile_size_expr(f'{max_tile_size!r}D', load.target)}, {max_tile_size!r}D)"
    ).first()[0]
    tiled = checkpoint(
        refine_tiling(
            Tiling(explode_to_grid(nearby_rows, tile_size), tile_size, max_tile_size),
            [],
            load,
        ).rows
    )
    return lookup_join(
        tiled,
        tiled.where(F.col("load") == NEGLIGIBLE_LOAD).select(*TILE_COLUMNS).distinct(),
        TILE_COLUMNS,
        "left_semi",
    )


def refine_tiling(tiling: Tiling, by: Sequence[str], load: TileLoad) -> Tiling:
    """Subdivide overloaded tiles until none remain, or until they are no larger than their rows' bounding boxes."""
    rows, min_tile_size = tiling.rows, tiling.smallest
    spans = [
        f"least(max({axis}_max), (tile_{axis} + 1) * tile_size) - greatest(min({axis}_min), tile_{axis} * tile_size)"
        for axis in "xy"
    ]
    data_extent = f"greatest({', '.join(spans)})"
    finer_size = (
        f"greatest({_tile_size_expr(data_extent, load.target)}, tile_size / {load.fan})"
    )
    while True:
        overloaded_groups, stats = materialize_lookup_with_stats(
            with_box_hash(rows)
            .groupBy(*by, *TILE_COLUMNS)
            .agg(
                F.expr(
                    f"if({is_overloaded(load)}, least({finer_size}, tile_size), null) AS finer_size"
                )
            )
            .where("finer_size IS NOT NULL"),
            n_overloaded="count(*)",
            n_divisible="count_if(finer_size < tile_size)",
            smallest="min(finer_size)",
        )
        if not stats["n_divisible"]:
            return Tiling(
                rows, min_tile_size, tiling.extent, has_piles=stats["n_overloaded"] > 0
            )
        min_tile_size = min(min_tile_size, stats["smallest"])
        rows = subdivide_tiles(
            lookup_join(rows, overloaded_groups, [*by, *TILE_COLUMNS])
        )


def with_box_hash(rows: DataFrame) -> DataFrame:
    """Add ``_spot``, a hash of the quantized bounding box. Rows with the same hash form an overlap cluster (a pile)."""
    step = f"pow(2, floor(log2(greatest(x_max - x_min, y_max - y_min, {MIN_TILE_SIZE}D))) - 1)"
    return rows.selectExpr(
        "*", f"xxhash64({step}, rint(x_min / {step}), rint(y_min / {step})) AS _spot"
    )


def is_overloaded(load: TileLoad) -> str:
    """Build a SQL aggregate testing whether ``with_box_hash`` rows exceed the vertex, crossing or overlap depth limit.

    An edge may cross one edge of every row in its cluster, so a cluster has roughly load times depth crossings. An AMS
    sketch estimates the total without grouping by cluster: each hash gets a random sign, so in the product of two
    signed sums the within-cluster terms add up while the others cancel out (Alon, Matias and Szegedy, 1996).
    """

    def estimate_depth_weighted_sum(value: str) -> str:
        signs = (
            f"(1D - 2 * getbit(_spot, {bit}))" for bit in range(_SIGNATURES_PER_CLUSTER)
        )
        return f"({' + '.join(f'sum({sign} * {value}) * sum({sign} * 1)' for sign in signs)}) / {_SIGNATURES_PER_CLUSTER}"

    exceeds_crossings = (
        f"{estimate_depth_weighted_sum('load')} > {_MAX_CROSSINGS * load.target}"
    )
    exceeds_depth = f"{estimate_depth_weighted_sum('1')} > {_MAX_OVERLAP_DEPTH**2} + {_SIGNATURES_PER_CLUSTER} * count(*)"
    return f"(sum(load) > {load.limit} OR {exceeds_crossings} OR {exceeds_depth})"


def _tile_size_expr(extent: str, target_load: int) -> str:
    """Build a SQL aggregate for a tile size that meets the target load without splitting most boxes into many tiles."""
    size_for_load = f"{extent} / sqrt(sum(load) / {target_load})"
    mean_bbox_size = "sum(load * greatest(x_max - x_min, y_max - y_min)) / sum(load)"
    return f"pow(2, floor(log2(greatest({size_for_load}, 2 * {mean_bbox_size}, {MIN_TILE_SIZE}))))"


def subdivide_tiles(rows: DataFrame) -> DataFrame:
    """Replicate each row with a non-null ``finer_size`` to the subtiles that its bounding box intersects."""
    rows = rows.withColumn("finer_size", F.coalesce("finer_size", "tile_size"))
    split_factor = "bigint(tile_size / finer_size)"
    for axis in "xy":
        first = (
            f"greatest(floor({axis}_min / finer_size), tile_{axis} * {split_factor})"
        )
        last = f"least(floor({axis}_max / finer_size), (tile_{axis} + 1) * {split_factor} - 1)"
        rows = rows.withColumn(f"tile_{axis}", _explode_range(first, last))
    return rows.drop("tile_size").withColumnRenamed("finer_size", "tile_size")


def _explode_range(first: str, last: str) -> Column:
    return F.expr(f"explode(sequence({first}, {last}))")
