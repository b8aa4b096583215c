"""Exact nearest-neighbour search for every point in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.functions.shapes import BBOX_COLUMNS, bbox_around_point
from demarc.operators.batches import map_batches
from demarc.operators.box_tree import BoxTree
from demarc.operators.tiling import TILE_COLUMNS, TileLoad, assign_tiles
from demarc.workspace import checkpoint, run_concurrently, task_count

POINTS_PER_TILE = TileLoad(target=1024, limit=2048)

_DISTANCE_TO_TILE_BORDER = """least(x - tile_x * tile_size, (tile_x + 1) * tile_size - x,
                                    y - tile_y * tile_size, (tile_y + 1) * tile_size - y)"""


def find_nearest_neighbours(
    points: DataFrame, value_column: str, load: TileLoad = POINTS_PER_TILE
) -> DataFrame:
    """Return each point ``x``, ``y`` with ``nearest``, the ``value_column`` of the closest other point that has a value.

    ``points`` must be materialized and have distinct coordinates. Ties use the smallest value. Most points are resolved
    within their tile; only those whose nearest neighbour could lie outside it are looked up in a ``BoxTree``.
    """
    points = points.select(
        "x", "y", F.col(value_column).alias("nearest"), *bbox_around_point()
    )
    reference_points = points.where("nearest IS NOT NULL").select(
        "nearest", *BBOX_COLUMNS
    )
    tree, local_matches = run_concurrently(
        points.sparkSession,
        lambda: BoxTree(reference_points, []),
        lambda: _find_tile_local_neighbours(points, load),
    )
    is_resolved = F.expr(f"reach < pow({_DISTANCE_TO_TILE_BORDER}, 2)")
    # Query with k=2 because the nearest match may be the point itself.
    tree_matches = (
        tree.candidates(
            local_matches.where(~is_resolved).select(
                "x", "y", "reach", *bbox_around_point()
            ),
            ["x", "y"],
            k=2,
        )
        .where("x <> x_min OR y <> y_min")
        .groupBy("x", "y")
        .agg(F.expr("min(struct(near, nearest)).nearest AS nearest"))
    )
    return (
        local_matches.where(is_resolved)
        .select("x", "y", "nearest")
        .unionByName(tree_matches)
    )


def _find_tile_local_neighbours(points: DataFrame, load: TileLoad) -> DataFrame:
    """Return each point with its tile, the ``nearest`` value in that tile, and the squared distance as ``reach``."""
    tiles = (
        assign_tiles(points.selectExpr("*", "1 AS load"), [], load)
        .rows.repartition(task_count(points.sparkSession), *TILE_COLUMNS)
        .groupBy(*TILE_COLUMNS)
        .agg(
            F.expr("sort_array(collect_list(struct(nearest, x, y))) AS members"),
            F.expr("count(*) AS load"),
        )
    )
    output_schema = f"x double, y double, nearest {points.schema['nearest'].dataType.simpleString()}, reach double"
    return checkpoint(map_batches(tiles, _nearest_in_tile, TILE_COLUMNS, output_schema))


def _nearest_in_tile(batch: pa.RecordBatch) -> Iterator[tuple]:
    for row_index, members in enumerate(batch["members"]):
        value, x, y = members.values.flatten()
        squared_distances = sum(
            np.subtract.outer(axis.to_numpy(), axis.to_numpy()) ** 2 for axis in (x, y)
        )
        squared_distances[:, np.flatnonzero(value.is_null())] = np.inf
        np.fill_diagonal(squared_distances, np.inf)
        yield np.full(len(x), row_index), x, y, value.take(
            squared_distances.argmin(axis=1)
        ), squared_distances.min(axis=1)
