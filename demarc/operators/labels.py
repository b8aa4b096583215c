"""Find each region's label point: the interior point farthest from its outline (pole of inaccessibility)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.functions.shapes import BBOX_COLUMNS
from demarc.kernels.distances import find_poles_of_inaccessibility
from demarc.kernels.ragged import (
    offsets_to_parent_indices,
    read_paths,
    to_points,
    unnest,
)
from demarc.operators.batches import map_batches
from demarc.operators.box_tree import BoxTree
from demarc.operators.dissolve import measure_rings
from demarc.operators.joins import lookup_join, union_by_name
from demarc.operators.tiling import (
    TILE_COLUMNS,
    NEGLIGIBLE_LOAD,
    TileLoad,
    assign_tiles,
)
from demarc.operators.unfolding import split_edge_runs
from demarc.workspace import checkpoint, save_with_metrics

VERTICES_PER_SEARCH = TileLoad(target=1 << 15, limit=1 << 18)

# No point of a region is farther than its clearance r from the outline, so area <= perimeter * r + holes * pi * r^2.
_MIN_CLEARANCE = (
    "2 * area / (perimeter + sqrt(perimeter * perimeter + 4 * pi() * n_holes * area))"
)


def find_label_points(
    rings: DataFrame,
    by: Sequence[str],
    quality: float = 0.96,
    load: TileLoad = VERTICES_PER_SEARCH,
) -> DataFrame:
    """Find a point ``label_x``, ``label_y`` and its ``clearance`` from the outline for each key of ``union_rings``.

    The clearance is at least ``quality`` times the region's maximum. Regions with few vertices are searched directly;
    larger ones are searched per tile, using the edges in the tile and those nearest to it.
    """
    rings = checkpoint(rings.select("*", *shapes.box("ring")))
    regions, metrics = save_with_metrics(
        measure_rings(
            rings,
            by,
            None,
            F.expr("sum(size(ring)) AS load"),
            *shapes.bbox_union_aggs(),
        ).selectExpr(
            *by,
            *BBOX_COLUMNS,
            f"{_MIN_CLEARANCE} AS least",
            f"load > {load.limit} AS is_large",
        ),
        n_large="count_if(is_large)",
    )
    outlines = lookup_join(
        rings.selectExpr(*by, "ring AS path"),
        regions.where("NOT is_large"),
        by,
        "inner",
    )
    if metrics["n_large"]:
        large_regions = regions.where("is_large").select(*by, "least")
        outlines = union_by_name(
            outlines,
            lookup_join(
                _group_paths_by_tile(
                    lookup_join(rings, large_regions, by, "left_semi"), by, load
                ),
                large_regions,
                by,
            ),
        )
    search_cells = outlines.groupBy(*by, *BBOX_COLUMNS, "least").agg(
        F.expr("collect_list(path) AS paths"), F.expr("sum(size(path)) AS load")
    )
    candidates = map_batches(
        search_cells,
        partial(_search_label_points, quality=quality),
        by,
        "clearance double, x double, y double",
    )
    best_points = candidates.groupBy(*by).agg(
        F.expr("max(struct(clearance, x, y)) AS best")
    )
    return best_points.selectExpr(
        *by, "best.x AS label_x", "best.y AS label_y", "best.clearance"
    )


def _group_paths_by_tile(
    rings: DataFrame, by: Sequence[str], load: TileLoad
) -> DataFrame:
    """Return the paths in or nearest to each tile of a region, with the tile bounds as their bounding box."""
    edge_runs = checkpoint(
        split_edge_runs(rings, by).withColumn("run_id", F.monotonically_increasing_id())
    )
    shell_boxes = rings.where("area > 0").select(
        *by, *BBOX_COLUMNS, F.lit(NEGLIGIBLE_LOAD).alias("load")
    )
    tiled = assign_tiles(
        union_by_name(edge_runs.withColumn("load", F.size("path")), shell_boxes),
        by,
        load,
    ).rows
    nearest_runs = BoxTree(edge_runs, ["run_id"], by).around_tiles(
        tiled, "path IS NOT NULL"
    )
    paths = union_by_name(tiled.where("path IS NOT NULL"), nearest_runs).dropDuplicates(
        [*by, *TILE_COLUMNS, "run_id"]
    )
    tile_bounds = (
        f"(tile_{name[0]} + {int(name.endswith('max'))}) * tile_size AS {name}"
        for name in BBOX_COLUMNS
    )
    return paths.selectExpr(*by, "path", *tile_bounds)


def _search_label_points(batch: pa.RecordBatch, quality: float) -> Iterator[tuple]:
    paths, offsets = unnest(batch["paths"])
    bbox_min = to_points(batch["x_min"], batch["y_min"])
    bbox_max = to_points(batch["x_max"], batch["y_max"])
    half_size = np.maximum((bbox_max - bbox_min).real, (bbox_max - bbox_min).imag) / 2
    point, clearance = find_poles_of_inaccessibility(
        read_paths(paths),
        offsets_to_parent_indices(offsets),
        (bbox_min + bbox_max) / 2,
        half_size,
        batch["least"].to_numpy(),
        quality,
    )
    yield np.arange(len(batch)), clearance, point.real, point.imag
