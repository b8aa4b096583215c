"""Distributed tree merge for piles: clusters of overlapping polygons that no tile grid can separate.

A pile is hashed into small buckets, and each bucket is merged into one exact mosaic (see ``kernels.mosaics``). The
mosaics are bucketed and merged again until the tile fits in one task. Each pass keeps only a fraction of its input
vertices, so the cost is linear in the overlap depth. If the mosaics themselves grow too large, the tile is subdivided.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.functions.shapes import BBOX_COLUMNS
from demarc.kernels.merging import FEW_POLYGONS, Members, read_members
from demarc.kernels.mosaics import clip_mosaics, concat_mosaics, write_mosaics
from demarc.kernels.ragged import to_points
from demarc.operators.batches import map_batches
from demarc.operators.joins import (
    lookup_join,
    materialize_lookup_with_stats,
    union_by_name,
)
from demarc.operators.tiling import (
    MIN_TILE_SIZE,
    TILE_COLUMNS,
    TileLoad,
    Tiling,
    subdivide_tiles,
    is_overloaded,
    with_box_hash,
)
from demarc.workspace import checkpoint, task_count

# Approximate per-vertex cost of a tree merge relative to a sweep. A bucket's target load is a tile's divided by this.
_TREE_COST = 4
_MIN_ROWS_PER_BUCKET = 4
_TILE_BOX = [
    f"(tile_{name[0]} + {int(name.endswith('max'))}) * tile_size AS {name}"
    for name in BBOX_COLUMNS
]


def thin_piles(
    tiling: Tiling, by: Sequence[str], load: TileLoad, in_layers: bool = True
) -> Tiling:
    """Merge the polygons of each overloaded (key, tile) group into ``mosaic`` rows until it is no longer overloaded.

    If ``in_layers`` is true, polygons of different ``weight`` are merged separately. Otherwise the smallest weight
    takes priority.
    """
    if not tiling.has_piles:
        return tiling
    group = [*by, *TILE_COLUMNS]
    completed = []
    min_tile_size = tiling.smallest
    rows = tiling.rows.selectExpr(
        *group, "weight", "load", "polygon", "binary(null) AS mosaic", *BBOX_COLUMNS
    )
    n_buckets = f"ceil(least({_TREE_COST} * sum(load) / {load.target}, count(*) / {_MIN_ROWS_PER_BUCKET}))"
    should_subdivide = f"count(mosaic) > 0 AND avg(load) > {load.target} AND tile_size > {MIN_TILE_SIZE}D"
    while True:
        overloaded_groups, stats = materialize_lookup_with_stats(
            with_box_hash(rows)
            .groupBy(*group)
            .agg(
                F.expr(
                    f"if({is_overloaded(load)} AND count(*) > {FEW_POLYGONS}, {n_buckets}, null) AS n_lots"
                ),
                F.expr(f"if({should_subdivide}, tile_size / 4, null) AS finer_size"),
            )
            .where("n_lots IS NOT NULL"),
            n_piles="count(*)",
            smallest="min(finer_size)",
        )
        if not stats["n_piles"]:
            return Tiling(union_by_name(*completed, rows), min_tile_size, tiling.extent)
        min_tile_size = min(min_tile_size, stats["smallest"] or min_tile_size)
        completed.append(lookup_join(rows, overloaded_groups, group, "left_anti"))
        overloaded_rows = subdivide_tiles(
            lookup_join(rows, overloaded_groups, group, "inner")
        )
        rows = checkpoint(_merge_in_buckets(overloaded_rows, group, in_layers))


def collect_members(
    rows: DataFrame, keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Collect each key's distinct ``members``, including any ``extra_columns``, and sum their ``load``.

    Duplicates are removed map-side.
    """
    fields = ", ".join(
        name
        for name in ("weight", "load", "polygon", "mosaic", *extra_columns)
        if name in rows.columns
    )
    return (
        rows.groupBy(*keys)
        .agg(F.expr(f"collect_set(struct({fields})) AS members"))
        .withColumn(
            "load", F.expr("aggregate(members.load, 0L, (total, n) -> total + n)")
        )
    )


def read_tile_members(batch: pa.RecordBatch) -> tuple[Members, np.ndarray, np.ndarray]:
    """Return the members in ``collect_members`` output, trimmed to their tiles, and each tile's min and max corners."""
    tile_size = batch["tile_size"].to_numpy()
    tile_min = to_points(batch["tile_x"], batch["tile_y"]) * tile_size
    tile_max = tile_min + (1 + 1j) * tile_size
    return (
        read_members(batch["members"]).trimmed(tile_min, tile_max),
        tile_min,
        tile_max,
    )


def _merge_in_buckets(
    overloaded_rows: DataFrame, group: Sequence[str], in_layers: bool
) -> DataFrame:
    layer = "weight" if in_layers else "1L"
    merge = partial(_merge_bucket_batch, in_layers=in_layers)
    bucketed = overloaded_rows.selectExpr(
        "*", f"{layer} AS layer", "pmod(xxhash64(polygon, mosaic), n_lots) AS lot"
    )
    # Buckets are small but CPU-heavy. Spark would drop a second shuffle on the same keys, then coalesce the partitions.
    buckets = collect_members(bucketed, [*group, "layer", "lot"]).repartition(
        task_count(overloaded_rows.sparkSession)
    )
    null_polygon = f"cast(null AS {overloaded_rows.schema['polygon'].dataType.simpleString()}) AS polygon"
    merged = map_batches(buckets, merge, [*group, "layer"], "load long, mosaic binary")
    return merged.selectExpr(
        *group, "layer AS weight", "load", null_polygon, "mosaic", *_TILE_BOX
    )


def _merge_bucket_batch(batch: pa.RecordBatch, in_layers: bool) -> Iterator[tuple]:
    """Merge each bucket into a mosaic, clipped with a margin so that clip edges never appear in the tile's outline."""
    members, tile_min, tile_max = read_tile_members(batch)
    margin = (tile_max - tile_min) / 16
    merged = (
        concat_mosaics(*members.layers(members.weight > 0))
        if in_layers
        else members.merged()
    )
    yield write_mosaics(clip_mosaics(merged, tile_min - margin, tile_max + margin))
