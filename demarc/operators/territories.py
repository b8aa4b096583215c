"""Tiled Voronoi diagrams that assign land to the nearest labelled site."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from demarc.functions.shapes import BBOX_COLUMNS, GEOMETRY_TYPE, box, bbox_around_point
from demarc.kernels.edges import (
    SECOND_LAYER,
    SlabIndex,
    merge_duplicate_edges,
    build_ring_edges,
)
from demarc.kernels.outlines import (
    assemble_geometries,
    compute_outline_by_sweep,
    trace_full_outline,
)
from demarc.kernels.ragged import take_paths, to_points
from demarc.kernels.voronoi import find_border_sites, compute_voronoi_cells
from demarc.operators.batches import map_batches
from demarc.operators.box_tree import BoxTree
from demarc.operators.dissolve import assemble
from demarc.operators.joins import lookup_join, union_by_name
from demarc.operators.overlay import (
    CLIP_TILE_COLUMNS,
    clipped_rings,
    covered,
    in_both,
    overlay,
)
from demarc.operators.tiling import (
    TILE_COLUMNS,
    NEGLIGIBLE_LOAD,
    TileLoad,
    assign_tiles_over_land,
)
from demarc.operators.unfolding import explode_polygons
from demarc.workspace import checkpoint, run_concurrently, task_count

SITES_PER_TILE = TileLoad(target=1024, limit=2048, fan=8)
_NODES_PER_BUCKET = 4096


def build_voronoi_regions(
    sites: DataFrame,
    label_column: str,
    land: DataFrame,
    load: TileLoad = SITES_PER_TILE,
) -> DataFrame:
    """Return the measures and ``geometry`` of the land nearest to each label's sites, per label and tile.

    ``sites`` must be materialized, with distinct ``x``, ``y`` and a non-null ``label_column``, and ``land`` must have a
    ``geometry``. Only the land is tiled. Each tile's cells are computed from its own sites and any outside sites whose
    cells extend into it, at any distance, and are then clipped to the tile's land.
    """
    spark = sites.sparkSession
    sites = sites.select(
        F.col(label_column).alias("label"), "x", "y", *bbox_around_point()
    )
    polygons = explode_polygons(land, []).selectExpr(
        "* EXCEPT (load)", "load AS n_vertices", f"{NEGLIGIBLE_LOAD} AS load"
    )
    tree, tiled = run_concurrently(
        spark,
        lambda: BoxTree(sites, []),
        lambda: checkpoint(
            assign_tiles_over_land(polygons, sites.selectExpr("*", "1D AS load"), load)
        ),
    )
    tiled_land = tiled.where("label IS NULL").withColumn("load", F.col("n_vertices"))
    cells, land_rings = run_concurrently(
        spark,
        lambda: _compute_tile_cells(tiled, tree),
        lambda: clipped_rings(tiled_land, []),
    )
    return _clip_to_land(cells, land_rings).withColumnRenamed("label", label_column)


def _compute_tile_cells(tiled: DataFrame, tree: BoxTree) -> DataFrame:
    """Compute and checkpoint the Voronoi cells per label and tile, in ``explode_polygons`` format."""
    label_type = tiled.schema["label"].dataType.simpleString()
    # Every site in a dense cluster next to a large tile is a candidate, so filter candidates in bounded buckets.
    buckets = tree.around_tiles(tiled, "label IS NOT NULL").groupBy(
        *TILE_COLUMNS, F.expr(f"node div {_NODES_PER_BUCKET} AS lot")
    )
    border_sites = map_batches(
        _collect_sites(buckets),
        _filter_border_sites,
        TILE_COLUMNS,
        f"label {label_type}, x double, y double",
    )
    candidates = union_by_name(
        tiled.where("label IS NOT NULL").select(*border_sites.columns), border_sites
    )
    groups = _collect_sites(
        candidates.repartition(task_count(tiled.sparkSession), *TILE_COLUMNS).groupBy(
            *TILE_COLUMNS
        )
    )
    cells = map_batches(
        groups,
        _build_voronoi_cells,
        TILE_COLUMNS,
        f"label {label_type}, geometry {GEOMETRY_TYPE}",
    )
    return checkpoint(
        explode_polygons(
            cells.toDF(*CLIP_TILE_COLUMNS, "label", "geometry"),
            ["label", *CLIP_TILE_COLUMNS],
        )
    )


def _clip_to_land(cells: DataFrame, land_rings: DataFrame) -> DataFrame:
    """Intersect each cell with the nearby land rings in its tile. A hole's negative weight cancels its shell's."""
    by = ["label", *CLIP_TILE_COLUMNS]
    land_rings = land_rings.select(
        *CLIP_TILE_COLUMNS,
        F.expr(f"if(area > 0, {SECOND_LAYER}, -{SECOND_LAYER}) AS weight"),
        F.expr("array(ring) AS polygon"),
        F.expr("size(ring) AS load"),
        *box("ring"),
    )
    bboxes_intersect = " AND ".join(
        f"share.{axis}_min <= {axis}_max AND {axis}_min <= share.{axis}_max"
        for axis in "xy"
    )
    nearby_rings = lookup_join(
        cells.select(*by, F.struct(*BBOX_COLUMNS).alias("share")),
        land_rings,
        CLIP_TILE_COLUMNS,
        "inner",
    ).where(bboxes_intersect)
    return assemble(overlay(union_by_name(cells, nearby_rings), by, in_both), by).drop(
        *CLIP_TILE_COLUMNS
    )


def _collect_sites(sites: GroupedData) -> DataFrame:
    return sites.agg(
        F.expr("collect_set(struct(label, x, y)) AS members"),
        F.expr("count(*) AS load"),
    )


def _iter_tiles(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.StructArray, np.ndarray, complex, float]]:
    """Yield each row's sites, as Arrow structs and as points, with the tile's lower left corner and size."""
    sizes = batch["tile_size"].to_numpy()
    for members, corner, size in zip(
        batch["members"], to_points(batch["tile_x"], batch["tile_y"]) * sizes, sizes
    ):
        yield members.values, to_points(*members.values.flatten()[1:]), corner, size


def _filter_border_sites(batch: pa.RecordBatch) -> Iterator[tuple]:
    for row_idx, (members, points, corner, size) in enumerate(_iter_tiles(batch)):
        border_sites = members.take(find_border_sites(points, corner, size))
        yield np.full(len(border_sites), row_idx), *border_sites.flatten()


def _build_voronoi_cells(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield the Voronoi cells of each tile, dissolved by label."""
    for row_idx, (members, points, corner, size) in enumerate(_iter_tiles(batch)):
        labels = members.field("label").dictionary_encode()
        cells, site_idx = compute_voronoi_cells(points, corner, size)
        edges = merge_duplicate_edges(
            build_ring_edges(
                cells,
                labels.indices.to_numpy()[site_idx].astype(np.int64),
                np.ones_like(site_idx),
            )
        )
        rings = trace_full_outline(compute_outline_by_sweep(SlabIndex(edges), covered))
        n_labels = len(labels.dictionary)
        order = np.argsort(rings.group)
        geometry = assemble_geometries(
            take_paths(rings.paths, order),
            rings.group[order],
            rings.area[order],
            n_labels,
        )
        yield np.full(n_labels, row_idx), labels.dictionary, geometry
