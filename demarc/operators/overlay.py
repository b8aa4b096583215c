"""Exact per-key polygon union, intersection and priority allocation, distributed by tile.

1. Polygons are shuffled by key and tile, so a skewed key is split into many small groups. Duplicate polygons are
   removed before the shuffle, and piles (clusters of near-duplicates) are reduced with a tree merge.
2. Each group traces the part of the result's outline that lies in its tile. Interior borders are dissolved here.
3. Outlines that cross tile borders are stitched in progressively larger blocks. Each ring is emitted once it closes.

The result has one row per ring, so no step holds a whole region. Coordinates are never snapped, and a union's rings
are bit-for-bit identical regardless of input order, partitioning or tiling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.kernels import outlines
from demarc.kernels.edges import SECOND_LAYER, unpack_layer_coverage
from demarc.kernels.merging import compute_merged_outline
from demarc.kernels.mosaics import merge_split_segments, extract_region_outlines
from demarc.kernels.outlines import (
    Rings,
    CoveragePredicate,
    OpenChains,
    compute_outline_by_sweep,
)
from demarc.kernels.ragged import (
    Paths,
    iter_bounded_slices,
    nest,
    counts_to_offsets,
    offsets_to_parent_indices,
    read_paths,
    mark_run_starts,
    unnest,
    write_paths,
)
from demarc.operators.batches import BATCH_LOAD, map_batches, checkpoint_batches
from demarc.operators.graphs import connected_components
from demarc.operators.joins import lookup_join, union_by_name
from demarc.operators.piles import collect_members, thin_piles, read_tile_members
from demarc.operators.tiling import TILE_COLUMNS, TileLoad, Tiling, assign_tiles
from demarc.operators.unfolding import explode_polygons
from demarc.workspace import cached, checkpoint, save_with_metrics, task_count

VERTICES_PER_TILE = TileLoad(target=1 << 16, limit=1 << 20)
VERTICES_PER_MOSAIC = TileLoad(target=1 << 14, limit=1 << 17)
VERTICES_PER_TASK = 1 << 20
BLOCK_SIDE = 16
CLIP_TILE_COLUMNS = ("square_size", "square_x", "square_y")
RING_COLUMNS = ("ring", "area", "perimeter")
_OUTLINE_SCHEMA = f"ring {shapes.PATH_TYPE}, area double, perimeter double, loose_ends {shapes.PATH_TYPE}"


def covered(cover: np.ndarray) -> np.ndarray:
    """Coverage predicate for a union."""
    return cover > 0


def uncovered(cover: np.ndarray) -> np.ndarray:
    """Coverage predicate for the complement of a union."""
    return cover <= 0


def covered_oddly(cover: np.ndarray) -> np.ndarray:
    """Coverage predicate for the even-odd rule, which defines the interior of self-intersecting rings."""
    return cover % 2 == 1


def in_both(cover: np.ndarray) -> np.ndarray:
    """Coverage predicate for the intersection of two layers."""
    first, second = unpack_layer_coverage(cover)
    return (first > 0) & (second > 0)


def union_rings(
    rows: DataFrame, by: Sequence[str], load: TileLoad = VERTICES_PER_TILE
) -> DataFrame:
    """Return the rings of the union of each key's ``geometry``."""
    return overlay(explode_polygons(rows, by), by, covered, load)


def union_rings_at_levels(
    rows: DataFrame, load: TileLoad = VERTICES_PER_TILE
) -> DataFrame:
    """Compute ``union_rings`` for shapes that each belong to a few regions, keyed by the struct array ``regions``.

    Each polygon is shuffled and sent to Python once per tile, and only then replicated to its regions.
    If overlapping polygons overload a tile, they are shuffled per region instead.
    Key fields must be scalar values.
    """
    key_type = rows.schema["regions"].dataType.elementType
    by = key_type.names
    with cached(explode_polygons(rows, ["regions"])) as polygons:
        tiling = assign_tiles(polygons, [], load)
        if tiling.has_piles:
            per_region = tiling.rows.selectExpr("* EXCEPT (regions)", "inline(regions)")
            tiling = thin_piles(tiling._replace(rows=per_region), by, load)
            traced = checkpoint_batches(trace_tiles(tiling.rows, by, covered))
        else:
            tiles = collect_members(tiling.rows, TILE_COLUMNS, "regions")
            traced = map_batches(
                tiles,
                _trace_regions,
                TILE_COLUMNS,
                f"_region {key_type.simpleString()}, {_OUTLINE_SCHEMA}",
            )
            traced = checkpoint_batches(
                traced.selectExpr("_region.*", "* EXCEPT (_region)")
            )
    return stitch_outlines(traced, by, tiling.smallest, tiling.extent)


def union_segments(
    rows: DataFrame, by: Sequence[str], load: TileLoad = VERTICES_PER_TILE
) -> DataFrame:
    """Return the outline of ``union_rings`` as one row per line segment (``stretch``), with its source ``edge``.

    Both columns hold two vertices in ascending order. ``is_forward`` is true if the region lies on their left.
    """
    output_schema = (
        f"edge {shapes.PATH_TYPE}, is_forward boolean, stretch {shapes.PATH_TYPE}"
    )
    with cached(explode_polygons(rows, by)) as polygons:
        tiled = thin_piles(assign_tiles(polygons, by, load), by, load).rows
        segments = checkpoint_batches(
            map_batches(
                collect_members(tiled, [*by, *TILE_COLUMNS]),
                _extract_segments,
                by,
                output_schema,
            )
        )
    # A segment that spans tiles gets each endpoint from a different tile. Sorting along the edge pairs them up.
    sort_key = "struct(stretch[0].x, stretch[0].y * signum(edge[1].y - edge[0].y), stretch[0] AS vertex)"
    stitched = (
        segments.where("size(stretch) = 1")
        .groupBy(*by, "edge", "is_forward")
        .agg(F.expr(f"sort_array(collect_list({sort_key})).vertex AS ends"))
        .selectExpr("*", "explode(sequence(1, size(ends), 2)) AS first")
        .selectExpr(*by, "edge", "is_forward", "slice(ends, first, 2) AS stretch")
    )
    return segments.where("size(stretch) = 2").union(stitched)


def gap_rings(rows: DataFrame, load: TileLoad = VERTICES_PER_TILE) -> DataFrame:
    """Return the rings of the bounded gaps that no ``geometry`` covers. May include holes that belong to no gap."""
    traced, tiling = _tile_and_trace(explode_polygons(rows, []), [], uncovered, load)
    return stitch_outlines(
        _drop_outer_boundaries(traced, load), [], tiling.smallest, tiling.extent
    )


def clipped_rings(tiled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the rings of each key's union clipped to each tile, given tiled ``explode_polygons`` output.

    The tile is added to the key as ``CLIP_TILE_COLUMNS``. Tiling replicates polygons within their input
    partitions, so they are first repartitioned according to the total vertex count.
    """
    keys = [*CLIP_TILE_COLUMNS, *by]
    polygons = tiled.withColumnsRenamed(dict(zip(TILE_COLUMNS, CLIP_TILE_COLUMNS)))
    bounds = (
        f"(square_{axis} + {offset}) * square_size"
        for offset in (0, 1)
        for axis in "xy"
    )
    tile_loads, metrics = save_with_metrics(
        polygons.groupBy(*keys).agg(F.sum("load").alias("load")),
        total="zeroifnull(sum(load))",
        heaviest="zeroifnull(max(load))",
    )
    clip_boxes = explode_polygons(
        tile_loads.withColumn("geometry", shapes.rectangle(*bounds)), keys, SECOND_LAYER
    )
    n_tasks = max(
        tiled.sparkSession.sparkContext.defaultParallelism,
        math.ceil(metrics["total"] / VERTICES_PER_TASK),
    )
    # The overlay can reuse a partitioning by key, but a skewed key must not end up in a single task.
    partition_keys = keys if metrics["heaviest"] <= VERTICES_PER_TILE.target else []
    return overlay(
        union_by_name(polygons, clip_boxes).repartition(n_tasks, *partition_keys),
        keys,
        in_both,
    )


def overlay(
    polygons: DataFrame,
    by: Sequence[str],
    rule: CoveragePredicate,
    load: TileLoad = VERTICES_PER_TILE,
) -> DataFrame:
    """Return the rings of the area that ``rule`` selects per key from ``explode_polygons`` output.

    Columns are ``by``, ``ring``, ``area`` (negative for a hole) and ``perimeter``. A polygon's ``weight`` identifies
    its layer, and is 1 or ``SECOND_LAYER``. Null is a valid key.
    """
    traced, tiling = _tile_and_trace(polygons, by, rule, load)
    return stitch_outlines(traced, by, tiling.smallest, tiling.extent)


def allocate_by_priority(
    polygons: DataFrame, load: TileLoad = VERTICES_PER_MOSAIC
) -> DataFrame:
    """Assign each area in ``explode_polygons`` output to the smallest positive weight that covers it.

    Returns the rings of each ``weight`` that receives any area, as in ``overlay``. Neighbours have identical vertices
    along shared borders. Polygons are never compared pairwise, so the cost is linear in the overlap depth.
    """
    with cached(
        polygons.select("polygon", "weight", "load", *shapes.BBOX_COLUMNS)
    ) as cached_polygons:
        tiling = thin_piles(
            assign_tiles(cached_polygons, [], load), [], load, in_layers=False
        )
        tiles = collect_members(tiling.rows, TILE_COLUMNS).repartition(
            task_count(polygons.sparkSession)
        )
        traced = checkpoint_batches(
            map_batches(
                tiles, _allocate_batch, TILE_COLUMNS, f"weight long, {_OUTLINE_SCHEMA}"
            )
        )
    return stitch_outlines(traced, ["weight"], tiling.smallest, tiling.extent)


def trace_tiles(
    tiled: DataFrame, by: Sequence[str], rule: CoveragePredicate
) -> DataFrame:
    """Trace each tile's outline into closed rings and open chains whose ``loose_ends`` continue in other tiles."""
    return map_batches(
        collect_members(tiled, [*by, *TILE_COLUMNS]),
        partial(_trace_batch, rule=rule),
        [*by, *TILE_COLUMNS],
        _OUTLINE_SCHEMA,
    )


def stitch_outlines(
    traced: DataFrame, by: Sequence[str], min_tile_size: float, extent: float
) -> DataFrame:
    """Stitch the open chains in materialized ``trace_tiles`` output and return all rings."""
    closed_rings = []
    block_size = min_tile_size * BLOCK_SIDE
    while block_size < extent:
        closed_rings.append(traced.where("loose_ends IS NULL"))
        size_expr = f"greatest(tile_size, {block_size}D)"
        block_chains = traced.where("loose_ends IS NOT NULL").selectExpr(
            *by,
            "ring",
            "loose_ends",
            f"floor(tile_x * tile_size / {size_expr}) AS tile_x",
            f"floor(tile_y * tile_size / {size_expr}) AS tile_y",
            f"{size_expr} AS tile_size",
        )
        traced = checkpoint_batches(
            _stitch_strands(block_chains, [*by, *TILE_COLUMNS], last=False)
        )
        block_size *= BLOCK_SIDE
    closed_rings.append(traced.where("loose_ends IS NULL"))
    closed_rings.append(
        _stitch_strands(traced.where("loose_ends IS NOT NULL"), by, last=True)
    )
    return union_by_name(*(rings.select(*by, *RING_COLUMNS) for rings in closed_rings))


def _tile_and_trace(
    polygons: DataFrame, by: Sequence[str], rule: CoveragePredicate, load: TileLoad
) -> tuple[DataFrame, Tiling]:
    with cached(
        polygons.select(*by, "polygon", "weight", "load", *shapes.BBOX_COLUMNS)
    ) as cached_polygons:
        tiling = assign_tiles(cached_polygons, by, load)
        # Under the even-odd rule, a fully covered polygon still affects the result.
        if rule is not covered_oddly:
            tiling = thin_piles(tiling, by, load)
        return checkpoint_batches(trace_tiles(tiling.rows, by, rule)), tiling


def _drop_outer_boundaries(traced: DataFrame, load: TileLoad) -> DataFrame:
    """Drop the open chains of boundaries that are too large to be holes in any gap, without stitching them.

    Chains are linked by their endpoints only, and each contributes a partial sum to the signed area of its cycle.
    """
    rings = traced.where("loose_ends IS NULL")
    chains = traced.where("loose_ends IS NOT NULL")
    chains, metrics = save_with_metrics(
        chains.withColumn("node", F.monotonically_increasing_id()),
        n_vertices="coalesce(sum(size(ring)), 0)",
        y="first(ring[0].y)",
    )
    if metrics["n_vertices"] <= load.limit:
        return traced

    def trapezoid_area_expr(a: str, b: str) -> str:
        return f"({a}.x - {b}.x) * ({a}.y + {b}.y - 2 * {metrics['y']!r}D) / 2"

    endpoints = "stack(2, slice(loose_ends, 1, 2), ring[0], false, slice(loose_ends, 3, 2), element_at(ring, -1), true)"
    sort_key = ", ".join(
        f"end.{axis} * signum(edge[1].{axis} - edge[0].{axis})" for axis in "xy"
    )
    area_terms = f"transform(ring, (head, i) -> {trapezoid_area_expr('ring[greatest(i - 1, 0)]', 'head')})"
    links = checkpoint(
        chains.withColumn(
            "area",
            F.expr(f"aggregate({area_terms}, 0D, (total, part) -> total + part)"),
        )
        .selectExpr("node", "area", f"{endpoints} AS (edge, end, leaves)")
        .withColumn(
            "next",
            F.expr(
                f"lead((node, end)) OVER (PARTITION BY edge ORDER BY {sort_key}, leaves)"
            ),
        )
        .where("leaves")
        .selectExpr(
            "node",
            "next.node AS next",
            f"area + {trapezoid_area_expr('end', 'next.end')} AS area",
        )
    )
    labelled = lookup_join(
        links,
        connected_components(links.selectExpr("node AS a", "next AS b")),
        "node",
        "inner",
    )
    cycles = checkpoint(labelled.groupBy("component").agg(F.sum("area").alias("area")))
    max_gap_area = (
        union_by_name(cycles, rings).selectExpr("greatest(max(area), 0D)").first()[0]
    )
    # The factor of 2 and the extra square metre leave ample margin for rounding error in these sums.
    outer_links = lookup_join(
        labelled,
        cycles.where(F.col("area") < -2 * max_gap_area - 1),
        "component",
        "left_semi",
    )
    return rings.union(
        lookup_join(chains, outer_links, "node", "left_anti").drop("node")
    )


def _stitch_strands(chains: DataFrame, keys: Sequence[str], last: bool) -> DataFrame:
    groups = chains.groupBy(*keys).agg(
        F.expr("collect_list(struct(ring, loose_ends)) AS members"),
        F.expr("coalesce(sum(size(ring)), 0) AS load"),
    )
    return map_batches(groups, partial(_stitch_batch, last=last), keys, _OUTLINE_SCHEMA)


def _trace_batch(batch: pa.RecordBatch, rule: CoveragePredicate) -> Iterator[tuple]:
    members, tile_min, tile_max = read_tile_members(batch)
    outline = (
        compute_outline_by_sweep(members.slabs(), rule)
        if rule is covered_oddly
        else compute_merged_outline(members, rule)
    )
    return _outline_rows(*outlines.trace_tile_outline(outline, tile_min, tile_max))


def _trace_regions(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Group each tile's members by their ``regions`` and run ``_trace_batch`` on the groups."""
    members, offsets = unnest(batch["members"])
    regions, region_offsets = unnest(members.field("regions"))
    member_idx = offsets_to_parent_indices(region_offsets)
    codes = (
        field.dictionary_encode(null_encoding="encode").indices.to_numpy()
        for field in regions.flatten()
    )
    keys = np.stack([*codes, offsets_to_parent_indices(offsets)[member_idx]])
    order = np.lexsort(keys)
    starts = np.flatnonzero(mark_run_starts(*keys[:, order]))
    tile_idx = keys[-1, order[starts]]
    sorted_members = members.take(member_idx[order])
    groups = (
        batch.select(TILE_COLUMNS)
        .take(tile_idx)
        .append_column("members", nest(sorted_members, np.append(starts, len(order))))
    )
    for chunk in iter_bounded_slices(
        np.add.reduceat(sorted_members.field("load").to_numpy(), starts), BATCH_LOAD
    ):
        for group, *columns in _trace_batch(groups[chunk], covered):
            yield tile_idx[chunk][group], regions.take(
                order[starts[chunk][group]]
            ), *columns


def _allocate_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
    members, tile_min, tile_max = read_tile_members(batch)
    outline, tile_idx, weight = extract_region_outlines(
        merge_split_segments(members.merged())
    )
    for region, *columns in _outline_rows(
        *outlines.trace_tile_outline(outline, tile_min[tile_idx], tile_max[tile_idx])
    ):
        yield tile_idx[region], weight[region], *columns


def _extract_segments(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each group's outline segments, keeping only the endpoints that lie in its tile."""
    members, tile_min, tile_max = read_tile_members(batch)
    points, group, tail, head, source, target = outline = compute_merged_outline(
        members, covered
    )
    is_forward = source < target
    endpoints = np.where(is_forward, [tail, head], [head, tail]).T
    in_tile = outlines.nodes_in_tile(outline, tile_min, tile_max)[endpoints]
    has_endpoint = in_tile.any(axis=1)
    edges = np.where(is_forward, [source, target], [target, source]).T[has_endpoint]
    source_edges = Paths(edges.ravel(), 2 * np.arange(len(edges) + 1))
    segments = Paths(
        points[endpoints[in_tile]], counts_to_offsets(in_tile[has_endpoint].sum(axis=1))
    )
    yield group[tail[has_endpoint]], write_paths(source_edges), is_forward[
        has_endpoint
    ], write_paths(segments)


def _stitch_batch(batch: pa.RecordBatch, last: bool) -> Iterator[tuple]:
    members, offsets = unnest(batch["members"])
    ends = read_paths(members.field("loose_ends")).points.reshape(-1, 4)
    rings, chains = outlines.join(
        OpenChains(
            read_paths(members.field("ring")), offsets_to_parent_indices(offsets), ends
        )
    )
    if last and len(chains.group):
        raise ValueError(
            f"An outline does not close near {chains.paths.points[0]}; validate the input shapes."
        )
    return _outline_rows(rings, chains)


def _outline_rows(rings: Rings, chains: OpenChains) -> Iterator[tuple]:
    n_chains = len(chains.group)
    ends = write_paths(Paths(chains.ends.ravel(), 4 * np.arange(n_chains + 1)))
    null_measures = pa.nulls(n_chains, pa.float64())
    yield rings.group, write_paths(rings.paths), rings.area, rings.length, pa.nulls(
        len(rings.group), ends.type
    )
    yield chains.group, write_paths(chains.paths), null_measures, null_measures, ends
