"""Dissolve polygons into one region per key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarc.functions.shapes import GEOMETRY_TYPE
from demarc.kernels.merging import compute_merged_outline, read_members
from demarc.kernels.outlines import assemble_geometries, trace_full_outline
from demarc.kernels.ragged import (
    Paths,
    offsets_to_parent_indices,
    read_paths,
    take_paths,
    unnest,
)
from demarc.operators.batches import map_batches
from demarc.operators.joins import (
    lookup_join,
    materialize_lookup_with_stats,
    union_by_name,
)
from demarc.operators.overlay import VERTICES_PER_TILE, covered, overlay
from demarc.operators.tiling import TileLoad, is_overloaded, with_box_hash
from demarc.operators.unfolding import explode_polygons
from demarc.workspace import checkpoint

MEASURES = ("area", "perimeter", "n_parts", "n_holes")


def dissolve(
    rows: DataFrame,
    by: Sequence[str],
    *attributes: Column,
    drop_null_keys: bool = True,
    load: TileLoad = VERTICES_PER_TILE,
) -> DataFrame:
    """Group rows by key and union their ``geometry``.

    Shared boundaries are removed, overlaps and duplicates count once, and gaps of any size are preserved. The result
    has the keys, the aggregates given as ``attributes``, the ``MEASURES`` and the merged ``geometry``; a key with no
    shapes gets zeros and an empty list. Rows with a null key are dropped unless ``drop_null_keys`` is false.

    Each region's outline must fit in a single row. ``merge_regions`` has no such limit.
    """
    if drop_null_keys:
        rows = rows.dropna(subset=list(by))
    return dissolve_keys(
        rows, by, rows.groupBy(*by).agg(*attributes) if attributes else None, load
    )


def dissolve_keys(
    rows: DataFrame,
    by: Sequence[str],
    keys: DataFrame | None = None,
    load: TileLoad = VERTICES_PER_TILE,
) -> DataFrame:
    """Dissolve using the regions and attributes in ``keys`` (see ``measure_rings``), or all keys by default.

    Most regions have only one or a few shapes. These are merged directly in a single shuffle, and only large regions
    are tiled. Both paths give the same result, and ``rows`` and ``keys`` are evaluated once regardless of the split.
    """
    polygons = checkpoint(explode_polygons(rows, by, outer=keys is None))
    small_region_load = load._replace(limit=min(4 * load.target, load.limit))
    size_flags = (
        with_box_hash(polygons.where("load > 0"))
        .groupBy(*by)
        .agg(F.expr(f"{is_overloaded(small_region_load)} AS is_large"))
    )
    large_regions, metrics = materialize_lookup_with_stats(
        size_flags.where("is_large"), n_regions="count(*)"
    )
    if not metrics["n_regions"]:
        return _dissolve_small_regions(polygons, by, keys)
    keys = polygons.select(*by) if keys is None else checkpoint(keys)
    small_polygons, small_keys = (
        lookup_join(df, large_regions, by, "left_anti") for df in (polygons, keys)
    )
    large_polygons, large_keys = (
        lookup_join(df, large_regions, by, "left_semi") for df in (polygons, keys)
    )
    large_dissolved = assemble(
        overlay(large_polygons.where("load > 0"), by, covered, load), by, large_keys
    )
    return _dissolve_small_regions(small_polygons, by, small_keys).unionByName(
        large_dissolved
    )


def first_non_null(column: str, order_by: Sequence[str]) -> Column:
    """Build an aggregate for the first non-null ``column`` by ``order_by``, nulls last; ties use the smallest value."""
    sort_keys = ", ".join(f"{key} IS NULL, {key}" for key in order_by)
    return F.expr(
        f"min_by({column}, if({column} IS NULL, null, struct({sort_keys}, {column}))) AS {column}"
    )


def measure_rings(
    rings: DataFrame,
    by: Sequence[str],
    keys: DataFrame | None = None,
    *extra_aggregates: Column,
) -> DataFrame:
    """Compute the ``MEASURES`` and any ``extra_aggregates`` over each key's rings.

    Every key in ``keys`` gets a row, even if it has no rings. If ``keys`` has additional columns, it must have one row
    per key, and those columns are passed through.
    """
    return _aggregate_per_key(
        rings,
        by,
        keys,
        F.expr("coalesce(sum(area), 0D) AS area"),
        F.expr("coalesce(sum(perimeter), 0D) AS perimeter"),
        F.expr("count_if(area > 0) AS n_parts"),
        F.expr("count_if(area < 0) AS n_holes"),
        *extra_aggregates,
    )


def assemble(
    rings: DataFrame, by: Sequence[str], keys: DataFrame | None = None
) -> DataFrame:
    """Assemble each key's rings into one ``geometry``, alongside the columns from ``measure_rings``."""
    regions = measure_rings(
        rings,
        by,
        keys,
        F.expr("collect_list(if(ring IS NULL, null, struct(area, ring))) AS rings"),
        F.expr("coalesce(sum(array_size(ring)), 0) AS load"),
    )
    return map_batches(
        regions, _assemble_batch, regions.columns[:-2], f"geometry {GEOMETRY_TYPE}"
    )


def _aggregate_per_key(
    rows: DataFrame, by: Sequence[str], keys: DataFrame | None, *aggregates: Column
) -> DataFrame:
    if keys is None:
        return rows.groupBy(*by).agg(*aggregates)
    passthrough_columns = (
        F.expr(f"first({name}, true) AS {name}")
        for name in keys.columns
        if name not in by
    )
    return union_by_name(rows, keys).groupBy(*by).agg(*passthrough_columns, *aggregates)


def _dissolve_small_regions(
    polygons: DataFrame, by: Sequence[str], keys: DataFrame | None
) -> DataFrame:
    regions = _aggregate_per_key(
        polygons,
        by,
        keys,
        F.expr(
            "collect_set(if(polygon IS NULL, null, struct(weight, polygon))) AS members"
        ),
        F.expr("coalesce(sum(load), 0) AS load"),
    )
    output_schema = f"area double, perimeter double, n_parts long, n_holes long, geometry {GEOMETRY_TYPE}"
    return map_batches(regions, _merge, regions.columns[:-2], output_schema)


def _merge(batch: pa.RecordBatch) -> Iterator[tuple]:
    rings = trace_full_outline(
        compute_merged_outline(read_members(batch["members"]), covered)
    )
    n_groups = len(batch)
    sums = (
        np.bincount(rings.group, values, n_groups).astype(float)
        for values in (rings.area, rings.length)
    )
    counts = (
        np.bincount(rings.group[mask], minlength=n_groups)
        for mask in (rings.area > 0, rings.area < 0)
    )
    yield np.arange(n_groups), *sums, *counts, _build_geometries(
        rings.paths, rings.group, rings.area, n_groups
    )


def _assemble_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
    members, offsets = unnest(batch["rings"])
    rings = read_paths(members.field("ring"))
    area = members.field("area").to_numpy()
    yield np.arange(len(batch)), _build_geometries(
        rings, offsets_to_parent_indices(offsets), area, len(batch)
    )


def _build_geometries(
    rings: Paths, group: np.ndarray, area: np.ndarray, n_groups: int
) -> pa.Array:
    """Build one geometry per group, sorting rings by first edge so the result is independent of input order."""
    starts = rings.offsets[:-1]
    order = np.lexsort((rings.points[starts + 1], rings.points[starts], group))
    return assemble_geometries(
        take_paths(rings, order), group[order], area[order], n_groups
    )
