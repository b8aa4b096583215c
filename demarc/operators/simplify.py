"""Topology-preserving simplification that keeps a layer's shared borders aligned and every shape valid.

Junction vertices, where borders diverge, are *pinned*, and each arc between pins is simplified identically in every
shape that shares it. A shape that would become invalid retains and pins more vertices, and its neighbours are then
simplified again. This repeats until no new pins are required.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.functions.shapes import GEOMETRY_TYPE, PATH_TYPE, n_vertices
from demarc.kernels import ragged
from demarc.kernels.distances import compute_vertex_tolerances
from demarc.kernels.edges import assign_node_ids
from demarc.kernels.ragged import Paths
from demarc.kernels.relations import check_ogc_validity
from demarc.operators.batches import map_batches
from demarc.operators.joins import lookup_join, materialize_lookup
from demarc.workspace import save_with_metrics, scratch_table

_MAX_HALVINGS = 12


def simplify(shapes: DataFrame, id_column: str, tolerance: float) -> DataFrame:
    """Return the simplified ``geometry`` of each valid shape, keyed by the unique ``id_column``.

    Vertices are removed but never moved, all polygons and holes are preserved, and no ring deviates by more than
    ``tolerance``. ``shapes`` is read several times and should be materialized.
    """
    rings = shapes.selectExpr(id_column, "explode(flatten(geometry)) AS ring")
    vertices = rings.selectExpr(id_column, "inline(ring)")
    pins = lookup_join(
        vertices, materialize_lookup(find_junctions(rings)), ["x", "y"], "left_semi"
    )
    pending = lookup_join(
        shapes.select(id_column, "geometry"),
        _collect_pinned_vertices(pins, id_column, "pins"),
        id_column,
    )
    result = None
    while True:
        with_load = pending.withColumn("load", n_vertices())
        output_schema = f"thinned {GEOMETRY_TYPE}, needs {PATH_TYPE}"
        simplified, metrics = save_with_metrics(
            map_batches(
                with_load,
                partial(_simplify_batch, tolerance=tolerance),
                [id_column, "geometry", "pins"],
                output_schema,
            ),
            **({} if result is None else {"save": scratch_table}),
            n_shapes="count_if(size(needs) > 0)",
        )
        unchanged = (
            []
            if result is None
            else [
                lookup_join(
                    result, simplified.select(id_column), id_column, "left_anti"
                )
            ]
        )
        result = simplified.unionByName(*unchanged) if unchanged else simplified
        if not metrics["n_shapes"]:
            return result.selectExpr(id_column, "thinned AS geometry")
        required_pins = materialize_lookup(
            simplified.selectExpr("inline(needs)").distinct()
        )
        new_pins = _collect_pinned_vertices(
            lookup_join(vertices, required_pins, ["x", "y"], "left_semi"),
            id_column,
            "added",
        )
        pending = lookup_join(result, new_pins, id_column, "inner").selectExpr(
            id_column, "geometry", "concat(coalesce(pins, array()), added) AS pins"
        )


def find_junctions(rings: DataFrame) -> DataFrame:
    """Return the ``x``, ``y`` where three or more distinct edges meet, detected by differing pairs of neighbours."""
    deduplicated = rings.selectExpr(
        "filter(ring, (v, i) -> i > 0 AND v <> ring[i - 1]) AS ring"
    )
    prev_hash, next_hash = (
        f"xxhash64(ring[pmod(place {offset}, size(ring))])" for offset in ("- 1", "+ 1")
    )
    vertices = deduplicated.selectExpr(
        "ring", "posexplode(ring) AS (place, v)"
    ).selectExpr("v.x", "v.y", f"{prev_hash} ^ {next_hash} AS sides")
    return (
        vertices.groupBy("x", "y")
        .agg(F.expr("min(sides) <> max(sides) AS forks"))
        .where("forks")
        .drop("forks")
    )


def _collect_pinned_vertices(
    pins: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    return pins.groupBy(id_column).agg(
        F.expr(f"collect_list(struct(x, y)) AS {output_column}")
    )


def _simplify_batch(batch: pa.RecordBatch, tolerance: float) -> Iterator[tuple]:
    polygons, polygon_offsets = ragged.unnest(batch["geometry"])
    ring_lists, ring_offsets = ragged.unnest(polygons)
    polygon_idx = ragged.offsets_to_parent_indices(ring_offsets)
    shape_idx = ragged.offsets_to_parent_indices(polygon_offsets)[polygon_idx]
    input_rings = ragged.read_paths(ring_lists)
    edge_starts, ring_idx = ragged.find_edge_starts(input_rings)
    rings = Paths(
        input_rings.points[edge_starts],
        np.searchsorted(edge_starts, input_rings.offsets),
    )

    importance = compute_vertex_tolerances(
        rings,
        *_rank_and_pin_vertices(
            rings, shape_idx[ring_idx], ragged.read_paths(batch["pins"])
        ),
    )
    third_highest = importance[np.lexsort((-importance, ring_idx))][
        np.minimum(rings.offsets[:-1] + 2, rings.offsets[1:] - 1)
    ]
    keep_mask = (importance > tolerance) | (importance >= third_highest[ring_idx])
    needs_check = np.ones(len(batch), bool)
    for threshold in [*(tolerance / 2 ** np.arange(1, _MAX_HALVINGS)), -1]:
        candidate_rings = ragged.take_paths(
            ragged.filter_points(rings, keep_mask), needs_check[shape_idx]
        )
        needs_check = ~check_ogc_validity(
            _close_rings(candidate_rings),
            polygon_idx[needs_check[shape_idx]],
            shape_idx[needs_check[shape_idx]],
            len(batch),
        )
        if not needs_check.any():
            break
        keep_mask |= needs_check[shape_idx[ring_idx]] & (importance > threshold)

    simplified = ragged.write_paths(
        _close_rings(ragged.filter_points(rings, keep_mask))
    )
    needs_pin = keep_mask & np.isin(
        ring_idx, ring_idx[keep_mask & (importance <= tolerance)]
    )
    pin_offsets = ragged.counts_to_offsets(
        np.bincount(shape_idx[ring_idx[needs_pin]], minlength=len(batch))
    )
    yield (
        np.arange(len(batch)),
        ragged.nest(ragged.nest(simplified, ring_offsets), polygon_offsets),
        ragged.write_paths(Paths(rings.points[needs_pin], pin_offsets)),
    )


def _rank_and_pin_vertices(
    rings: Paths, shape_idx: np.ndarray, pins: Paths
) -> tuple[np.ndarray, np.ndarray]:
    """Rank vertices by position and flag the pinned ones. If a ring has no pins, pin its lowest-ranked vertex."""
    node_ids, _ = assign_node_ids(
        np.append(rings.points, pins.points),
        np.append(shape_idx, ragged.offsets_to_parent_indices(pins.offsets)),
    )
    rank = node_ids[: len(shape_idx)]
    ring_idx = ragged.offsets_to_parent_indices(rings.offsets)
    is_pinned = np.isin(rank, node_ids[len(shape_idx) :])
    is_pinned[ragged.argmax_per_group(ring_idx, np.where(is_pinned, 1, -rank))] = True
    return rank, is_pinned


def _close_rings(rings: Paths) -> Paths:
    sizes = np.diff(rings.offsets)
    ring_idx, position = ragged.expand_ranges(np.zeros_like(sizes), sizes + 1)
    return Paths(
        rings.points[rings.offsets[ring_idx] + position % sizes[ring_idx]],
        ragged.counts_to_offsets(sizes + 1),
    )
