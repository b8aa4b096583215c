"""Validate geometries and repair invalid ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.functions.shapes import n_vertices
from demarc.kernels.ragged import offsets_to_parent_indices, read_paths, unnest
from demarc.kernels.relations import check_ogc_validity
from demarc.operators.batches import map_batches
from demarc.operators.dissolve import assemble, dissolve
from demarc.operators.overlay import covered_oddly, overlay
from demarc.operators.unfolding import explode_polygons
from demarc.workspace import checkpoint

_IS_FINITE = "coalesce(abs(v.x) < double('inf') AND abs(v.y) < double('inf'), false)"
_STRUCTURAL_ERROR = f"""CASE
    WHEN geometry IS NULL OR size(geometry) = 0 THEN 'no_shape'
    WHEN exists(geometry, p -> exists(p, ring -> exists(ring, v -> NOT {_IS_FINITE}))) THEN 'bad_coordinate'
    WHEN exists(geometry, p -> p IS NULL OR size(p) = 0 OR exists(p, ring -> ring IS NULL OR size(ring) < 4))
        THEN 'short_ring'
    WHEN exists(flatten(geometry), ring -> ring[0] <> element_at(ring, -1)) THEN 'open_ring'
END"""


def with_validity(df: DataFrame) -> DataFrame:
    """Add a ``status`` column with the first validation error in each row's ``geometry``, or ``valid``.

    The errors are ``no_shape``, ``bad_coordinate``, ``short_ring``, ``open_ring`` and ``bad_topology``, which covers
    any other violation of the OGC multipolygon rules. Repeated vertices and either ring orientation are allowed.
    """
    prechecked = df.withColumn("_fault", F.expr(_STRUCTURAL_ERROR)).withColumn(
        "load", n_vertices()
    )
    validated = map_batches(
        prechecked, _check_topology, [*df.columns, "_fault"], "_is_valid boolean"
    )
    return validated.selectExpr(
        *df.columns,
        "coalesce(_fault, if(_is_valid, 'valid', 'bad_topology')) AS status",
    )


def make_valid(df: DataFrame, id_col: str) -> DataFrame:
    """Return a valid ``geometry`` for each ``id_col`` value whose input geometry encloses any area.

    Null and non-finite vertices are dropped and rings are closed. Each polygon is then filled using the even-odd
    rule, which resolves self-intersections and fills holes that lie outside their shell. Finally, the polygons are
    dissolved.
    """
    polygons = df.selectExpr(
        id_col, "posexplode(geometry) AS (polygon_no, rings)"
    ).selectExpr(
        id_col,
        "polygon_no",
        f"filter(transform(rings, ring -> filter(ring, v -> {_IS_FINITE})), ring -> array_size(ring) >= 3) AS rings",
    )
    # Treat each ring as a separate polygon, because an invalid hole may lie outside its shell's bounding box.
    closed = polygons.withColumn(
        "geometry",
        F.expr("transform(rings, ring -> array(concat(ring, array(ring[0]))))"),
    )
    keys = [id_col, "polygon_no"]
    filled = checkpoint(
        assemble(overlay(explode_polygons(closed, keys), keys, covered_oddly), keys)
    )
    return dissolve(filled, [id_col]).select(id_col, "geometry")


def _check_topology(batch: pa.RecordBatch) -> Iterator[tuple]:
    well_formed_idx = np.flatnonzero(batch["_fault"].is_null())
    polygons, polygon_offsets = unnest(batch["geometry"].take(well_formed_idx))
    rings, ring_offsets = unnest(polygons)
    polygon_idx = offsets_to_parent_indices(ring_offsets)
    shape_idx = well_formed_idx[offsets_to_parent_indices(polygon_offsets)[polygon_idx]]
    yield np.arange(len(batch)), check_ogc_validity(
        read_paths(rings), polygon_idx, shape_idx, len(batch)
    )
