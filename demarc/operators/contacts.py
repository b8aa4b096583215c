"""Spatial self-joins that find intersecting polygons and shared boundary segments."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.functions.shapes import BBOX_COLUMNS
from demarc.kernels.edges import (
    SECOND_LAYER,
    merge_duplicate_edges,
    read_polygons,
    build_ring_edges,
    trim_rings,
    trim_to_windows,
)
from demarc.kernels.exact import compute_orientation
from demarc.kernels.ragged import (
    Paths,
    offsets_to_parent_indices,
    read_paths,
    to_points,
    unnest,
)
from demarc.kernels.relations import relate_layers
from demarc.operators.batches import BATCH_LOAD, map_batches
from demarc.operators.box_join import OTHER_PREFIX, box_self_join
from demarc.operators.joins import lookup_join
from demarc.operators.overlay import in_both
from demarc.workspace import checkpoint, task_count

_HEADING_BUCKETS = 1024
_CONTACT_SCHEMA = "adjoin boolean, clash boolean, common_area double"
_SEGMENT_ENDPOINTS = (
    "x_min AS x0",
    "if(falls, y_max, y_min) AS y0",
    "x_max AS x1",
    "if(falls, y_min, y_max) AS y1",
)
_INTERSECTION_BOX = (
    "greatest(x_min, other_x_min) AS x_min",
    "greatest(y_min, other_y_min) AS y_min",
    "least(x_max, other_x_max) AS x_max",
    "least(y_max, other_y_max) AS y_max",
)


def contacts(
    polygons: DataFrame,
    id_column: str,
    keep_columns: Sequence[str] = (),
    where: str = "true",
) -> DataFrame:
    """Return one row per pair of intersecting polygons with different ``id_column`` values.

    ``polygons`` comes from ``checkpoint_polygons``. The result has ``id_column`` and ``keep_columns`` for both
    polygons, prefixed with ``other_`` for the second, and:

    - ``adjoin``: they share a boundary segment or some area
    - ``clash``: they overlap, or their shared boundary does not match vertex for vertex
    - ``common_area``: the area of their intersection

    ``where`` is a SQL predicate on the columns of both polygons that filters pairs before the exact test. It must
    be symmetric.

    Candidate pairs are found by bounding box and grouped by the polygon with more vertices (``host``). That polygon
    is sent once per bucket of neighbours, and buckets are sized to hold at least as many vertices as it has. This
    avoids copying a long boundary for every neighbour.
    """
    output_columns = [id_column, *keep_columns]
    is_larger = f"(load, polygon_id) > ({OTHER_PREFIX}load, {OTHER_PREFIX}polygon_id)"
    pairs = checkpoint(
        box_self_join(polygons.drop("polygon"), id_column)
        .where(where)
        .selectExpr(
            f"if({is_larger}, polygon_id, {OTHER_PREFIX}polygon_id) AS host",
            f"if({is_larger}, {OTHER_PREFIX}polygon_id, polygon_id) AS polygon_id",
            f"least(load, {OTHER_PREFIX}load) / greatest(load, {OTHER_PREFIX}load, {BATCH_LOAD}) AS share_of_lot",
            f"struct({', '.join(_INTERSECTION_BOX)}) AS window",
        )
    )
    bucket_counts = (
        pairs.groupBy("host")
        .agg(F.expr("ceil(sum(share_of_lot)) AS n_lots"))
        .where("n_lots > 1")
    )
    polygon_lookup = polygons.selectExpr(
        "polygon_id", f"struct({', '.join(output_columns)}) AS kept", "polygon", "load"
    )
    neighbours = (
        lookup_join(
            lookup_join(pairs, bucket_counts, "host"),
            polygon_lookup,
            "polygon_id",
            "inner",
        )
        .groupBy("host", F.expr("pmod(xxhash64(polygon_id), n_lots) AS lot"))
        .agg(
            F.expr("collect_list(struct(kept, window, polygon)) AS guests"),
            F.expr("sum(load) AS their_load"),
        )
    )
    buckets = lookup_join(
        neighbours,
        polygon_lookup.withColumnRenamed("polygon_id", "host"),
        "host",
        "inner",
    )
    buckets = buckets.withColumn("load", F.expr("load + their_load"))
    buckets = buckets.repartition(task_count(polygons.sparkSession), "host", "lot")
    struct_type = polygon_lookup.schema["kept"].dataType.simpleString()
    matches = map_batches(
        buckets,
        _find_contacts,
        [],
        f"own {struct_type}, other {struct_type}, {_CONTACT_SCHEMA}",
        2 * BATCH_LOAD,
    )
    return matches.selectExpr(
        "own.*",
        *(f"other.{name} AS {OTHER_PREFIX}{name}" for name in output_columns),
        "* EXCEPT (own, other)",
    )


def find_shared_segments(outlines: DataFrame, key: str) -> DataFrame:
    """Find the segments where the outlines of two keys coincide exactly, whether or not their vertices match.

    ``outlines`` is the materialized output of ``union_segments``. The result has ``first_key`` and ``second_key`` in
    ascending order, the endpoints ``x0``, ``y0``, ``x1``, ``y1``, the ``length``, and ``opposite``, which is true if
    the regions lie on opposite sides of the segment.

    Vertices computed by a union have floating-point rounding error, so collinearity is tested on the input edges
    that the two segments came from.
    """
    pairs = box_self_join(
        _bucket_by_heading(outlines, key), "owner", ["heading"], coarser=16
    )
    candidates = pairs.where("NOT (is_spare AND other_is_spare)").selectExpr(
        "least(owner, other_owner) AS first_key",
        "greatest(owner, other_owner) AS second_key",
        *_INTERSECTION_BOX,
        "falls",
        "is_forward <> other_is_forward AS opposite",
        "concat(edge, other_edge) AS edges",
    )
    length = "sqrt(pow(x_max - x_min, 2) + pow(y_max - y_min, 2)) AS length"
    candidates = candidates.selectExpr(
        "first_key",
        "second_key",
        *_SEGMENT_ENDPOINTS,
        length,
        "opposite",
        "edges",
        "4 AS load",
    )
    checked = map_batches(
        candidates.where("length > 0"),
        _check_collinear,
        candidates.columns[:-2],
        "in_line boolean",
    )
    return checked.where("in_line").drop("in_line")


def _bucket_by_heading(outlines: DataFrame, key: str) -> DataFrame:
    """Represent each segment as a diagonal of its bounding box and add a ``heading`` bucket as a join key.

    Only segments with the same heading can coincide. A segment near a bucket boundary is replicated into the
    second bucket, with ``is_spare`` set on the copy.
    """
    edges = outlines.selectExpr(
        f"{key} AS owner",
        *(f"array_{name[2:]}(stretch.{name[0]}) AS {name}" for name in BBOX_COLUMNS),
        "edge",
        "edge[1].y < edge[0].y AS falls",
        "is_forward",
        f"atan2(edge[1].y - edge[0].y, edge[1].x - edge[0].x) * {_HEADING_BUCKETS} / pi() + 0.5 AS bearing",
    )
    bucketed = edges.selectExpr(
        "*",
        "posexplode(sequence(floor(bearing - 0.001), floor(bearing + 0.001))) AS (n, step)",
    )
    return bucketed.selectExpr(
        "* EXCEPT (bearing, n, step)",
        "n > 0 AS is_spare",
        f"pmod(step, {_HEADING_BUCKETS}) AS heading",
    )


def _check_collinear(batch: pa.RecordBatch) -> Iterator[tuple]:
    a, b, c, d = read_paths(batch["edges"]).points.reshape(-1, 4).T
    yield np.arange(len(batch)), (compute_orientation(a, b, c) == 0) & (
        compute_orientation(a, b, d) == 0
    )


def _find_contacts(batch: pa.RecordBatch) -> Iterator[tuple]:
    neighbours, offsets = unnest(batch["guests"])
    row_index, (x_min, y_min, x_max, y_max) = (
        offsets_to_parent_indices(offsets),
        neighbours.field("window").flatten(),
    )
    bbox_min = to_points(x_min, y_min)
    bbox_max = to_points(x_max, y_max)

    left_rings, polygon_index, left_orientation = read_polygons(batch["polygon"])
    left_rings, left_pair, ring_index = trim_to_windows(
        left_rings, polygon_index, row_index, bbox_min, bbox_max
    )
    right_rings, right_pair, right_orientation = read_polygons(
        neighbours.field("polygon")
    )
    right_rings = trim_rings(right_rings, bbox_min[right_pair], bbox_max[right_pair])

    rings = Paths(
        np.append(left_rings.points, right_rings.points),
        np.append(left_rings.offsets, right_rings.offsets[1:] + len(left_rings.points)),
    )
    edges = build_ring_edges(
        rings,
        np.append(left_pair, right_pair),
        np.append(left_orientation[ring_index], right_orientation * SECOND_LAYER),
    )
    intersects, *relations = relate_layers(
        merge_duplicate_edges(edges), in_both, bbox_min
    )
    pair_attributes = batch["kept"].take(row_index[intersects]), neighbours.field(
        "kept"
    ).filter(intersects)
    yield row_index[intersects], *pair_attributes, *(
        values[intersects] for values in relations
    )
