"""Exact nearest-neighbour joins without a search radius.

Targets are ranked along a Z-order curve and grouped by rank into a bounding box tree, which stays balanced regardless
of spatial skew. Queries traverse it with one equi-join per level, pruning boxes that cannot contain their nearest
target (Roussopoulos, Kelley and Vincent, "Nearest Neighbor Queries", 1995).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.functions.shapes import BBOX_COLUMNS, bbox_union_aggs
from demarc.operators.joins import (
    broadcast_if_small,
    lookup_join,
    union_by_name,
    total_bytes_expr,
)
from demarc.operators.ordering import with_prefix_sum
from demarc.operators.tiling import TILE_COLUMNS
from demarc.workspace import save_with_metrics, task_count

FAN_OUT = 32
_STEPS = 16
# Boxes more than this many interquartile ranges beyond the quartiles are outliers.
_OUTLIER_MARGIN = 256
_QUERY_BOX = [f"query_{name}" for name in BBOX_COLUMNS]

# Squared minimum and maximum distances between a query's box and another box.
_MIN_DISTANCE_SQUARED = """pow(greatest(x_min - query_x_max, query_x_min - x_max, 0D), 2)
         + pow(greatest(y_min - query_y_max, query_y_min - y_max, 0D), 2)"""
_MAX_DISTANCE_SQUARED = """pow(greatest(x_max - query_x_min, query_x_max - x_min), 2)
        + pow(greatest(y_max - query_y_min, query_y_max - y_min), 2)"""


def with_z_order_rank(
    df: DataFrame, id_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the zero-based rank by key and then Z-order. Rows need a bounding box and unique ``id_cols``."""
    z_order_df = df.selectExpr("*", f"{z_order_expr(df)} AS _curve")
    return with_prefix_sum(
        z_order_df, [*by, "_curve", "x_min", "y_min", *id_cols], F.lit(1), "place"
    ).drop("_curve")


def z_order_expr(df: DataFrame) -> str:
    """Build SQL for a box's position on a Z-order curve fitted to the extent of ``df``, excluding outliers."""
    origin, extent = _robust_extent(df)

    def spread_bits(axis: str) -> str:
        """Spread a coordinate's bits to every other position by parsing its binary digits as base 4."""
        normalised = (
            f"least(greatest(({axis}_min - {origin[axis]!r}D) / {extent!r}D, 0D), 1D)"
        )
        return f"bigint(conv(bin(bigint({normalised} * {2**31 - 1})), 4, 10))"

    return f"2 * {spread_bits('x')} + {spread_bits('y')}"


class BoxTree:
    """A bounding box tree over materialized ``targets``, which need a box, the ``by`` keys and unique ``id_cols``."""

    def __init__(
        self, targets: DataFrame, id_cols: Sequence[str], by: Sequence[str] = ()
    ):
        self.by = list(by)
        targets, metrics = save_with_metrics(
            with_z_order_rank(targets, id_cols, by),
            last_place="coalesce(max(place), 0)",
        )
        self._targets = targets.selectExpr(
            "* EXCEPT (place)", f"place div {FAN_OUT} AS node"
        )

        # A box's span is the number of consecutive ranks it covers. Spans are listed from the top level down.
        spans = [FAN_OUT]
        while spans[0] * FAN_OUT <= metrics["last_place"]:
            spans.insert(0, spans[0] * FAN_OUT)
        boxes = (
            targets.withColumn("span", F.explode(F.lit(spans)))
            .groupBy(*by, "span", F.expr("place div span AS child"))
            .agg(*bbox_union_aggs(), F.count("*").alias("n_targets"))
        )
        boxes, level_bytes = save_with_metrics(
            boxes,
            **{
                f"span_{span}": total_bytes_expr(boxes, f"span = {span}")
                for span in spans
            },
        )
        self._last_top_box = metrics["last_place"] // spans[0]
        self._levels = []
        for span in spans:
            # Top-level boxes are joined on their own ID, and all other boxes on their parent's ID.
            node_expr = "child" if span == spans[0] else f"child div {FAN_OUT}"
            level = boxes.where(f"span = {span}").selectExpr(
                "*", f"{node_expr} AS node"
            )
            self._levels.append(broadcast_if_small(level, level_bytes[f"span_{span}"]))

    def candidates(
        self, queries: DataFrame, id_cols: Sequence[str], k: int = 1
    ) -> DataFrame:
        """Return same-key candidate targets per query, including the ``k`` nearest to every point in its box and ties.

        Queries with the same ``id_cols`` are parts of one shape, and only the targets nearest to the whole shape are
        guaranteed to be found. An optional ``reach`` column, a squared search radius known to contain ``k`` targets,
        makes the traversal cheaper. The result has the query's other columns, the target's columns, and ``near``
        and ``far``, the squared minimum and maximum distances between the two boxes.
        """
        pairs = self._within_reach(self._descend(queries, id_cols, k), self._targets)
        if k == 1:
            pairs = _prune_by_search_radius(pairs, id_cols, "far")
        return pairs.drop("node", "reach", *_QUERY_BOX)

    def around_tiles(self, tiled_df: DataFrame, target_condition: str) -> DataFrame:
        """For each key and tile in ``tiled_df``, return a superset of the outside targets nearest to some point in it.

        Any such target is also nearest to some point on the tile's border, so only the border is queried. The SQL
        predicate ``target_condition`` selects the target rows of ``tiled_df``. Nearby targets have similar ``node`` IDs.
        """
        tile_keys = [*self.by, *TILE_COLUMNS]
        tile_nodes = (
            self._descend(
                _tile_border_queries(tiled_df, tile_keys, target_condition),
                [*tile_keys, "stretch"],
                k=1,
            )
            .groupBy(*tile_keys, "node")
            .agg(
                F.expr("max(reach) AS reach"),
                *(F.expr(f"{name[-3:]}({name}) AS {name}") for name in _QUERY_BOX),
            )
        )
        return self._within_reach(tile_nodes, self._targets).drop(
            "reach", "near", "far", *_QUERY_BOX
        )

    def _descend(self, queries: DataFrame, id_cols: Sequence[str], k: int) -> DataFrame:
        """Traverse the tree and pair each query with the ``node`` IDs of the leaf boxes it must search."""
        if "reach" not in queries.columns:
            queries = queries.withColumn("reach", F.lit(float("inf")))
        frontier = queries.withColumnsRenamed(dict(zip(BBOX_COLUMNS, _QUERY_BOX)))
        query_cols = frontier.columns
        frontier = frontier.repartition(task_count(queries.sparkSession), *id_cols)
        frontier = frontier.selectExpr(
            "*", f"explode(sequence(0L, {self._last_top_box}L)) AS node"
        )
        for level in self._levels:
            boxes = _prune_by_search_radius(
                self._within_reach(frontier, level),
                id_cols,
                f"if(n_targets >= {k}, far, null)",
            )
            frontier = boxes.selectExpr(*query_cols, "child AS node")
        return frontier

    def _within_reach(self, frontier: DataFrame, boxes: DataFrame) -> DataFrame:
        pairs = lookup_join(frontier, boxes, ["node", *self.by], "inner")
        return pairs.selectExpr(
            "*", f"{_MIN_DISTANCE_SQUARED} AS near", f"{_MAX_DISTANCE_SQUARED} AS far"
        ).where("near <= reach")


def _robust_extent(df: DataFrame) -> tuple[dict[str, float], float]:
    """Return the origin and side length of a square around the boxes, excluding outliers that would dominate the scale."""
    summary = df.selectExpr(
        *(f"percentile_approx({axis}_min, array(0, 0.25, 0.75, 1))" for axis in "xy")
    ).first()
    quartiles = dict(zip("xy", (values or [0.0] * 4 for values in summary)))
    margin = (
        _OUTLIER_MARGIN * max(q3 - q1 for _, q1, q3, _ in quartiles.values())
        or math.inf
    )
    origin = {
        axis: max(minimum, q1 - margin)
        for axis, (minimum, q1, _, _) in quartiles.items()
    }
    side_lengths = (
        min(maximum, q3 + margin) - origin[axis]
        for axis, (_, _, q3, maximum) in quartiles.items()
    )
    return origin, min(max(*side_lengths, 1e-300), 1e300)


def _prune_by_search_radius(
    pairs: DataFrame, id_cols: Sequence[str], upper_bound_expr: str
) -> DataFrame:
    radius_expr = f"least(reach, min({upper_bound_expr}) OVER (PARTITION BY {', '.join(id_cols)}))"
    return pairs.selectExpr("* EXCEPT (reach)", f"{radius_expr} AS reach").where(
        "near <= reach"
    )


def _tile_border_queries(
    tiled_df: DataFrame, tile_keys: Sequence[str], target_condition: str
) -> DataFrame:
    """Split each tile's border into short query segments.

    Each target in the tile bounds the search radius of the four segments it projects onto.
    """
    targets = tiled_df.where(target_condition).selectExpr(
        *tile_keys,
        *BBOX_COLUMNS,
        f"int(least(greatest((x_min / tile_size - tile_x) * {_STEPS}, 0), {_STEPS - 1})) AS i",
        f"int(least(greatest((y_min / tile_size - tile_y) * {_STEPS}, 0), {_STEPS - 1})) AS j",
    )
    segment_indices = (
        tiled_df.select(*tile_keys)
        .distinct()
        .selectExpr("*", f"posexplode(sequence(0, {_STEPS - 1})) AS (i, j)")
    )
    segments_expr = f"""stack(4, i, 0, i + 1, 0,
                         i, {_STEPS}, i + 1, {_STEPS},
                         0, j, 0, j + 1,
                         {_STEPS}, j, {_STEPS}, j + 1) AS (west, south, east, north)"""
    return (
        union_by_name(targets, segment_indices)
        .selectExpr("*", segments_expr)
        .selectExpr(
            "*",
            f"(west + east) * {4 * _STEPS} + south + north AS stretch",
            f"(tile_x + west / {_STEPS}) * tile_size AS query_x_min",
            f"(tile_y + south / {_STEPS}) * tile_size AS query_y_min",
            f"(tile_x + east / {_STEPS}) * tile_size AS query_x_max",
            f"(tile_y + north / {_STEPS}) * tile_size AS query_y_max",
        )
        .groupBy(*tile_keys, "stretch", *_QUERY_BOX)
        .agg(F.expr(f"coalesce(min({_MAX_DISTANCE_SQUARED}), double('inf')) AS reach"))
        .withColumnsRenamed(dict(zip(_QUERY_BOX, BBOX_COLUMNS)))
    )
