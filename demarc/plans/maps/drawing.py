"""Prepare regions for rendering: scaled outlines, label positions and colours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.functions.codes import recode
from demarc.operators.box_tree import with_z_order_rank
from demarc.operators.contacts import contacts
from demarc.operators.graphs import symmetrize_links, greedy_colouring
from demarc.operators.joins import lookup_join, materialize_lookup
from demarc.operators.labels import find_label_points
from demarc.operators.overlay import union_rings, union_rings_at_levels
from demarc.operators.unfolding import deduplicate_shapes, checkpoint_polygons
from demarc.plans.boundaries.enrichment import (
    read_features,
    read_code_attributes,
    read_postal_features,
)
from demarc.sinks.store import Store
from demarc.workspace import checkpoint, run_concurrently, save_with_metrics

MAP_LEVELS = ("state", "municipality", "postal_code")
MAP_WIDTH = 650.0


def rings_to_svg_paths(
    rings: DataFrame, levels: Sequence[str], width: float = MAP_WIDTH
) -> DataFrame:
    """Convert each ring, tagged with ``level`` and ``label``, to an SVG ``subpath`` with a bounding box in pixels.

    Each of the ``levels`` is scaled to be ``width`` pixels wide, with north up.
    """
    extent_exprs = {
        f"{level}_{bound}": f"{bound[2:]}(if(level = '{level}', {bound}, null))"
        for level in levels
        for bound in shapes.BBOX_COLUMNS
    }
    rings, extents = save_with_metrics(
        rings.select("level", "label", "ring", *shapes.box("ring")), **extent_exprs
    )
    west, _, east, north = (
        recode(
            F.col("level"), {level: extents[f"{level}_{bound}"] for level in levels}
        ).cast("double")
        for bound in shapes.BBOX_COLUMNS
    )
    point_expr = "concat(rint((v.x - west) * scale * 1000) / 1000, ' ', rint((north - v.y) * scale * 1000) / 1000)"
    return rings.withColumns(
        {"west": west, "north": north, "scale": width / (east - west)}
    ).selectExpr(
        "level",
        "label",
        "(x_min - west) * scale AS px_min",
        "(north - y_max) * scale AS py_min",
        "(x_max - west) * scale AS px_max",
        "(north - y_min) * scale AS py_max",
        f"concat('M', array_join(transform(slice(ring, 1, size(ring) - 1), v -> {point_expr}), ' L'), ' Z') AS subpath",
    )


def level_rings(features: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Dissolve features by each column in ``levels``, returning rings by ``level`` and non-null ``label``."""
    key_structs = ", ".join(
        f"struct('{level}' AS level, {level} AS label)" for level in levels
    )
    regions_expr = (
        f"filter(array({key_structs}), key -> key.label IS NOT NULL) AS regions"
    )
    return union_rings_at_levels(features.selectExpr(regions_expr, "geometry"))


def colour_regions(features: DataFrame, key: str) -> DataFrame:
    """Return ``key``, ``n_neighbours`` and ``colour`` per region. Regions that share any point get different colours.

    Two regions touch if and only if two of their features do, so no dissolve is needed.
    """
    polygons = checkpoint_polygons(deduplicate_shapes(features, by=[key]), [key])
    region_bboxes = polygons.groupBy(F.col(key).alias("node")).agg(
        *shapes.bbox_union_aggs()
    )
    edge_exprs = (
        f"least({key}, other_{key}) AS a",
        f"greatest({key}, other_{key}) AS b",
    )
    edges, ranked_nodes = run_concurrently(
        features.sparkSession,
        lambda: checkpoint(contacts(polygons, key).selectExpr(*edge_exprs).distinct()),
        lambda: checkpoint(with_z_order_rank(region_bboxes, ["node"])),
    )
    degrees = symmetrize_links(edges).groupBy(F.expr("a AS node")).count()
    coloured = lookup_join(greedy_colouring(ranked_nodes, edges), degrees, "node")
    return coloured.selectExpr(
        f"node AS {key}", "coalesce(count, 0) AS n_neighbours", "colour"
    )


def read_map_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region rings for all ``MAP_LEVELS``, by ``level`` and ``label``."""
    features = read_features(spark, data_dir)
    enriched = lookup_join(
        features,
        materialize_lookup(read_code_attributes(spark, data_dir, features)),
        "municipality_code",
    )
    return level_rings(enriched, MAP_LEVELS)


def map_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: float = MAP_WIDTH,
) -> DataFrame:
    """Publish the state, municipality and postal-code maps as labelled SVG paths, one layer per level."""
    regions = (
        rings_to_svg_paths(read_map_rings(spark, data_dir), MAP_LEVELS, width)
        .groupBy("level", "label")
        .agg(
            *(
                F.expr(f"{bound[2:]}(p{bound}) AS p{bound}")
                for bound in shapes.BBOX_COLUMNS
            ),
            F.expr("count(*) AS n_rings"),
            F.expr("array_join(sort_array(collect_list(subpath)), ' ') AS path"),
        )
    )
    return Store(spark, output_dir).write("map_layers", regions, partition_by=["level"])


def postal_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a label point well inside each postal-code region, with its distance to the boundary."""
    return find_label_points(
        union_rings(read_postal_features(spark, data_dir), ["postal_code"]),
        ["postal_code"],
    )


def postal_map_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily colour the postal-code map so that regions that touch, even at a corner, get different colours."""
    return colour_regions(read_postal_features(spark, data_dir), "postal_code")
