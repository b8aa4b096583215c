"""Spatial relationships between regions: neighbours, borders and exclaves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.functions.shapes import BBOX_COLUMNS
from demarc.operators.box_tree import BoxTree, with_z_order_rank
from demarc.operators.contacts import contacts, find_shared_segments
from demarc.operators.containment import assign_holes_to_shells
from demarc.operators.graphs import propagate_labels
from demarc.operators.joins import lookup_join, materialize_lookup
from demarc.operators.overlay import union_rings, union_segments
from demarc.operators.unfolding import (
    deduplicate_shapes,
    split_edge_runs,
    explode_edges,
    shape_members,
    checkpoint_polygons,
)
from demarc.plans.boundaries.enrichment import (
    read_features,
    read_code_attributes,
    read_state_features,
)
from demarc.sinks.store import Store
from demarc.workspace import checkpoint, run_concurrently, task_count


def find_shared_borders(features: DataFrame, key: str) -> DataFrame:
    """Dissolve features by non-null ``key`` and return the segments shared between the resulting regions."""
    return find_shared_segments(
        checkpoint(union_segments(features.where(f"{key} IS NOT NULL"), [key])), key
    )


def find_exclaves(rings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the bounding box, ``area`` and ``distance_to_main`` of every part of a region except its largest."""
    rings = checkpoint(assign_holes_to_shells(rings, by))
    parts = checkpoint(
        rings.groupBy(*by, "piece_id").agg(
            *shapes.bbox_union_aggs(), F.expr("sum(area) AS area")
        )
    )
    main_parts = parts.groupBy(*by).agg(
        F.expr("min_by(piece_id, struct(-area, x_min, y_min)) AS piece_id")
    )
    main_parts = main_parts.select("piece_id")
    edge_runs = lookup_join(
        split_edge_runs(rings, [*by, "piece_id", "ring_id"]),
        main_parts.withColumn("is_main", F.lit(True)),
        "piece_id",
    )
    edge_runs = checkpoint(
        edge_runs.withColumn("run_id", F.monotonically_increasing_id())
    )

    main_runs = edge_runs.where("is_main").selectExpr(
        *by, *BBOX_COLUMNS, "run_id AS shore_id", "path AS shore"
    )
    pairs = BoxTree(main_runs, ["shore_id"], by).candidates(
        edge_runs.where("is_main IS NULL"), ["ring_id"]
    )
    # The minimum distance between non-crossing boundaries occurs at a vertex of one of them.
    vertices = (
        pairs.repartition(task_count(rings.sparkSession), "run_id", "shore_id")
        .selectExpr(
            "piece_id", "stack(2, path, shore, shore, path) AS (path, opposite)"
        )
        .selectExpr("piece_id", "path", "inline(opposite)")
    )
    distance = F.min(shapes.distance_to_edge("x", "y")).alias("distance_to_main")
    return lookup_join(
        parts,
        explode_edges(vertices).groupBy("piece_id").agg(distance),
        "piece_id",
        "inner",
    ).drop("piece_id")


def propagate_states(features: DataFrame) -> DataFrame:
    """Fill null states from neighbours, returning ``feature_id``, ``state`` and ``hops`` per feature with a geometry."""
    spark = features.sparkSession
    # Duplicate geometries map to at most two nodes: one for rows with a state and one for rows without.
    node = F.expr("concat(shape_key, if(state IS NULL, '?', '')) AS node")
    flagged = features.selectExpr("*", "state IS NULL AS is_blank")
    deduplicated = deduplicate_shapes(
        flagged, F.expr("min(state) AS state"), by=["is_blank"]
    )
    polygons = checkpoint_polygons(deduplicated.select("*", node), ["node", "state"])

    def build_links() -> DataFrame:
        touching = contacts(
            polygons, "node", where="state IS NULL OR other_state IS NULL"
        )
        return checkpoint(
            touching.where("adjoin").selectExpr("node AS a", "other_node AS b")
        )

    def build_nodes() -> DataFrame:
        return checkpoint(
            with_z_order_rank(
                polygons.groupBy("node", "state").agg(*shapes.bbox_union_aggs()),
                ["node"],
            )
        )

    links, nodes = run_concurrently(spark, build_links, build_nodes)
    seeds = nodes.where("state IS NOT NULL").selectExpr(
        "node", "0L AS hops", "state AS label"
    )
    members = shape_members(features, "feature_id", "state").select("*", node)
    labelled = lookup_join(members, propagate_labels(seeds, links, nodes), "node")
    return labelled.selectExpr("feature_id", "coalesce(state, label) AS state", "hops")


def municipality_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of adjacent municipalities with the length of their shared border."""
    return (
        find_shared_borders(read_features(spark, data_dir), "municipality_code")
        .groupBy(F.expr("first_key AS code_a"), F.expr("second_key AS code_b"))
        .agg(F.expr("sum(length) AS border_length"))
    )


def state_borders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the borders between states, one row per segment, and return the total length per state pair."""
    segments = (
        find_shared_borders(read_state_features(spark, data_dir), "state")
        .where("opposite")
        .drop("opposite")
    )
    segments = segments.withColumnsRenamed(
        {"first_key": "state_a", "second_key": "state_b"}
    )
    written = Store(spark, output_dir).write("state_border_lines", segments)
    return written.groupBy("state_a", "state_b").agg(
        F.expr("sum(length) AS border_length")
    )


def state_exclaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the disconnected parts of each state, which are either true exclaves or indicate a wrong postal code."""
    features = read_state_features(spark, data_dir).where("state IS NOT NULL")
    return find_exclaves(union_rings(features, ["state"]), ["state"])


def fill_missing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each missing state from the nearest polygon that has one, measured in hops on the adjacency graph."""
    features = read_features(spark, data_dir)
    code_attributes = read_code_attributes(spark, data_dir, features)
    state_lookup = code_attributes.groupBy("municipality_code").agg(
        F.expr("min(state) AS state")
    )
    return propagate_states(
        lookup_join(features, materialize_lookup(state_lookup), "municipality_code")
    )
