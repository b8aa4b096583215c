"""Spatially join addresses to boundaries and compute postal region statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.operators.box_tree import BoxTree
from demarc.operators.containment import covering
from demarc.operators.joins import lookup_join, union_by_name
from demarc.operators.ordering import with_prefix_sum
from demarc.operators.overlay import union_rings
from demarc.operators.unfolding import (
    deduplicate_shapes,
    split_edge_runs,
    explode_edges,
    checkpoint_polygons,
)
from demarc.plans.boundaries.enrichment import read_features, read_postal_features
from demarc.sources.tables import read_table
from demarc.workspace import checkpoint, run_concurrently, save_with_metrics

# Maximum snap distance for an unmatched address, and the tolerance within which two distances tie, in metres.
SNAP_RADIUS = 2000.0
TIE_TOLERANCE = 1e-6
SHADES = 5


def read_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate addresses. Rows with the same ``address_id`` are assumed to be identical."""
    return (
        read_table(spark, data_dir, "address_points")
        .select("address_id", "x", "y", "postal_code")
        .distinct()
    )


def distinct_positions(
    addresses: DataFrame, *by: str, counted: bool = False
) -> DataFrame:
    """Return the distinct finite positions per ``by`` key, so a point shared by many addresses is looked up once.

    If ``counted`` is true, include each position's address ``count``, which avoids a join back to the addresses.
    """
    points = (
        addresses.where(shapes.has_finite_coordinates()).groupBy("x", "y", *by).count()
    )
    return points if counted else points.drop("count")


def feature_polygons(features: DataFrame) -> DataFrame:
    """Checkpoint the polygons of each distinct geometry, with its feature count and lowest-ID feature."""
    deduplicated = deduplicate_shapes(
        features,
        F.expr("count(*) AS n_copies"),
        F.expr("min(struct(feature_id, municipality_code, municipality)) f"),
    )
    deduplicated = deduplicated.select("geometry", "n_copies", "f.*")
    return checkpoint_polygons(deduplicated, deduplicated.columns[1:])


def match_addresses_to_features(addresses: DataFrame, polygons: DataFrame) -> DataFrame:
    """Add the lowest-ID covering feature and the number of covering features, given ``feature_polygons`` output."""
    matches = covering(
        distinct_positions(addresses),
        polygons.drop("municipality_code", "municipality"),
        "feature_id",
    )
    matches_by_point = matches.groupBy("x", "y").agg(
        F.expr("min(feature_id) AS feature_id"), F.expr("sum(n_copies) AS n_features")
    )
    attributes = polygons.select(
        "feature_id", "municipality_code", "municipality"
    ).distinct()
    located = lookup_join(
        addresses, lookup_join(matches_by_point, attributes, "feature_id"), ["x", "y"]
    )
    return located.selectExpr(
        *addresses.columns, *attributes.columns, "coalesce(n_features, 0) AS n_features"
    )


def snap_unmatched_addresses(
    addresses: DataFrame, features: DataFrame, radius: float = SNAP_RADIUS
) -> DataFrame:
    """Return addresses that no feature covers, with the nearest feature within ``radius`` and its ``distance``.

    Addresses without finite coordinates are excluded.
    """
    polygons = feature_polygons(features).drop("n_copies", "municipality")
    points = checkpoint(distinct_positions(addresses))
    matched = covering(points, polygons.drop("municipality_code"), "feature_id").select(
        "x", "y"
    )
    rings = polygons.selectExpr(
        "struct(feature_id, municipality_code) AS feature", "explode(polygon) AS ring"
    )
    edge_runs = split_edge_runs(rings, ["feature"]).withColumn(
        "run_id", F.monotonically_increasing_id()
    )
    unmatched, spatial_index = run_concurrently(
        addresses.sparkSession,
        lambda: checkpoint(lookup_join(points, matched, ["x", "y"], "left_anti")),
        lambda: BoxTree(checkpoint(edge_runs), ["run_id"]),
    )

    # Pad the query box so that edge runs tied with the nearest one are also returned as candidates.
    queries = unmatched.select(
        "*",
        *shapes.bbox_around_point(margin=2 * TIE_TOLERANCE),
        F.lit(float(radius) ** 2).alias("reach"),
    )
    distances = checkpoint(
        explode_edges(
            spatial_index.candidates(queries, ["x", "y"]).select(
                "x", "y", "feature", "path"
            )
        )
        .groupBy("x", "y", "feature.feature_id", "feature.municipality_code")
        .agg(F.min(shapes.distance_to_edge("x", "y")).alias("its_distance"))
    )
    min_distances = (
        distances.groupBy("x", "y")
        .agg(F.expr("min(its_distance) AS distance"))
        .where(F.col("distance") <= radius)
    )
    nearest = (
        lookup_join(distances, min_distances, ["x", "y"], "inner")
        .where(F.col("its_distance") <= F.col("distance") + TIE_TOLERANCE)
        .groupBy("x", "y", "distance")
        .agg(F.expr("min(struct(feature_id, municipality_code)) AS feature"))
    )
    snapped = lookup_join(
        addresses, lookup_join(unmatched, nearest, ["x", "y"]), ["x", "y"], "inner"
    )
    return snapped.select(*addresses.columns, "feature.*", "distance")


def postal_polygons(features: DataFrame) -> DataFrame:
    """Checkpoint the polygons of each distinct ``postal_code`` and geometry pair, identified by ``shape_id``."""
    deduplicated = deduplicate_shapes(features, by=["postal_code"]).withColumn(
        "shape_id", F.monotonically_increasing_id()
    )
    return checkpoint_polygons(deduplicated, ["shape_id", "postal_code"])


def join_covering_postal_regions(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return one row per point and ``postal_code`` whose ``postal_polygons`` cover it.

    ``points`` must contain distinct rows with finite ``x`` and ``y``. A region covers a point if and only if one of
    its features does, so no dissolve is needed. All matches for a point end up in the same partition, so they can be
    aggregated without another shuffle.
    """
    return (
        covering(points, polygons, "shape_id")
        .drop("shape_id")
        .repartition(*points.columns)
        .distinct()
    )


def locate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each address to the municipality polygon that covers it, breaking ties by lowest ``feature_id``."""
    located = match_addresses_to_features(
        read_addresses(spark, data_dir),
        feature_polygons(read_features(spark, data_dir)),
    )
    return located.drop("x", "y", "postal_code")


def snap_stray_addresses(
    spark: SparkSession, data_dir: str, radius: float = SNAP_RADIUS
) -> DataFrame:
    """Assign the nearest municipality to addresses in a coverage gap or just outside the layer."""
    snapped = snap_unmatched_addresses(
        read_addresses(spark, data_dir), read_features(spark, data_dir), radius
    )
    return snapped.drop("x", "y", "postal_code")


def postal_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses in each postal region and bin the counts into quantile classes for a choropleth map."""
    addresses = read_addresses(spark, data_dir)
    features = read_postal_features(spark, data_dir)

    def count_addresses() -> DataFrame:
        matches = join_covering_postal_regions(
            distinct_positions(addresses, counted=True), postal_polygons(features)
        )
        return checkpoint(
            matches.groupBy("postal_code").agg(F.expr("sum(count) AS count"))
        )

    regions, metrics = save_with_metrics(
        union_by_name(
            *run_concurrently(
                spark, count_addresses, lambda: union_rings(features, ["postal_code"])
            )
        )
        .groupBy("postal_code")
        .agg(
            F.expr("coalesce(sum(count), 0) AS n_addresses"),
            F.expr("sum(area) / 1e6 AS km2"),
        ),
        n_regions="count(*)",
    )
    cumulative_counts = with_prefix_sum(
        regions.groupBy("n_addresses").count(),
        ["n_addresses"],
        F.col("count"),
        "n_below",
    )
    return lookup_join(regions, cumulative_counts, "n_addresses", "inner").selectExpr(
        "postal_code",
        "n_addresses",
        "n_addresses / km2 AS per_km2",
        f"1 + {SHADES} * n_below div {max(metrics['n_regions'], 1)} AS shade",
    )


def postal_area_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well postal regions built from whole municipalities match the addresses' declared postal codes."""
    polygons = postal_polygons(read_postal_features(spark, data_dir))
    # The spatial join implies the null filters on x and y. Applying them here lets both uses of points share one scan.
    addresses = read_addresses(spark, data_dir).where(
        "postal_code IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL"
    )
    points = distinct_positions(
        addresses.withColumnRenamed("postal_code", "declared"), "declared", counted=True
    )
    matches = join_covering_postal_regions(points, polygons)
    match_flags = matches.groupBy(*points.columns).agg(
        F.expr("bool_or(postal_code = declared) AS fits")
    )
    # Every point appears once with a null `fits` flag. Covered points appear again with a non-null flag.
    counts = (
        union_by_name(points, match_flags)
        .groupBy(F.expr("declared AS postal_code"))
        .agg(
            F.expr("sum(if(fits IS NULL, count, 0)) AS n_addresses"),
            F.expr("sum(if(fits, count, 0)) AS n_inside"),
            F.expr("sum(if(NOT fits, count, 0)) AS n_elsewhere"),
        )
        .withColumn("n_unmapped", F.expr("n_addresses - n_inside - n_elsewhere"))
    )
    codes_with_region = polygons.selectExpr(
        "postal_code", "true AS is_drawn"
    ).distinct()
    return lookup_join(counts, codes_with_region, "postal_code").selectExpr(
        "postal_code", "is_drawn IS NOT NULL AS has_region", *counts.columns[1:]
    )
