"""Measure the polygon layer and check it for invalid revisions, overlaps and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.operators.contacts import contacts
from demarc.operators.containment import assign_holes_to_shells
from demarc.operators.joins import salted_join, lookup_join, union_by_name
from demarc.operators.measures import measure_shapes
from demarc.operators.overlay import VERTICES_PER_TILE, gap_rings
from demarc.operators.regions import Regions, ring_rows
from demarc.operators.tiling import TileLoad
from demarc.operators.unfolding import (
    deduplicate_shapes,
    shape_members,
    checkpoint_polygons,
)
from demarc.operators.validity import with_validity
from demarc.plans.boundaries.enrichment import (
    read_features,
    read_code_attributes,
    with_states,
)
from demarc.sinks.regions import write_regions
from demarc.sinks.store import Store
from demarc.sources.tables import read_table
from demarc.workspace import checkpoint, run_concurrently

# Overlaps, gaps and clipped pieces below this many square metres are not reported.
MIN_AREA = 1.0


def validate_revisions(revisions: DataFrame) -> DataFrame:
    """Deduplicate revisions, add their geometry validation ``status`` and checkpoint the result."""
    return checkpoint(with_validity(revisions.dropDuplicates(["revision_id"])))


def find_gaps(
    features: DataFrame, condition: Column, tile_load: TileLoad = VERTICES_PER_TILE
) -> Regions:
    """Return enclosed coverage gaps that satisfy ``condition``, with ``gap_id``, bounding box, area and perimeter."""
    rings = checkpoint(
        assign_holes_to_shells(gap_rings(features, tile_load), []).withColumn(
            "gap_id", F.col("shell_hash")
        )
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("area", "perimeter"))
    gaps = (
        rings.groupBy("gap_id")
        .agg(*shapes.bbox_union_aggs(), *sum_aggs)
        .where(condition)
    )
    return Regions(
        gaps, lookup_join(ring_rows(rings, ["gap_id"]), gaps, "gap_id", "left_semi")
    )


def find_overlaps(features: DataFrame, min_area: float = MIN_AREA) -> DataFrame:
    """Return feature pairs that overlap by at least ``min_area``. Geometries are deduplicated before intersecting."""
    measured = measure_shapes(shape_members(features, "feature_id", "g_id", "geometry"))
    polygons, members = run_concurrently(
        features.sparkSession,
        lambda: checkpoint_polygons(deduplicate_shapes(features), ["shape_key"]),
        lambda: checkpoint(
            measured.selectExpr("shape_key", "struct(feature_id, g_id, area) AS f")
        ),
    )
    shape_overlaps = (
        contacts(polygons, "shape_key")
        .where("common_area > 0")
        .groupBy(
            F.expr("least(shape_key, other_shape_key) AS a"),
            F.expr("greatest(shape_key, other_shape_key) AS b"),
        )
        .agg(F.expr("sum(common_area) AS overlap_area"))
    )
    shape_counts = members.groupBy("shape_key").agg(
        F.expr("count(*) AS n"), F.expr("min(f.area) AS overlap_area")
    )
    duplicate_overlaps = shape_counts.where("n > 1").selectExpr(
        "shape_key AS a", "shape_key AS b", "overlap_area"
    )
    pairs = union_by_name(shape_overlaps, duplicate_overlaps).where(
        F.col("overlap_area") >= min_area
    )
    for side in "ab":
        pairs = salted_join(pairs, members.toDF(side, f"f{side}"), side)
    return pairs.where("a <> b OR fa.feature_id < fb.feature_id").selectExpr(
        "least(fa.feature_id, fb.feature_id) AS feature_a",
        "greatest(fa.feature_id, fb.feature_id) AS feature_b",
        "overlap_area",
        "least(overlap_area / least(fa.area, fb.area), 1D) AS share_of_smaller",
        "coalesce(fa.g_id = fb.g_id, false) AS same_code",
    )


def feature_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, perimeter, centroid and bounding box of each feature."""
    return measure_shapes(
        read_table(spark, data_dir, "boundary_features").drop("g_name")
    )


def approx_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10%, 50% and 90% quantiles of feature area per state, with a rank error of at most 0.01%."""
    features = read_features(spark, data_dir).drop("municipality")
    return (
        with_states(
            measure_shapes(features.where(shapes.has_shape())),
            read_code_attributes(spark, data_dir, features),
        )
        .where("state IS NOT NULL")
        .groupBy("state")
        .agg(
            F.expr("count(*) AS n_features"),
            F.expr("percentile_approx(area, array(0.1, 0.5, 0.9), 10000) AS q"),
        )
        .selectExpr(
            "state",
            "n_features",
            "q[0] AS area_p10",
            "q[1] AS area_p50",
            "q[2] AS area_p90",
        )
    )


def geometry_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate revision geometries, publishing the valid ones and quarantining the rest with their error status."""
    revisions = validate_revisions(read_table(spark, data_dir, "boundary_revisions"))
    Store(spark, output_dir).write_all(
        valid_revisions=revisions.where("status = 'valid'").drop("status"),
        invalid_revisions=revisions.where("status <> 'valid'"),
    )
    return revisions.select("revision_id", "g_id", "status")


def feature_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping feature pairs, such as slivers, enclaves without a matching hole and duplicate features."""
    return find_overlaps(read_table(spark, data_dir, "boundary_features"))


def coverage_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish enclosed coverage gaps, such as slivers between neighbours, lakes and missing municipalities."""
    gaps = find_gaps(
        read_table(spark, data_dir, "boundary_features"), F.col("area") >= MIN_AREA
    )
    return write_regions(Store(spark, output_dir), "coverage_gaps", gaps).measures.drop(
        "gap_id"
    )
