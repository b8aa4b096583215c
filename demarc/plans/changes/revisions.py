"""Apply the feed of municipality boundary revisions to the polygon layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.kernels.edges import SECOND_LAYER
from demarc.operators.box_join import OTHER_PREFIX, box_join
from demarc.operators.joins import lookup_join
from demarc.operators.measures import measure_shapes
from demarc.operators.overlay import in_both, overlay, union_rings
from demarc.operators.unfolding import deduplicate_shapes, explode_polygons
from demarc.plans.boundaries.quality import MIN_AREA, validate_revisions
from demarc.sinks.store import Store
from demarc.sources.tables import read_table
from demarc.workspace import checkpoint, run_concurrently


def flag_rejected_revisions(revisions: DataFrame) -> DataFrame:
    """Deduplicate revisions and add a rejection ``reason``, which is null for valid revisions."""
    reason_expr = """CASE WHEN g_id IS NULL THEN 'no_code' WHEN valid_from IS NULL THEN 'no_date'
                     ELSE nullif(status, 'valid') END"""
    return (
        validate_revisions(revisions)
        .withColumn("reason", F.expr(reason_expr))
        .drop("status")
    )


def winning_revisions(validated: DataFrame) -> DataFrame:
    """Return the latest valid revision for each code, breaking ties by highest ``revision_id``."""
    latest_expr = "max_by(struct(revision_id, g_name, valid_from, geometry), struct(valid_from, revision_id)) AS winner"
    return (
        validated.where("reason IS NULL")
        .groupBy("g_id")
        .agg(F.expr(latest_expr))
        .select("g_id", "winner.*")
    )


def merge_revisions(layer: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Upsert each code's latest revision, replacing its features only if the revision is newer than the stored one."""
    applied = layer.where("revision_id IS NOT NULL").selectExpr(
        "g_id", "struct(valid_from, revision_id) AS applied"
    )
    updates = lookup_join(latest_revisions, applied, "g_id").where(
        "applied IS NULL OR struct(valid_from, revision_id) > applied"
    )
    updates = checkpoint(updates.drop("applied"))
    return lookup_join(layer, updates.select("g_id"), "g_id", "left_anti").unionByName(
        updates, allowMissingColumns=True
    )


def area_weights(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the intersection area of each ``old_code`` and ``new_code`` pair, and its share of each region.

    Both inputs need their code column and a ``geometry``. ``old`` may have many rows per region; ``new`` must have
    one row per region and be materialized.
    """
    old = checkpoint(deduplicate_shapes(old, by=["old_code"]))
    old_polygons = explode_polygons(old, ["old_code"])
    new_polygons = explode_polygons(new, ["new_code"], SECOND_LAYER)
    columns = old_polygons.columns[1:]
    stack_args = ", ".join(
        prefix + name for prefix in ("", OTHER_PREFIX) for name in columns
    )
    candidates = checkpoint(
        box_join(old_polygons, new_polygons).selectExpr(
            "old_code",
            f"{OTHER_PREFIX}new_code AS new_code",
            f"stack(2, {stack_args}) AS ({', '.join(columns)})",
        )
    )
    matched_old = lookup_join(
        old, candidates.select("old_code").distinct(), "old_code", "left_semi"
    )
    intersections, old_rings = run_concurrently(
        old.sparkSession,
        lambda: overlay(candidates, ["old_code", "new_code"], in_both),
        lambda: union_rings(matched_old, ["old_code"]),
    )
    overlaps = intersections.groupBy("old_code", "new_code").agg(
        F.expr("sum(area) AS overlap_area")
    )
    overlaps = lookup_join(
        overlaps,
        old_rings.groupBy("old_code").agg(F.expr("sum(area) AS old_area")),
        "old_code",
    )
    overlaps = lookup_join(
        overlaps, new.select("new_code", shapes.area().alias("new_area")), "new_code"
    )
    return overlaps.where(F.col("overlap_area") >= MIN_AREA).selectExpr(
        "old_code",
        "new_code",
        "overlap_area",
        "least(overlap_area / old_area, 1D) AS share_of_old",
        "least(overlap_area / new_area, 1D) AS share_of_new",
    )


def boundary_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace stored municipality polygons with their latest valid revision, and insert new municipalities."""
    store = Store(spark, output_dir)
    table = "revised_layer"
    features = read_table(spark, data_dir, "boundary_features")
    layer, validated = run_concurrently(
        spark,
        lambda: store.read_or_create(
            table,
            lambda: features.selectExpr(
                "*", "bigint(null) AS revision_id", "timestamp(null) AS valid_from"
            ),
        ),
        lambda: flag_rejected_revisions(
            read_table(spark, data_dir, "boundary_revisions")
        ),
    )
    merged = store.write_all(
        **{table: merge_revisions(layer, winning_revisions(validated))},
        quarantined_revisions=validated.where("reason IS NOT NULL"),
    )
    return measure_shapes(merged).select(
        "feature_id", "revision_id", "g_id", "g_name", "area"
    )


def revision_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute area weights from old to revised municipalities, for reallocating statistics between boundary versions."""
    features = read_table(spark, data_dir, "boundary_features").where(
        "g_id IS NOT NULL"
    )
    latest_revisions = winning_revisions(
        flag_rejected_revisions(read_table(spark, data_dir, "boundary_revisions"))
    )
    new = checkpoint(latest_revisions.selectExpr("g_id AS new_code", "geometry"))
    return area_weights(features.selectExpr("g_id AS old_code", "geometry"), new)
