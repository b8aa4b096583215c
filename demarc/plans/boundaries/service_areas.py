"""Postal code service areas: the union of all municipalities in which a code serves a locality.

A city has many geometries and many postal codes, so dissolving its geometries once per code is too expensive.
Instead, each municipality is dissolved once, and a code's area is the sum over its municipalities minus any
double-counted area. Only geometries that overlap another municipality contribute to that correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.operators.contacts import contacts
from demarc.operators.graphs import symmetrize_links
from demarc.operators.joins import lookup_join, union_by_name
from demarc.operators.overlay import union_rings
from demarc.operators.unfolding import (
    deduplicate_shapes,
    shape_members,
    checkpoint_polygons,
)
from demarc.plans.boundaries.enrichment import read_features
from demarc.plans.registers.cleaning import read_localities
from demarc.plans.registers.postal_codes import explode_postal_codes
from demarc.sinks.store import Store
from demarc.workspace import checkpoint, run_concurrently

CODE_COLUMN = "municipality_code"


def postal_service_areas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure each postal code's service area: the union of the municipalities in which it serves a locality."""
    features = (
        read_features(spark, data_dir)
        .where("municipality_code IS NOT NULL")
        .where(shapes.has_shape())
    )
    code_pairs = explode_postal_codes(read_localities(spark, data_dir)).distinct()
    service_pairs = lookup_join(
        code_pairs,
        features.select("municipality_code").distinct(),
        "municipality_code",
        "left_semi",
    )
    return measure_service_areas(
        features,
        Store(spark, output_dir).write("postal_service_members", service_pairs),
    )


def measure_service_areas(features: DataFrame, service_pairs: DataFrame) -> DataFrame:
    """Measure the union of each ``postal_code``'s municipalities. ``service_pairs`` must be deduplicated."""

    def measure_municipalities() -> DataFrame:
        rings = union_rings(features, [CODE_COLUMN]).select(
            CODE_COLUMN, "area", *shapes.box("ring")
        )
        return rings.groupBy(CODE_COLUMN).agg(
            F.expr("sum(area) AS area"), *shapes.bbox_union_aggs()
        )

    def compute_overlap_corrections() -> DataFrame:
        shapes_with_rollup = _find_overlapping_shapes(
            features, service_pairs
        ).withColumn(CODE_COLUMN, F.expr(f"explode(array({CODE_COLUMN}, null))"))
        rings = union_rings(shapes_with_rollup, ["postal_code", CODE_COLUMN])
        return rings.selectExpr(
            "postal_code", f"if({CODE_COLUMN} IS NULL, area, -area) AS area"
        )

    municipalities, corrections = run_concurrently(
        features.sparkSession, measure_municipalities, compute_overlap_corrections
    )
    return (
        union_by_name(
            lookup_join(service_pairs, municipalities, CODE_COLUMN, "inner"),
            corrections,
        )
        .groupBy("postal_code")
        .agg(
            F.expr(f"count({CODE_COLUMN}) AS n_municipalities"),
            F.expr("sum(area) AS area"),
            *shapes.bbox_union_aggs(),
        )
    )


def _find_overlapping_shapes(
    features: DataFrame, service_pairs: DataFrame
) -> DataFrame:
    """Per postal code and municipality, return a superset of the shapes overlapping the code's other municipalities.

    If a code serves two of a shape's municipalities, at least one is not the municipality with the most codes. Codes
    are therefore joined through the smaller ones only, which avoids a cross product of a city's codes and shapes.
    """
    sole_owner = F.expr(
        f"if(min({CODE_COLUMN}) = max({CODE_COLUMN}), min({CODE_COLUMN}), null) AS owner"
    )
    polygons = checkpoint_polygons(
        deduplicate_shapes(features, sole_owner), ["shape_key", "owner"]
    )
    code_counts = service_pairs.groupBy(CODE_COLUMN).agg(F.expr("count(*) AS n_codes"))
    overlaps = checkpoint(
        lookup_join(
            _find_overlapping_municipalities(features, polygons),
            code_counts,
            CODE_COLUMN,
            "inner",
        )
    )
    largest = overlaps.groupBy("shape_key").agg(
        F.expr(f"max(struct(n_codes, {CODE_COLUMN}, is_owner)) AS largest")
    )
    smaller = lookup_join(overlaps, largest, "shape_key", "inner").where(
        f"{CODE_COLUMN} <> largest.{CODE_COLUMN}"
    )
    stack_expr = f"stack(2, {CODE_COLUMN}, is_owner, largest.{CODE_COLUMN}, largest.is_owner) AS ({CODE_COLUMN}, is_owner)"
    candidates = (
        lookup_join(smaller, service_pairs, CODE_COLUMN, "inner")
        .selectExpr("postal_code", "shape_key", stack_expr)
        .where("is_owner")
    )
    geometries = polygons.selectExpr("shape_key", "array(polygon) AS geometry")
    return lookup_join(
        lookup_join(
            candidates.distinct(),
            service_pairs,
            ["postal_code", CODE_COLUMN],
            "left_semi",
        ),
        geometries,
        "shape_key",
        "inner",
    )


def _find_overlapping_municipalities(
    features: DataFrame, polygons: DataFrame
) -> DataFrame:
    """For each shape that overlaps multiple municipalities, return those municipalities with an ``is_owner`` flag."""
    overlaps = contacts(
        polygons, "shape_key", where="coalesce(owner <> other_owner, true)"
    ).where("common_area > 0")
    pairs = symmetrize_links(
        overlaps.selectExpr("shape_key AS a", "other_shape_key AS b")
    )
    self_pairs = polygons.where("owner IS NULL").selectExpr(
        "shape_key AS a", "shape_key AS b"
    )
    overlap_keys = (
        union_by_name(pairs, self_pairs)
        .selectExpr("a AS shape_key", "explode(array(a, b)) AS claim")
        .distinct()
    )
    owners = (
        shape_members(features, CODE_COLUMN)
        .distinct()
        .withColumnRenamed("shape_key", "claim")
    )
    overlap_owners = lookup_join(owners, overlap_keys, "claim", "inner")
    return overlap_owners.groupBy("shape_key", CODE_COLUMN).agg(
        F.expr("bool_or(claim = shape_key) AS is_owner")
    )
