"""Infer postal codes and postal areas from address points using nearest-neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.operators.joins import lookup_join, union_by_name
from demarc.operators.nearest import find_nearest_neighbours
from demarc.operators.territories import build_voronoi_regions
from demarc.plans.addresses.locating import read_addresses
from demarc.plans.boundaries.enrichment import read_features
from demarc.plans.boundaries.quality import MIN_AREA
from demarc.sinks.store import Store
from demarc.sources.tables import read_table
from demarc.workspace import checkpoint


def predict_postal_codes(addresses: DataFrame) -> DataFrame:
    """Add ``predicted_code``, the postal code of the nearest other address that has one.

    ``addresses`` must be deduplicated and have finite coordinates. Ties are broken by lowest ``address_id``.
    An address's own code is never used in its prediction.
    """
    addresses = checkpoint(addresses)
    candidate_expr = "if(postal_code IS NULL, null, struct(address_id, postal_code))"
    points = checkpoint(
        addresses.groupBy("x", "y").agg(F.expr(f"min({candidate_expr}) AS first"))
    )
    with_first = lookup_join(addresses, points, ["x", "y"], "inner")
    second_candidates = (
        with_first.where("address_id > first.address_id")
        .groupBy("x", "y")
        .agg(F.expr(f"min({candidate_expr}) AS second"))
    )
    with_candidates = lookup_join(
        lookup_join(with_first, second_candidates, ["x", "y"]),
        find_nearest_neighbours(points, "first"),
        ["x", "y"],
    )
    neighbour_expr = (
        "coalesce(if(first.address_id = address_id, second, first), nearest)"
    )
    return with_candidates.selectExpr(
        *addresses.columns, f"{neighbour_expr}.postal_code AS predicted_code"
    )


def predict_address_postal_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each address's postal code from the other addresses, to impute missing codes and flag mismatches.

    The fraction of declared codes that are predicted correctly is published as ``postal_prediction_accuracy``.
    """
    predictions = predict_postal_codes(
        read_addresses(spark, data_dir).where(shapes.has_finite_coordinates())
    ).selectExpr(
        "address_id",
        "postal_code AS declared_code",
        "predicted_code",
        "coalesce(postal_code <> predicted_code, false) AS is_doubtful",
    )
    store = Store(spark, output_dir)
    saved_predictions = store.write("postal_predictions", predictions)
    accuracy = saved_predictions.selectExpr(
        "count(declared_code) AS n_declared",
        "count_if(declared_code = predicted_code) AS n_correct",
        "try_divide(count_if(declared_code = predicted_code), count(declared_code)) AS share_correct",
    )
    store.write("postal_prediction_accuracy", accuracy)
    return saved_predictions


def postal_areas_from_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish postal areas built from the Voronoi regions of addresses, clipped to the polygon layer.

    Areas may split municipalities. If addresses at the same position have different codes, the lowest is used.
    Each area is stored as separate rows per tile, so its size is not limited by the size of a row.
    """
    addresses = read_table(spark, data_dir, "address_points").where(
        shapes.has_finite_coordinates()
    )
    with_code = addresses.where("postal_code IS NOT NULL")
    sites = checkpoint(
        with_code.groupBy("x", "y").agg(F.expr("min(postal_code) AS postal_code"))
    )
    parts = build_voronoi_regions(
        sites, "postal_code", read_features(spark, data_dir)
    ).select("postal_code", "area", "geometry")
    saved_parts = Store(spark, output_dir).write("postal_areas_from_addresses", parts)
    return (
        union_by_name(sites, saved_parts)
        .groupBy("postal_code")
        .agg(F.expr("count(x) AS n_sites"), F.expr("sum(area) AS area"))
        .where(F.col("area") >= MIN_AREA)
    )
