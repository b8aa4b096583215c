"""Point-in-time matching of addresses to the boundaries in effect when they were recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.operators.containment import covering
from demarc.operators.joins import lookup_join, union_by_name
from demarc.operators.ordering import with_range_ids, with_adjacent_value
from demarc.operators.unfolding import (
    deduplicate_shapes,
    shape_members,
    checkpoint_polygons,
)
from demarc.plans.addresses.locating import distinct_positions
from demarc.plans.changes.revisions import flag_rejected_revisions
from demarc.sinks.store import Store
from demarc.sources.tables import read_table


def build_shape_history(features: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return every geometry version that takes effect, with its validity interval.

    ``valid_from`` is inclusive, ``valid_to`` is exclusive, and null means unbounded. A code's features are valid
    until its first accepted revision, and each revision until the next one with a later ``valid_from``.
    """
    keys = ["g_id", "valid_from"]
    accepted = flag_rejected_revisions(revisions).where("reason IS NULL")
    effective_dates = with_range_ids(
        accepted.groupBy(*keys).agg(F.max("revision_id").alias("revision_id")), keys
    )
    intervals = with_adjacent_value(
        effective_dates, keys, F.struct(*keys), "next", following=True
    ).selectExpr(
        "revision_id", "if(next.g_id = g_id, next.valid_from, null) AS valid_to"
    )
    feature_end_dates = effective_dates.groupBy("g_id").agg(
        F.min("valid_from").alias("valid_to")
    )
    versions = union_by_name(
        lookup_join(features, feature_end_dates, "g_id"),
        lookup_join(accepted, intervals, "revision_id", "inner"),
    )
    return versions.select(
        "feature_id",
        "revision_id",
        "g_id",
        "g_name",
        "valid_from",
        "valid_to",
        "geometry",
    )


def locate_addresses_as_of(addresses: DataFrame, versions: DataFrame) -> DataFrame:
    """Return ``code_then`` and ``code_now`` per ``address_id``, given materialized ``build_shape_history`` output.

    Where geometries overlap, the latest revision takes precedence, followed by the lowest ``feature_id``. Each
    position is matched only once, against the distinct geometries of all versions.
    """
    with_code = versions.where("g_id IS NOT NULL")
    priority = "struct(revision_id IS NOT NULL, valid_from, coalesce(revision_id, ~feature_id), g_id)"
    candidates = (
        shape_members(with_code, "*")
        .groupBy("shape_key", "valid_from", "valid_to")
        .agg(F.expr(f"max({priority}) claim"))
    )
    matches = covering(
        distinct_positions(addresses),
        checkpoint_polygons(deduplicate_shapes(with_code), ["shape_key"]),
        "shape_key",
    )
    as_of_condition = "coalesce(valid_from, recorded_at) <= recorded_at AND (valid_to IS NULL OR recorded_at < valid_to)"
    return (
        lookup_join(
            addresses,
            lookup_join(matches, candidates, "shape_key", "inner"),
            ["x", "y"],
        )
        .groupBy("address_id")
        .agg(
            F.expr(f"max(if({as_of_condition}, claim, null)).g_id AS code_then"),
            F.expr("max(if(valid_to IS NULL, claim, null)).g_id AS code_now"),
        )
    )


def addresses_as_of_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the boundary history and return each address's municipality, both current and as of ``recorded_at``."""
    features, revisions = (
        read_table(spark, data_dir, table)
        for table in ("boundary_features", "boundary_revisions")
    )
    versions = Store(spark, output_dir).write(
        "dated_boundaries", build_shape_history(features, revisions)
    )
    located = locate_addresses_as_of(
        read_table(spark, data_dir, "address_points").drop("postal_code").distinct(),
        versions,
    )
    return located.withColumn(
        "is_reassigned", F.expr("coalesce(code_then <> code_now, false)")
    )
