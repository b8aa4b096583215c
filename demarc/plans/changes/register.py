"""Apply the change feed of municipality upserts and retirements.

Changes are ordered only by ``effective_at`` and then ``change_id``, so late, out-of-order and duplicate records
do not affect the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.operators.graphs import resolve_chains
from demarc.operators.joins import lookup_join, materialize_lookup
from demarc.operators.ordering import with_range_ids, with_adjacent_value
from demarc.operators.regions import Regions, merge_regions
from demarc.plans.boundaries.enrichment import read_features, with_postal_codes
from demarc.plans.registers.cleaning import read_municipalities
from demarc.sinks.regions import read_regions, write_regions
from demarc.sinks.store import Store
from demarc.sources.tables import read_table
from demarc.workspace import checkpoint, run_concurrently, save_with_metrics

CODE_COLUMN = "municipality_code"


def rejection_reason() -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    return F.expr("""CASE WHEN municipality_code IS NULL THEN 'no_code'
                          WHEN effective_at IS NULL THEN 'no_effective_time'
                          WHEN change_type IN ('upsert', 'retire') THEN null
                          ELSE 'unknown_type' END""")


def change_struct() -> Column:
    """Return a code's state after a change, as a struct ordered so that ``max`` selects the latest change."""
    return F.expr("""struct(
        effective_at,
        change_id,
        change_type = 'upsert' AS is_active,
        if(change_type = 'upsert', municipality_name, null) AS municipality,
        if(change_type = 'upsert', postal_code, null) AS postal_code,
        if(change_type = 'retire', successor_code, null) AS successor_code)""")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the ``change_struct`` fields of the latest valid change for each code."""
    latest = (
        changes.where(rejection_reason().isNull())
        .groupBy(CODE_COLUMN)
        .agg(F.max(change_struct()).alias("entry"))
    )
    return latest.select(CODE_COLUMN, "entry.*")


def with_merge_metadata(municipalities: DataFrame) -> DataFrame:
    """Add the metadata columns that ``merge_changes`` uses to track applied changes."""
    return municipalities.selectExpr(
        "*",
        "bigint(null) AS change_id",
        "timestamp(null) AS effective_at",
        "true AS is_active",
    )


def merge_changes(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each code's latest change, replacing its existing rows only if the change is newer than the stored one.

    Retired codes are kept as inactive rows (tombstones), so an older upsert in a later batch cannot reactivate them.
    """
    applied = register.where("change_id IS NOT NULL").selectExpr(
        CODE_COLUMN, "struct(effective_at, change_id) AS applied"
    )
    updates = lookup_join(get_latest_changes(changes), applied, CODE_COLUMN).where(
        "applied IS NULL OR struct(effective_at, change_id) > applied"
    )
    return lookup_join(
        register, updates.select(CODE_COLUMN), CODE_COLUMN, "left_anti"
    ).unionByName(updates.select(*register.columns))


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each code. Range partitioning allows any number of changes per code."""
    sort_cols = [CODE_COLUMN, "effective_at"]
    events = (
        changes.where(rejection_reason().isNull())
        .groupBy(*sort_cols)
        .agg(F.max(change_struct()).alias("entry"))
    )
    tracked_fields = F.struct(
        CODE_COLUMN, "entry.is_active", "entry.municipality", "entry.postal_code"
    )
    with_previous = with_adjacent_value(
        with_range_ids(events, sort_cols),
        sort_cols,
        tracked_fields,
        "before",
        following=False,
    )
    transitions = checkpoint(
        with_previous.where(~F.col("before").eqNullSafe(tracked_fields)).drop("before")
    )
    return (
        with_adjacent_value(
            transitions, sort_cols, F.struct(*sort_cols), "next", following=True
        )
        .where("entry.is_active")
        .selectExpr(
            CODE_COLUMN,
            "effective_at AS valid_from",
            f"if(next.{CODE_COLUMN} = {CODE_COLUMN}, next.effective_at, null) AS valid_to",
            "entry.municipality",
            "entry.postal_code",
        )
    )


def fingerprint_regions(features: DataFrame) -> DataFrame:
    """Return a fingerprint of each ``postal_code``'s set of features in the ``members`` column."""
    fingerprint = "count(*) AS n, bit_xor(xxhash64(feature_id)) AS low, bit_xor(xxhash64(1, feature_id)) AS high"
    return features.groupBy("postal_code").agg(
        F.expr(f"struct({fingerprint}) AS members")
    )


def refresh_regions(stored: Regions, features: DataFrame) -> Regions | None:
    """Rebuild the postal regions, reusing ``stored`` ones with unchanged members. Return None if nothing changed."""
    status_expr = """CASE WHEN known IS NULL THEN 'added' WHEN members IS NULL THEN 'gone'
                     WHEN members = known THEN 'kept' ELSE 'changed' END"""
    regions, metrics = save_with_metrics(
        fingerprint_regions(features)
        .join(
            stored.measures.selectExpr("postal_code", "members AS known"),
            "postal_code",
            "full",
        )
        .selectExpr("postal_code", "members", f"{status_expr} AS refresh_status"),
        n_affected="count_if(refresh_status <> 'kept')",
    )
    if not metrics["n_affected"]:
        return None
    unaffected = regions.where("refresh_status = 'kept'")
    reused_measures = lookup_join(
        stored.measures.drop("members", "refresh_status"),
        unaffected,
        "postal_code",
        "inner",
    )
    affected = regions.where("refresh_status IN ('added', 'changed')")
    affected_codes = materialize_lookup(affected.select("postal_code"))
    rebuilt = merge_regions(
        lookup_join(features, affected_codes, "postal_code", "left_semi"),
        ["postal_code"],
        affected,
    )
    reused_shapes = lookup_join(stored.shapes, unaffected, "postal_code", "left_semi")
    return Regions(
        rebuilt.measures.unionByName(reused_measures),
        rebuilt.shapes.unionByName(reused_shapes),
    )


def municipality_register_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored municipality register, creating it from the source rows if needed."""
    store = Store(spark, output_dir)
    table = "municipality_register"
    register = store.read_or_create(
        table, lambda: with_merge_metadata(read_municipalities(spark, data_dir))
    )
    changes = read_table(spark, data_dir, "municipality_changes")
    rejected = (
        changes.withColumn("reason", rejection_reason())
        .where("reason IS NOT NULL")
        .distinct()
    )
    merged = store.write_all(
        **{table: merge_changes(register, changes)}, quarantined_changes=rejected
    )
    return merged.where("is_active").select(
        CODE_COLUMN, "municipality", "postal_code", "change_id"
    )


def municipality_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of each changed municipality's name and postal code, for point-in-time lookups."""
    history = build_version_history(read_table(spark, data_dir, "municipality_changes"))
    return Store(spark, output_dir).write("municipality_history", history)


def municipality_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve retired codes to current ones through merger chains, so an old layer can be joined to a new register."""
    retired = get_latest_changes(
        read_table(spark, data_dir, "municipality_changes")
    ).where("NOT is_active")
    return resolve_chains(
        retired.selectExpr(f"{CODE_COLUMN} AS node", "successor_code AS target")
    ).selectExpr(
        f"node AS {CODE_COLUMN}",
        "CASE WHEN NOT ended THEN 'cycle' WHEN target IS NULL THEN 'dissolved' ELSE 'resolved' END AS status",
        "if(ended, target, null) AS final_code",
        "if(ended AND target IS NOT NULL, hops, null) AS hops",
    )


def postal_boundaries_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored postal-code regions from the change feed, rebuilding only affected ones.

    ``refresh_status`` holds each region's outcome from the most recent refresh that made any changes.
    """
    store = Store(spark, output_dir)
    table = "refreshed_postal_boundaries"
    features = read_features(spark, data_dir)
    register = read_municipalities(spark, data_dir)

    def build_initial_regions() -> Regions:
        initial_features = with_postal_codes(features, register)
        regions = fingerprint_regions(initial_features).withColumn(
            "refresh_status", F.lit("kept")
        )
        return merge_regions(initial_features, ["postal_code"], regions)

    changes = read_table(spark, data_dir, "municipality_changes")
    stored, merged = run_concurrently(
        spark,
        lambda: read_regions(store, table)
        or write_regions(store, table, build_initial_regions()),
        lambda: checkpoint(merge_changes(with_merge_metadata(register), changes)),
    )
    refreshed = refresh_regions(stored, with_postal_codes(features, merged))
    if refreshed is not None:
        stored = write_regions(store, table, refreshed)
    return stored.measures.drop("members")
