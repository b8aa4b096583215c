"""Report inconsistencies between the registers and the polygon layer, and their impact on the maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.functions.codes import district_code, parse_code_list
from demarc.operators.joins import lookup_join, union_by_name
from demarc.operators.measures import measure_shapes
from demarc.operators.similar_names import normalize_name, fuzzy_match_names
from demarc.plans.boundaries.enrichment import read_features, read_code_attributes
from demarc.plans.conventions import ADDRESSABLE
from demarc.plans.registers.cleaning import (
    read_districts,
    read_localities,
    read_municipalities,
)
from demarc.plans.registers.postal_codes import DISTRICT
from demarc.sources.tables import read_table
from demarc.workspace import checkpoint, run_concurrently


def register_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and duplicate keys in the three lookup tables, which cause mismatches or fan-out in joins.

    ``n_variants`` counts the distinct rows per key: 1 means any duplicates are exact, and more means a conflict.
    """
    lookups = {
        "municipalities": (read_municipalities(spark, data_dir), "municipality_code"),
        "districts": (read_districts(spark, data_dir), DISTRICT),
        "postal": (
            read_table(spark, data_dir, "postal_rows").where(
                F.col("adressierbar") == ADDRESSABLE
            ),
            "plz",
        ),
    }
    entries = union_by_name(
        *(
            rows.selectExpr(
                f"'{name}' AS register_name", f"{key} AS code", "array(*) AS variant"
            )
            for name, (rows, key) in lookups.items()
        )
    )
    return (
        entries.groupBy("register_name", "code", "variant")
        .count()
        .groupBy("register_name", "code")
        .agg(F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_variants"))
        .where("n_rows > 1 OR code IS NULL")
    )


def municipality_code_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipality codes missing from the layer, the municipality register or the locality register."""
    tables = {
        "n_features": read_features(spark, data_dir),
        "n_register_rows": read_municipalities(spark, data_dir),
        "n_localities": read_localities(spark, data_dir),
    }
    return (
        union_by_name(
            *(
                rows.selectExpr("municipality_code", f"'{name}' AS source")
                for name, rows in tables.items()
            )
        )
        .where("municipality_code IS NOT NULL")
        .groupBy("municipality_code")
        .agg(*(F.expr(f"count_if(source = '{name}') AS {name}") for name in tables))
        .where(F.least(*tables) == 0)
    )


def postal_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which registers contain each postal code and whether it has a region on the postal map."""
    directory = read_table(spark, data_dir, "postal_rows").selectExpr(
        "plz AS postal_code",
        "true AS in_directory",
        f"adressierbar = '{ADDRESSABLE}' AS addressable",
    )
    mapped_codes = (
        read_features(spark, data_dir)
        .where(shapes.has_shape())
        .selectExpr("municipality_code", "true AS on_map")
    )
    municipalities = lookup_join(
        read_municipalities(spark, data_dir),
        mapped_codes.distinct(),
        "municipality_code",
    )
    locality_postal_codes = read_localities(spark, data_dir).select(
        F.explode(parse_code_list("postal_codes")).alias("postal_code"),
        F.expr("true AS is_listed"),
    )
    return (
        union_by_name(directory, municipalities, locality_postal_codes)
        .where("postal_code <> ''")
        .groupBy("postal_code")
        .agg(
            F.expr("count_if(in_directory) > 0 AS in_directory"),
            F.expr("count_if(addressable) > 0 AS addressable"),
            F.expr("count(DISTINCT municipality_code) AS n_municipalities"),
            F.expr("count_if(is_listed) AS n_localities"),
            F.expr("count_if(on_map) > 0 AS on_map"),
        )
    )


def unmapped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features missing from the state map, with the first step that failed for each."""
    features = read_features(spark, data_dir)
    directory = (
        read_table(spark, data_dir, "postal_rows")
        .groupBy(F.expr("plz AS postal_code"))
        .agg(F.expr(f"count_if(adressierbar = '{ADDRESSABLE}') > 0 AS addressable"))
    )
    municipalities = lookup_join(
        read_municipalities(spark, data_dir), directory, "postal_code"
    ).selectExpr("*", "true AS listed")
    reason_expr = """CASE WHEN count(state) > 0 THEN null
                     WHEN count(listed) = 0 THEN 'not_in_register'
                     WHEN count(addressable) = 0 THEN 'not_in_directory'
                     WHEN count_if(addressable) = 0 THEN 'not_addressable'
                     ELSE 'unknown_state' END AS reason"""
    lookups = union_by_name(
        municipalities, read_code_attributes(spark, data_dir, features)
    )
    return (
        lookup_join(
            _with_areas(features),
            lookups.groupBy("municipality_code").agg(F.expr(reason_expr)),
            "municipality_code",
        )
        .selectExpr(
            "feature_id",
            "municipality_code",
            "if(has_shape, reason, 'no_shape') AS reason",
            "area",
        )
        .where("reason IS NOT NULL")
    )


def namesake_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by several municipalities, and flag those that a dissolve by state and name would still merge."""
    features = (
        read_features(spark, data_dir)
        .select("municipality", "municipality_code")
        .dropna()
    )
    states = (
        read_code_attributes(spark, data_dir, features)
        .select("municipality_code", "state")
        .distinct()
    )
    return (
        lookup_join(features.distinct(), states, "municipality_code")
        .groupBy("municipality")
        .agg(
            F.expr("count(DISTINCT municipality_code) AS n_codes"),
            F.expr("count(DISTINCT state) AS n_states"),
            # If there are more (code, state) pairs than states, at least one state has multiple codes.
            F.expr(
                "count(*) > count(DISTINCT state) + max(int(state IS NULL)) AS fused_within_state"
            ),
        )
        .where("n_codes > 1")
    )


def state_province_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count features and sum their area by the state of their postal code and the province of their district."""
    features = read_features(spark, data_dir)
    totals = (
        _with_areas(features)
        .groupBy("municipality_code")
        .agg(F.expr("count(*) n"), F.expr("sum(area) area"))
    )
    states = (
        read_code_attributes(spark, data_dir, features)
        .select("municipality_code", "state")
        .distinct()
    )
    provinces = (
        read_districts(spark, data_dir)
        .selectExpr(DISTRICT, "state AS province")
        .distinct()
    )
    by_state = lookup_join(totals, states, "municipality_code").withColumn(
        DISTRICT, district_code("municipality_code")
    )
    return (
        lookup_join(by_state, provinces, DISTRICT)
        .groupBy("state", "province")
        .agg(F.expr("sum(n) AS n_features"), F.expr("sum(area) AS area"))
    )


def match_unlisted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a register entry, by fuzzy name matching, for each polygon whose code is missing from the register.

    Candidates are the entries in the same district that no polygon references. The closest normalised name within an
    edit distance of two is selected, with ties broken by the smallest code.
    """
    features = (
        read_features(spark, data_dir)
        .where("municipality_code IS NOT NULL")
        .drop("geometry")
    )
    register = (
        read_municipalities(spark, data_dir)
        .where("municipality_code IS NOT NULL")
        .drop("postal_code")
    )

    def find_unmatched(left: DataFrame, right: DataFrame, name_col: str) -> DataFrame:
        unmatched = lookup_join(
            left,
            right.select("municipality_code").distinct(),
            "municipality_code",
            "left_anti",
        )
        return unmatched.withColumns(
            {
                DISTRICT: district_code("municipality_code"),
                name_col: normalize_name("municipality"),
            }
        )

    unlisted, candidates = run_concurrently(
        spark,
        lambda: checkpoint(find_unmatched(features, register, "name")),
        lambda: checkpoint(
            find_unmatched(register, features, "known_name")
            .groupBy(DISTRICT, "known_name")
            .agg(F.expr("min(municipality_code) AS matched_code"))
        ),
    )
    best_matches = (
        lookup_join(
            fuzzy_match_names(unlisted, candidates, [DISTRICT]),
            candidates,
            [DISTRICT, "known_name"],
            "inner",
        )
        .groupBy(DISTRICT, "name")
        .agg(F.expr("min(struct(edit_distance, matched_code)) AS best"))
    )
    return lookup_join(unlisted, best_matches, [DISTRICT, "name"]).selectExpr(
        "feature_id",
        "municipality_code AS g_id",
        "best.matched_code",
        "best.edit_distance",
    )


def _with_areas(features: DataFrame) -> DataFrame:
    measured = measure_shapes(features.drop("municipality"))
    return measured.selectExpr(
        "feature_id", "municipality_code", "x_min IS NOT NULL AS has_shape", "area"
    )
