"""Dissolve municipality polygons into states, districts, municipalities and postal regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions.codes import district_code, province_code
from demarc.operators.dissolve import dissolve, dissolve_keys, first_non_null
from demarc.operators.joins import lookup_join, materialize_lookup
from demarc.operators.overlay import union_rings_at_levels
from demarc.operators.regions import Outlines, merge_regions
from demarc.plans.boundaries.enrichment import (
    read_features,
    read_code_attributes,
    read_postal_features,
    read_state_features,
)
from demarc.plans.conventions import COUNTRY
from demarc.plans.registers.cleaning import read_districts, read_localities
from demarc.plans.registers.postal_codes import DISTRICT, explode_postal_codes
from demarc.sinks.regions import write_regions
from demarc.sinks.store import Store


def state_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one dissolved geometry per state, excluding features with a null state."""
    states = dissolve(read_state_features(spark, data_dir), ["state"])
    return Store(spark, output_dir).write("state_boundaries", states)


def municipality_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one dissolved geometry per state and municipality name.

    Grouping by state keeps same-named municipalities in different states separate.
    """
    municipalities = dissolve(
        read_state_features(spark, data_dir),
        ["state", "municipality"],
        drop_null_keys=False,
    )
    return Store(spark, output_dir).write("municipality_boundaries", municipalities)


def municipality_boundaries_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one dissolved geometry per municipality name.

    Each name is assigned its first non-null state, ordered by country and postal code.
    """
    features = read_features(spark, data_dir).where("municipality IS NOT NULL")
    name_code_pairs = features.select("municipality", "municipality_code").distinct()
    states = (
        lookup_join(
            name_code_pairs,
            read_code_attributes(spark, data_dir, features),
            "municipality_code",
        )
        .groupBy("municipality")
        .agg(first_non_null("state", ["country", "postal_code"]))
    )
    regions = dissolve_keys(features, ["municipality"], states)
    return Store(spark, output_dir).write("municipality_boundaries_by_name", regions)


def postal_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one geometry per postal code, dissolved from the whole municipalities registered with that code."""
    regions = dissolve(read_postal_features(spark, data_dir), ["postal_code"])
    return Store(spark, output_dir).write("postal_boundaries", regions)


def district_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one dissolved geometry per district code, named after the district register row that sorts first."""
    features = read_features(spark, data_dir).where("municipality_code IS NOT NULL")
    features = features.withColumn(DISTRICT, district_code("municipality_code"))
    sort_key = (
        "struct(political_district IS NULL, political_district, state IS NULL, state)"
    )
    names = (
        read_districts(spark, data_dir)
        .groupBy(DISTRICT)
        .agg(F.expr(f"min({sort_key}) AS entry"))
        .select(DISTRICT, "entry.political_district", "entry.state")
    )
    districts = lookup_join(features.select(DISTRICT).distinct(), names, DISTRICT)
    regions = dissolve_keys(features, [DISTRICT], districts)
    return Store(spark, output_dir).write("district_boundaries", regions)


def boundary_hierarchy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish nested boundaries for every level of the municipality code hierarchy, up to the country."""
    code = F.col("municipality_code")
    country = F.lit(COUNTRY)
    null_code = F.lit(None).cast("string")
    levels = {
        "municipality": (code, district_code(code)),
        "district": (district_code(code), province_code(code)),
        "province": (province_code(code), country),
        "country": (country, null_code),
    }
    group_cols = ["level", "code", "parent_code"]
    keys = [
        F.struct(
            F.lit(level).alias("level"),
            level_code.alias("code"),
            parent_code.alias("parent_code"),
        )
        for level, (level_code, parent_code) in levels.items()
    ]
    features = read_features(spark, data_dir).select(
        F.filter(F.array(*keys), lambda key: key["code"].isNotNull()).alias("regions"),
        "geometry",
    )
    counts = (
        features.selectExpr("inline(regions)")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_features"))
    )
    regions = Outlines(union_rings_at_levels(features)).regions(group_cols, counts)
    return write_regions(
        Store(spark, output_dir), "boundary_hierarchy", regions, partition_by=["level"]
    ).measures


def postal_boundaries_by_localities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish postal regions, assigning each municipality the most frequent postal code among its localities.

    Duplicate locality rows are counted once, and ties are broken by lowest postal code.
    """
    most_frequent_codes = (
        explode_postal_codes(read_localities(spark, data_dir).distinct())
        .groupBy("municipality_code", "postal_code")
        .agg(F.count("*").alias("votes"))
        .groupBy("municipality_code")
        .agg(F.expr("min(struct(-votes, postal_code)).postal_code AS postal_code"))
    )
    features = lookup_join(
        read_features(spark, data_dir),
        materialize_lookup(most_frequent_codes),
        "municipality_code",
        "inner",
    )
    counts = features.groupBy("postal_code").agg(
        F.expr("count(DISTINCT municipality_code) AS n_municipalities")
    )
    regions = merge_regions(features, ["postal_code"], counts)
    return write_regions(
        Store(spark, output_dir), "postal_boundaries_by_localities", regions
    ).measures
