"""Enrich municipality polygons with postal code, city, state and country.

The postal code comes from the municipality register, and the other attributes from that code's entry in the postal
directory. Both joins are null-safe, so a polygon missing from the register matches the directory rows with a null
postal code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demarc.operators.joins import lookup_join, materialize_lookup
from demarc.operators.ordering import sort_rows
from demarc.plans.conventions import LAYER_FIELDS
from demarc.plans.registers.cleaning import read_directory, read_municipalities
from demarc.sinks.store import Store
from demarc.sources.tables import read_table

ATTRIBUTES = (
    "country",
    "state",
    "municipality_code",
    "municipality",
    "city",
    "postal_code",
)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polygon layer as ``feature_id``, ``municipality_code``, ``municipality`` and ``geometry``."""
    return read_table(spark, data_dir, "boundary_features").withColumnsRenamed(
        LAYER_FIELDS
    )


def attributes_by_code(
    features: DataFrame, municipalities: DataFrame, directory: DataFrame
) -> DataFrame:
    """Join each distinct municipality code in ``features`` to all matching register and directory rows.

    Both joins run on the codes alone, so the geometries only go through a single join downstream.
    """
    codes = features.select("municipality_code").distinct()
    postal_codes = lookup_join(
        codes,
        municipalities.select("municipality_code", "postal_code"),
        "municipality_code",
    )
    return lookup_join(postal_codes, directory, "postal_code")


def enrich_features(
    features: DataFrame, municipalities: DataFrame, directory: DataFrame
) -> DataFrame:
    """Add ``postal_code``, ``country``, ``state`` and ``city``, keeping all features. Duplicate join keys fan out."""
    directory = directory.select("country", "postal_code", "state", "city")
    return lookup_join(
        features,
        materialize_lookup(attributes_by_code(features, municipalities, directory)),
        "municipality_code",
    )


def distinct_code_attributes(
    features: DataFrame, municipalities: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return ``attributes_by_code`` without ``city``, deduplicating before the joins to limit fan-out."""
    return attributes_by_code(
        features,
        municipalities.select("municipality_code", "postal_code").distinct(),
        directory.select("country", "postal_code", "state").distinct(),
    )


def read_code_attributes(
    spark: SparkSession, data_dir: str, features: DataFrame
) -> DataFrame:
    return distinct_code_attributes(
        features, read_municipalities(spark, data_dir), read_directory(spark, data_dir)
    )


def with_states(features: DataFrame, code_attributes: DataFrame) -> DataFrame:
    """Return one row per feature and distinct ``state`` (including null), given ``distinct_code_attributes`` output."""
    return lookup_join(
        features,
        materialize_lookup(
            code_attributes.select("municipality_code", "state").distinct()
        ),
        "municipality_code",
    )


def with_postal_codes(features: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return one row per feature and distinct non-null ``postal_code`` registered for its municipality."""
    codes = (
        municipalities.where("postal_code IS NOT NULL")
        .select("municipality_code", "postal_code")
        .distinct()
    )
    return lookup_join(features, codes, "municipality_code", "inner")


def read_state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = read_features(spark, data_dir)
    return with_states(features, read_code_attributes(spark, data_dir, features))


def read_postal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_postal_codes(
        read_features(spark, data_dir), read_municipalities(spark, data_dir)
    )


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enrich_features(
        read_features(spark, data_dir),
        read_municipalities(spark, data_dir),
        read_directory(spark, data_dir),
    )
    return enriched.select("feature_id", *ATTRIBUTES, "geometry")


def enriched_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every municipality polygon with its postal code, city, state and country."""
    ordered = sort_rows(read_enriched(spark, data_dir), "country", "postal_code")
    return Store(spark, output_dir).write("enriched_boundaries", ordered)
