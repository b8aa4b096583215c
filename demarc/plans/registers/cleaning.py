"""Clean the loaded registers and standardise their column names for downstream jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions.codes import recode, recode_patterns
from demarc.operators.columns import select_required
from demarc.operators.ordering import number_rows, sort_rows
from demarc.plans.conventions import ADDRESSABLE, COUNTRY, STATE_NAMES
from demarc.sinks.store import Store
from demarc.sources.tables import read_table


def clean_directory(
    postal_rows: DataFrame, *passthrough_cols: str, state: Column | None = None
) -> DataFrame:
    """Select ``passthrough_cols``, ``country``, ``postal_code``, ``state`` and ``city`` from the addressable rows.

    Unless a ``state`` expression is given, state abbreviations map to their English names and other values to null.
    """
    state = recode(F.col("bundesland"), STATE_NAMES) if state is None else state
    return postal_rows.where(F.col("adressierbar") == ADDRESSABLE).select(
        *passthrough_cols,
        F.lit(COUNTRY).alias("country"),
        F.expr("plz AS postal_code"),
        state.alias("state"),
        F.expr("ort AS city"),
    )


def read_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_directory(read_table(spark, data_dir, "postal_rows"))


def read_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    column_mapping = {
        "municipality_code": "municipality_code",
        "municipality_name": "municipality",
        "postal_code_of_the_municipal": "postal_code",
    }
    return select_required(
        read_table(spark, data_dir, "municipality_rows"), column_mapping
    )


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read districts with their province as ``state``. Province names differ from the directory's state names."""
    column_mapping = {
        "pol_district_code": "political_district_code",
        "political_district": "political_district",
        "federal_province": "state",
    }
    return select_required(read_table(spark, data_dir, "district_rows"), column_mapping)


def clean_localities(locality_rows: DataFrame) -> DataFrame:
    column_mapping = {
        "gemeindekennziffer": "municipality_code",
        "gemeindename": "municipality",
        "ortschaftsname": "city",
        "postleitzahl": "postal_codes",
    }
    return select_required(locality_rows, column_mapping)


def read_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_localities(read_table(spark, data_dir, "locality_rows"))


def postal_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the addressable postal codes with country, English state name and city."""
    directory = sort_rows(read_directory(spark, data_dir), "country", "postal_code")
    return Store(spark, output_dir).write("postal_directory", directory)


def postal_directory_pattern_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the addressable postal codes, expanding abbreviations wherever they occur in the state field.

    This mapping is lenient: unknown values and ``K`` pass through unchanged instead of becoming null.
    """
    patterns = {
        abbreviation: name
        for abbreviation, name in STATE_NAMES.items()
        if abbreviation != "K"
    }
    postal_rows = read_table(spark, data_dir, "postal_rows")
    return clean_directory(
        postal_rows, state=recode_patterns(F.col("bundesland"), patterns)
    )


def municipalities_in_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the municipality register with row numbers, ordered by code, name and postal code."""
    numbered = number_rows(read_municipalities(spark, data_dir), "sort_position")
    return Store(spark, output_dir).write(
        "municipalities_in_order", numbered.orderBy("sort_position")
    )


def districts_in_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the district register with row numbers, ordered by code, name and province."""
    numbered = number_rows(read_districts(spark, data_dir), "sort_position")
    return Store(spark, output_dir).write(
        "districts_in_order", numbered.orderBy("sort_position")
    )
