"""Mappings from postal codes to districts and municipalities, derived from the locality register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions.codes import district_code, parse_code_list, split_on
from demarc.operators.graphs import connected_components
from demarc.operators.joins import lookup_join, find_duplicate_key_rows, union_by_name
from demarc.operators.ordering import sort_rows
from demarc.plans.registers.cleaning import read_districts, read_localities
from demarc.sinks.store import Store
from demarc.workspace import checkpoint

DISTRICT = "political_district_code"

# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14


def link_districts(localities: DataFrame, districts: DataFrame) -> DataFrame:
    """Return distinct (district, postal code token) pairs, enriched with the district's name and state.

    Tokens are not cleaned: extra spaces produce an empty code and a null list produces a null code.
    """
    pairs = localities.select(
        district_code("municipality_code").alias(DISTRICT),
        F.explode_outer(split_on("postal_codes")).alias("postal_code"),
    )
    enriched = lookup_join(
        pairs.distinct(),
        districts.select(DISTRICT, "political_district", "state"),
        DISTRICT,
    )
    return enriched.select("state", DISTRICT, "political_district", "postal_code")


def explode_postal_codes(localities: DataFrame) -> DataFrame:
    """Explode parsed code lists into (``municipality_code``, ``postal_code``) rows, skipping null municipalities."""
    return localities.where("municipality_code IS NOT NULL").select(
        "municipality_code",
        F.explode(parse_code_list("postal_codes")).alias("postal_code"),
    )


def locality_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each locality's postal code list into one row per token, with its 1-based position."""
    tokens = read_localities(spark, data_dir).select(
        district_code("municipality_code").alias(DISTRICT),
        "municipality_code",
        "municipality",
        "city",
        F.posexplode_outer(split_on("postal_codes")).alias("token_no", "postal_code"),
    )
    return tokens.withColumn("token_no", F.expr("bigint(token_no + 1)"))


def district_postal_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mapping between districts and postal codes."""
    mapping = link_districts(
        read_localities(spark, data_dir), read_districts(spark, data_dir)
    )
    return Store(spark, output_dir).write(
        "district_postal_codes", sort_rows(mapping, DISTRICT, "postal_code")
    )


def shared_postal_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the district mapping rows whose postal code is duplicated, usually because it spans districts."""
    mapping = checkpoint(
        link_districts(
            read_localities(spark, data_dir), read_districts(spark, data_dir)
        )
    )
    report = sort_rows(find_duplicate_key_rows(mapping, ["postal_code"]), "postal_code")
    return Store(spark, output_dir).write("shared_postal_codes", report)


def postal_district_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights for allocating metrics from postal codes to districts, based on distinct locality counts.

    A code's main district is the one with the most localities; ties go to the smallest district code.
    """
    counts = (
        explode_postal_codes(read_localities(spark, data_dir).distinct())
        .groupBy("postal_code", district_code("municipality_code").alias(DISTRICT))
        .agg(F.count("*").alias("n_localities"))
    )
    # Each window partition has at most one row per three-character district code, regardless of locality count.
    return counts.selectExpr(
        "*",
        "n_localities / sum(n_localities) OVER (PARTITION BY postal_code) AS share",
        f"row_number() OVER (PARTITION BY postal_code ORDER BY n_localities DESC, {DISTRICT}) = 1 AS is_main",
    )


def approx_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postal code and locality name counts per district, plus a grand total with a null code.

    Only HyperLogLog sketches are shuffled, and the grand total merges the per-district sketches.
    """
    exploded = (
        read_localities(spark, data_dir)
        .where("municipality_code IS NOT NULL")
        .select(
            district_code("municipality_code").alias(DISTRICT),
            "city",
            F.posexplode_outer(parse_code_list("postal_codes")).alias(
                "place", "postal_code"
            ),
        )
        .withColumn("opens_row", F.expr("coalesce(place, 0) = 0"))
    )
    sketches = exploded.groupBy(DISTRICT).agg(
        F.expr("count_if(opens_row) AS n_localities"),
        F.expr(f"hll_sketch_agg(postal_code, {SKETCH_BITS}) AS codes"),
        # Sketches ignore empty strings, so append a suffix to count empty names too.
        F.expr(
            f"hll_sketch_agg(if(opens_row, concat(city, '.'), null), {SKETCH_BITS}) AS names"
        ),
    )
    agg_exprs = [
        F.expr("coalesce(sum(n_localities), 0) AS n_localities"),
        F.expr("hll_sketch_estimate(hll_union_agg(codes)) AS approx_postal_codes"),
        F.expr("hll_sketch_estimate(hll_union_agg(names)) AS approx_names"),
    ]
    return union_by_name(
        sketches.groupBy(DISTRICT).agg(*agg_exprs), sketches.agg(*agg_exprs)
    )


def postal_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into zones: the connected components formed by shared postal codes.

    A zone's ID is its smallest municipality code.
    """
    return build_postal_zones(read_localities(spark, data_dir))


def build_postal_zones(localities: DataFrame) -> DataFrame:
    pairs = checkpoint(
        localities.where("municipality_code IS NOT NULL")
        .select(
            "municipality_code",
            F.explode_outer(parse_code_list("postal_codes")).alias("postal_code"),
        )
        .distinct()
    )
    # Link each postal code's municipalities to one hub (the smallest code) to avoid generating all pairwise edges.
    hubs = (
        pairs.dropna()
        .groupBy("postal_code")
        .agg(F.min("municipality_code").alias("hub"))
    )
    with_hubs = checkpoint(lookup_join(pairs, hubs, "postal_code"))
    zones = connected_components(
        with_hubs.where("municipality_code <> hub").selectExpr(
            "municipality_code a", "hub b"
        )
    )
    municipalities = with_hubs.groupBy("municipality_code").agg(
        F.expr("count_if(municipality_code = hub) AS n_hubs")
    )
    members = lookup_join(
        municipalities, zones.toDF("municipality_code", "zone_id"), "municipality_code"
    )
    members = checkpoint(
        members.withColumn("zone_id", F.coalesce("zone_id", "municipality_code"))
    )
    sizes = members.groupBy("zone_id").agg(
        F.expr("count(*) AS n_municipalities"), F.expr("sum(n_hubs) n_postal_codes")
    )
    return lookup_join(members.drop("n_hubs"), sizes, "zone_id", "inner")
