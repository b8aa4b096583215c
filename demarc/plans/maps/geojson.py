"""Export maps as line-delimited GeoJSON (RFC 7946) for web viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.functions.projection import LambertConic
from demarc.operators.dissolve import assemble
from demarc.plans.conventions import PROJECTION
from demarc.plans.maps.drawing import read_map_rings
from demarc.sinks.store import Store

_FEATURE_SCHEMA = """properties struct<level:string,label:string>,
              geometry struct<coordinates:array<array<array<array<double>>>>>"""


def write_features(
    regions: DataFrame, store: Store, table: str, plane: LambertConic = PROJECTION
) -> str:
    """Replace the export with one Feature per dissolved region, partitioned by ``level``, and return its path."""
    coordinates = F.transform(
        "geometry", lambda polygon: F.transform(polygon, plane.to_degrees)
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct("level", "label").alias("properties"),
        F.struct(
            F.lit("MultiPolygon").alias("type"), coordinates.alias("coordinates")
        ).alias("geometry"),
    )
    folder = store.next_path(table)
    writer = regions.select("level", F.to_json(feature)).write.partitionBy("level")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").text(
        folder
    )
    return folder


def export_geojson_regions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plane: LambertConic = PROJECTION,
) -> DataFrame:
    """Publish state, municipality and postal-code regions as GeoJSON, then read them back and return geometry metrics."""
    regions = assemble(read_map_rings(spark, data_dir), ["level", "label"])
    folder = write_features(regions, Store(spark, output_dir), "geojson_regions", plane)
    exported = spark.read.json(
        folder, _FEATURE_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )
    exported = exported.selectExpr(
        "properties.*",
        "geometry.coordinates",
        "flatten(flatten(geometry.coordinates)) AS path",
    )
    return exported.select(
        "level",
        "label",
        shapes.n_parts("coordinates").alias("n_parts"),
        shapes.n_holes("coordinates").alias("n_holes"),
        *(
            F.expr(
                f"array_{bound}(transform(path, position -> position[{index}])) AS {axis}_{bound}"
            )
            for bound in ("min", "max")
            for index, axis in enumerate(["lon", "lat"])
        ),
    )
