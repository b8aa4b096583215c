"""Export the enriched municipality polygons as GeoParquet for other spatial engines."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from demarc.functions.shapes import BBOX_COLUMNS
from demarc.plans.boundaries.enrichment import ATTRIBUTES, read_enriched
from demarc.sinks.geoparquet import write_geoparquet
from demarc.sinks.store import Store


def export_geoparquet_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crs: str | None = None,
) -> DataFrame:
    """Publish the enriched polygons as GeoParquet, partitioned by state and sorted for bounding-box queries.

    ``crs`` is the coordinate reference system as a PROJJSON string; if omitted, the files declare an unknown CRS.
    Returns each row read back from the files, with a checksum of its WKB geometry and its stored bounding box.
    """
    store = Store(spark, output_dir)
    projjson = json.loads(crs) if crs else None
    exported = write_geoparquet(
        read_enriched(spark, data_dir),
        store,
        "features_geoparquet",
        ["state"],
        projjson,
    )
    bbox_exprs = (f"bbox.{name.replace('_', '')} AS {name}" for name in BBOX_COLUMNS)
    return exported.selectExpr(
        "feature_id", *ATTRIBUTES, "sha2(geometry, 256) AS wkb_sha256", *bbox_exprs
    )
