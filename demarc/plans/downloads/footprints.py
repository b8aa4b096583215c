"""Spatial coverage of the source layers, by archive and coordinate reference system (CRS)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions.shapes import BBOX_COLUMNS
from demarc.operators.overlay import union_rings_at_levels
from demarc.operators.regions import Outlines
from demarc.plans.conventions import LAYER_NAME
from demarc.plans.downloads.loading import load_features
from demarc.sinks.regions import write_regions
from demarc.sinks.store import Store
from demarc.sources.tables import read_table


def layer_footprints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer: str = LAYER_NAME,
) -> DataFrame:
    """Write the footprint of each archive, plus a combined footprint per CRS with a null ``file_id``.

    Geometries in different coordinate systems are never merged.
    """
    store = Store(spark, output_dir)
    by = ["file_id", "crs"]
    features, diagnostics = load_features(
        read_table(spark, data_dir, "boundary_archives"), layer
    )
    store.write_all(**diagnostics)
    members = features.selectExpr(
        "array((file_id, crs), (bigint(null) AS file_id, crs)) AS regions", "geometry"
    )
    feature_counts = (
        members.selectExpr("inline(regions)")
        .groupBy(*by)
        .agg(F.count("*").alias("n_features"))
    )
    bbox_aggs = (
        F.expr(f"{name[2:]}(array_{name[2:]}(ring.{name[0]})) AS {name}")
        for name in BBOX_COLUMNS
    )
    footprints = Outlines(union_rings_at_levels(members)).regions(
        by, feature_counts, *bbox_aggs
    )
    return write_regions(store, "layer_footprints", footprints).measures.drop("n_holes")
