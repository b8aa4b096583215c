"""Export maps for viewers and mapping tools as tiles, a raster, simplified boundaries and shapefiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.operators.dissolve import assemble, dissolve
from demarc.operators.joins import lookup_join
from demarc.operators.overlay import CLIP_TILE_COLUMNS, clipped_rings
from demarc.operators.raster import rasterize
from demarc.operators.simplify import simplify
from demarc.operators.tiling import explode_to_grid
from demarc.operators.unfolding import (
    deduplicate_shapes,
    explode_polygons,
    shape_members,
)
from demarc.plans.boundaries.enrichment import (
    read_features,
    read_postal_features,
    read_state_features,
)
from demarc.plans.boundaries.quality import MIN_AREA
from demarc.sinks.shapefiles import write_layers
from demarc.sinks.store import Store
from demarc.sources.layers import read_layer
from demarc.sources.tables import read_files
from demarc.workspace import checkpoint

# Defaults in metres.
MAP_TILE_SIZE = 10_000.0
PIXEL_SIZE = 500.0
OVERVIEW_TOLERANCE = 100.0

# The exported layer and its only attribute; shapefile field names are limited to ten characters.
POSTAL_LAYER = "postal_regions"
POSTAL_FIELD = "postcode"


def postal_map_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: float = MAP_TILE_SIZE,
) -> DataFrame:
    """Publish the postal-code regions clipped to square tiles, sorted by tile to enable data skipping.

    Features are assigned to tiles before being dissolved, so a full region is never materialised.
    """
    tiled_polygons = explode_to_grid(
        explode_polygons(read_postal_features(spark, data_dir), ["postal_code"]), size
    )
    clipped = assemble(
        clipped_rings(tiled_polygons, ["postal_code"]),
        [*CLIP_TILE_COLUMNS, "postal_code"],
    )
    tiles = checkpoint(clipped.where(F.col("area") >= MIN_AREA)).select(
        F.expr("square_x AS tile_x"),
        F.expr("square_y AS tile_y"),
        "postal_code",
        "area",
        *shapes.box("flatten(flatten(geometry))"),
        "geometry",
    )
    return (
        Store(spark, output_dir)
        .write("postal_map_tiles", tiles.orderBy(*tiles.columns[:3]))
        .drop("geometry")
    )


def state_map_raster(
    spark: SparkSession, data_dir: str, pixel_size: float = PIXEL_SIZE
) -> DataFrame:
    """Rasterise the state map, returning the first state by name and the state count for each covered pixel centre."""
    features = read_state_features(spark, data_dir).where("state IS NOT NULL")
    # There are only nine state names, so the collect_set per pixel stays small.
    return (
        rasterize(features, ["feature_id", "state"], pixel_size)
        .groupBy("pixel_x", "pixel_y")
        .agg(
            F.expr("min(state) AS state"),
            F.expr("bigint(size(collect_set(state))) AS n_states"),
        )
    )


def simplified_boundaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = OVERVIEW_TOLERANCE,
) -> DataFrame:
    """Publish a simplified polygon layer for overview maps, without introducing gaps between neighbours."""
    features = read_features(spark, data_dir)
    simplified = simplify(
        checkpoint(deduplicate_shapes(features)), "shape_key", tolerance
    )
    members = shape_members(
        features, "feature_id", shapes.n_vertices().alias("n_vertices_before")
    )
    layer = lookup_join(members, simplified, "shape_key", "inner").select(
        "feature_id",
        shapes.n_parts().alias("n_parts"),
        shapes.n_holes().alias("n_holes"),
        "n_vertices_before",
        shapes.n_vertices().alias("n_vertices_after"),
        "geometry",
    )
    return Store(spark, output_dir).write("simplified_boundaries", layer)


def export_postal_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the postal-code regions as zipped shapefiles, then read them back and return geometry metrics."""
    regions = dissolve(read_postal_features(spark, data_dir), ["postal_code"])
    records = regions.selectExpr(f"postal_code AS {POSTAL_FIELD}", "geometry")
    folder = write_layers(
        records, Store(spark, output_dir), "postal_layers", POSTAL_LAYER
    )
    exported, unreadable = read_layer(
        read_files(spark, folder), POSTAL_LAYER, [POSTAL_FIELD]
    )
    if failure := unreadable.first():
        raise OSError(
            f"Exported archive {failure.url} cannot be read back: {failure.detail}"
        )
    return exported.select(
        F.col(POSTAL_FIELD).alias("postal_code"),
        "area",
        shapes.perimeter().alias("perimeter"),
        shapes.n_parts().alias("n_parts"),
        shapes.n_holes().alias("n_holes"),
    )
