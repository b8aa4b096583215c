"""Find nearby postal codes by centroid distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions.shapes import bbox_around_point
from demarc.operators.box_join import points_in_boxes
from demarc.operators.measures import measure_shapes
from demarc.operators.overlay import union_rings
from demarc.plans.boundaries.enrichment import read_postal_features
from demarc.workspace import checkpoint

# Default search radius, and the distance below which two centroids are treated as coincident, in metres.
NEARBY_RADIUS = 10_000.0
POSITION_TOLERANCE = 0.001


def compute_centroids(rings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the area-weighted centroid (``x``, ``y``) per key from overlay rings. Holes have negative weight."""
    ring_polygons = rings.selectExpr(
        *by,
        "xxhash64(ring) AS ring_id",
        "area AS mass",
        "array(array(ring)) AS geometry",
    )
    centroid_aggs = (
        F.expr(f"sum(mass * centroid_{axis}) / sum(mass) AS {axis}") for axis in "xy"
    )
    return measure_shapes(ring_polygons).groupBy(*by).agg(*centroid_aggs)


def postal_codes_in_radius(
    spark: SparkSession, data_dir: str, radius: float = NEARBY_RADIUS
) -> DataFrame:
    """Return each postal code's centroid and all codes with a centroid within ``radius``, including the code itself."""
    rings = union_rings(read_postal_features(spark, data_dir), ["postal_code"])
    centroids = checkpoint(compute_centroids(rings, ["postal_code"]))
    search_boxes = centroids.select(
        F.struct("*").alias("nearby"),
        *bbox_around_point(margin=radius + POSITION_TOLERANCE),
    )
    pairs = points_in_boxes(centroids, search_boxes).withColumn(
        "distance", F.expr("hypot(x - nearby.x, y - nearby.y)")
    )
    return pairs.where(F.col("distance") <= radius).selectExpr(
        "postal_code",
        "nearby.postal_code AS nearby_code",
        "x AS centre_x",
        "y AS centre_y",
        f"if(distance < {POSITION_TOLERANCE}, 0D, distance) AS distance",
    )
