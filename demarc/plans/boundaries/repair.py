"""Build a topologically clean layer, with exact shared borders, from existing features and draft revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.operators.dissolve import MEASURES, assemble, dissolve
from demarc.operators.joins import lookup_join, union_by_name, materialize_lookup
from demarc.operators.overlay import VERTICES_PER_MOSAIC, allocate_by_priority
from demarc.operators.tiling import TileLoad
from demarc.operators.unfolding import (
    deduplicate_shapes,
    explode_edges,
    explode_polygons,
)
from demarc.operators.validity import make_valid
from demarc.plans.boundaries.quality import find_gaps
from demarc.sinks.store import Store
from demarc.sources.tables import read_table
from demarc.workspace import checkpoint

# Gaps with a mean width below this many metres are treated as slivers rather than lakes or missing municipalities.
SLIVER_WIDTH = 25.0


def get_latest_drafts(revisions: DataFrame) -> DataFrame:
    """Return each code's latest dated revision that encloses any area, with its geometry repaired."""
    dated = revisions.dropna(subset=["g_id", "valid_from"])
    repaired = make_valid(dated, "revision_id").where(shapes.has_shape())
    drafts = lookup_join(
        repaired,
        dated.select("revision_id", "g_id", "g_name", "valid_from").distinct(),
        "revision_id",
    )
    latest_expr = "max_by(struct(revision_id, g_name, valid_from, geometry), struct(valid_from, revision_id)) AS draft"
    return drafts.groupBy("g_id").agg(F.expr(latest_expr)).select("g_id", "draft.*")


def resolve_overlaps(
    candidates: DataFrame, tile_load: TileLoad = VERTICES_PER_MOSAIC
) -> DataFrame:
    """Remove overlaps and give adjacent geometries identical vertices along their shared borders.

    ``candidates`` must be materialized, with a ``geometry`` and a unique, sortable priority key ``claim``.
    Overlapping areas are assigned to the lowest key. The result has the same two columns and omits rows with no
    remaining area.
    """
    deduplicated = deduplicate_shapes(candidates, F.expr("min(claim) AS claim")).select(
        "claim", "geometry"
    )
    # Monotonically increasing IDs follow the sort order, so they serve as ranks without counting rows.
    ranked = checkpoint(
        deduplicated.orderBy("claim").withColumn(
            "rank", F.monotonically_increasing_id() + 1
        )
    )
    rings = allocate_by_priority(
        explode_polygons(ranked, ["rank"]).withColumn("weight", F.col("rank")),
        tile_load,
    )
    resolved = assemble(rings, ["weight"], ranked.selectExpr("rank AS weight", "claim"))
    return resolved.where(shapes.has_shape()).select("claim", "geometry")


def merge_slivers(resolved: DataFrame, sliver_width: float = SLIVER_WIDTH) -> DataFrame:
    """Merge each sliver gap into the neighbour with the longest shared border.

    ``resolved`` is materialized ``resolve_overlaps`` output. The result has ``claim``, ``geometry`` and ``n_slivers``.
    """
    rings = find_gaps(
        resolved, 2 * F.col("area") < sliver_width * F.col("perimeter")
    ).shapes
    geometry_agg = F.expr(
        "array(sort_array(collect_list(struct(is_hole, ring))).ring) AS geometry"
    )
    slivers = checkpoint(rings.groupBy("gap_id").agg(geometry_agg))
    sliver_edges = materialize_lookup(_edge_midpoints(slivers, "gap_id"))
    merge_targets = (
        lookup_join(
            _edge_midpoints(resolved, "claim").drop("length"),
            sliver_edges,
            ["x", "y"],
            "inner",
        )
        .groupBy("gap_id", "claim")
        .agg(F.expr("sum(bigint(1e6 * length)) AS micrometres"))
        .groupBy("gap_id")
        .agg(F.expr("min(struct(-micrometres, claim)).claim AS claim"))
    )
    assigned_slivers = checkpoint(
        lookup_join(
            slivers.select("gap_id", "geometry"), merge_targets, "gap_id", "inner"
        )
    )
    target_keys = assigned_slivers.select("claim").distinct()
    to_merge = union_by_name(
        lookup_join(resolved, target_keys, "claim", "left_semi"), assigned_slivers
    )
    merged = dissolve(to_merge, ["claim"], F.expr("count(gap_id) AS n_slivers")).drop(
        *MEASURES
    )
    return union_by_name(
        merged, lookup_join(resolved, target_keys, "claim", "left_anti")
    ).fillna({"n_slivers": 0})


def _edge_midpoints(df: DataFrame, id_col: str) -> DataFrame:
    """Return the midpoint and length of each edge.

    Edges never cross after ``resolve_overlaps``, so a midpoint identifies an edge and can be used as a join key.
    """
    edges = explode_edges(df.selectExpr(id_col, "explode(flatten(geometry)) AS path"))
    return edges.selectExpr(
        id_col,
        "(x0 + x1) / 2 AS x",
        "(y0 + y1) / 2 AS y",
        "hypot(x1 - x0, y1 - y0) AS length",
    )


def repair_layer(
    features: DataFrame, revisions: DataFrame, sliver_width: float = SLIVER_WIDTH
) -> DataFrame:
    """Return the repaired ``geometry`` for each applied revision and each feature that no revision replaces.

    Where geometries overlap, revisions take precedence over features, and newer revisions over older ones. Among
    features, the smallest takes precedence, which cuts enclaves out of the surrounding polygon. Remaining ties are
    broken by lowest ``feature_id``.
    """
    drafts = checkpoint(get_latest_drafts(revisions))
    unrevised = lookup_join(features, drafts.select("g_id"), "g_id", "left_anti")
    precedence = """named_struct(
        'is_feature', feature_id IS NOT NULL,
        'rank', if(feature_id IS NULL, -double(unix_micros(valid_from)), area_before),
        'id', coalesce(feature_id, -revision_id))"""
    candidates = union_by_name(unrevised, drafts).withColumn(
        "area_before", shapes.area()
    )
    candidates = checkpoint(candidates.withColumn("claim", F.expr(precedence)))
    repaired = merge_slivers(checkpoint(resolve_overlaps(candidates)), sliver_width)
    return lookup_join(candidates.drop("geometry"), repaired, "claim").select(
        "feature_id",
        "revision_id",
        "g_id",
        "g_name",
        "area_before",
        shapes.area().alias("area"),
        F.expr("coalesce(n_slivers, 0) AS n_slivers"),
        F.expr("coalesce(geometry, array()) AS geometry"),
    )


def repair_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sliver_width: float = SLIVER_WIDTH,
) -> DataFrame:
    """Publish the layer with the latest revisions repaired and applied, overlaps removed and slivers merged.

    A row with no remaining area, such as a duplicate feature, is kept with an empty geometry.
    """
    features, revisions = (
        read_table(spark, data_dir, table)
        for table in ("boundary_features", "boundary_revisions")
    )
    return Store(spark, output_dir).write(
        "repaired_layer", repair_layer(features, revisions, sliver_width)
    )
