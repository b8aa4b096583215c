"""Streaming jobs for municipality polygons and addresses."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions.codes import district_code
from demarc.operators.joins import union_by_name
from demarc.operators.overlay import (
    VERTICES_PER_TILE,
    covered,
    stitch_outlines,
    trace_tiles,
)
from demarc.operators.piles import thin_piles
from demarc.operators.regions import Outlines, Regions
from demarc.operators.tiling import Tiling, explode_to_grid, refine_tiling
from demarc.operators.unfolding import explode_polygons
from demarc.plans.addresses.locating import (
    feature_polygons,
    match_addresses_to_features,
)
from demarc.plans.boundaries.enrichment import (
    read_features,
    read_code_attributes,
    with_states,
)
from demarc.plans.conventions import LAYER_FIELDS
from demarc.plans.registers.postal_codes import DISTRICT
from demarc.sinks.journal import Journal
from demarc.sinks.regions import read_regions, write_regions
from demarc.sinks.store import Store
from demarc.sources.tables import stream_table
from demarc.streaming.running import run_available_now, run_available_now_stateful
from demarc.workspace import checkpoint, run_concurrently, save_with_metrics

# Side length in metres of a section: a grid cell that is recomputed whenever it receives a new polygon.
SECTION_SIZE = 32_768.0


class IncrementalRegions:
    """Persisted regions per ``key``, updated incrementally as features arrive.

    Polygons and traced outlines are stored by *section*, a square grid cell. Each batch recomputes only the affected
    sections from their source polygons and rewrites nothing else. Publishing stitches outline fragments across section
    boundaries, so the rings are identical to those from merging all features in a single batch.
    """

    def __init__(self, store: Store, key: str, section_size: float = SECTION_SIZE):
        if not math.log2(section_size).is_integer():
            raise ValueError("The section size must be a power of two.")
        self.store = store
        self.key = key
        self.section_size = section_size
        self.section = [key, "section_x", "section_y"]
        self.polygons = Journal(store, f"{key}_polygons", index=self.section)
        self.outlines = Journal(store, f"{key}_section_outlines", self.section)

    def add(self, features: DataFrame, batch_id: int) -> None:
        new_polygons = explode_to_grid(
            explode_polygons(features, [self.key]), self.section_size
        )
        new_polygons = self.polygons.add(
            new_polygons.selectExpr("*", "tile_x AS section_x", "tile_y AS section_y"),
            batch_id,
        )
        sections = checkpoint(new_polygons.select(*self.section).distinct())
        tiling = refine_tiling(
            Tiling(self.polygons.matching(sections), self.section_size, 0),
            self.section,
            VERTICES_PER_TILE,
        )
        tiled = thin_piles(tiling, self.section, VERTICES_PER_TILE).rows
        # Add a null-ring marker row per section, so its old outlines are replaced even if it now has none.
        self.outlines.add(
            union_by_name(trace_tiles(tiled, self.section, covered), sections), batch_id
        )

    def publish(self, keys: DataFrame) -> Regions:
        """Publish ``<key>_regions`` as of the latest batch, for the regions and attributes in ``keys``."""
        table = f"{self.key}_regions"
        tag = f"batch{self.outlines.last_batch()}"
        if published := read_regions(self.store, table, tag):
            return published
        outlines, metrics = save_with_metrics(
            self.outlines.read().where("ring IS NOT NULL"),
            smallest="coalesce(min(tile_size), 0D)",
            sections="coalesce(greatest(max(section_x) - min(section_x), max(section_y) - min(section_y)) + 1, 0)",
        )
        rings = stitch_outlines(
            outlines,
            [self.key],
            metrics["smallest"],
            metrics["sections"] * self.section_size,
        )
        return write_regions(
            self.store, table, Outlines(rings).regions([self.key], keys), tag=tag
        )


def stream_state_boundaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge incoming municipality polygons into the stored state boundaries and return their measures."""
    store = Store(spark, output_dir)
    states = IncrementalRegions(store, "state")
    members = Journal(store, "state_members")

    def update_boundaries(features: DataFrame, batch_id: int) -> None:
        features_with_state = with_states(
            features, read_code_attributes(spark, data_dir, features)
        ).where("state IS NOT NULL")
        run_concurrently(
            spark,
            lambda: states.add(features_with_state, batch_id),
            lambda: members.add(
                features_with_state.select("state", "feature_id"), batch_id
            ),
        )

    feature_stream = stream_table(
        spark, data_dir, "boundary_features", files_per_batch
    ).withColumnsRenamed(LAYER_FIELDS)
    run_available_now(
        feature_stream.drop("municipality"),
        store,
        "boundary_features",
        update_boundaries,
    )
    counts = (
        members.read()
        .groupBy("state")
        .agg(F.expr("count(DISTINCT feature_id) AS n_features"))
    )
    return states.publish(counts).measures


def stream_address_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Spatially join incoming addresses to municipalities and maintain counts per UTC day and district.

    Late-arriving rows update the count for their event date.
    """
    store = Store(spark, output_dir)
    keys = ["recorded_on", DISTRICT]
    totals = Journal(store, "daily_address_counts", keys, index=["recorded_on"])
    polygons = feature_polygons(read_features(spark, data_dir))

    def update_counts(addresses: DataFrame, batch_id: int) -> None:
        day = F.expr(
            "date_from_unix_date(int(floor(unix_seconds(recorded_at) / 86400))) AS recorded_on"
        )
        located = match_addresses_to_features(addresses, polygons).select(
            day, district_code("municipality_code").alias(DISTRICT)
        )
        counts = checkpoint(
            located.groupBy(*keys).agg(F.expr("count(*) AS n_addresses"))
        )
        if totals.last_batch() is not None:
            counts = union_by_name(counts, totals.matching(counts))
        totals.add(
            counts.groupBy(*keys).agg(F.expr("sum(n_addresses) AS n_addresses")),
            batch_id,
        )

    address_stream = stream_table(
        spark, data_dir, "address_points", files_per_batch
    ).where("recorded_at IS NOT NULL")
    address_stream = address_stream.drop("postal_code")
    deduplicated = address_stream.mapInArrow(
        _deduplicate_locally, address_stream.schema
    ).dropDuplicates(["address_id"])
    run_available_now_stateful(deduplicated, store, "address_points", update_counts)
    return totals.read()


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``address_id`` before the shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so every copy of an address would be shuffled to one task.
    """
    for batch in batches:
        yield batch.take(
            np.unique(batch["address_id"].to_numpy(), return_index=True)[1]
        )
