"""Merged regions of any size, represented as a table of measures and a table of rings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from demarc.operators.containment import assign_holes_to_shells
from demarc.operators.dissolve import assemble, measure_rings
from demarc.operators.overlay import RING_COLUMNS, VERTICES_PER_TILE, union_rings
from demarc.operators.tiling import TileLoad
from demarc.workspace import save_with_metrics


class Regions(NamedTuple):
    """``measures`` has one row per region, with its keys, its attributes and the ``MEASURES``.

    ``shapes`` has one row per ``ring``, keyed by the region's keys, ``polygon_id`` and ``ring_id``. A polygon has one
    counter-clockwise shell, and its other rings are clockwise and marked ``is_hole``. The ids are hashes of the shell
    and of the ring, so they are deterministic across runs.
    """

    measures: DataFrame
    shapes: DataFrame


class Outlines:
    """The rings of an overlay, materialized once for reuse across multiple ``Regions``."""

    def __init__(self, rings: DataFrame, load: TileLoad = VERTICES_PER_TILE):
        self._rings, metrics = save_with_metrics(
            rings, n_vertices="coalesce(sum(size(ring)), 0)"
        )
        self._fit_one_task = metrics["n_vertices"] <= load.limit

    def regions(
        self,
        by: Sequence[str],
        keys: DataFrame,
        *extra_columns: Column,
        where: str = "true",
    ) -> Regions:
        """Apply ``measure_rings`` to the rings matching ``where``, and assign each hole to its shell.

        Hole assignment uses a spatial join unless all rings fit in one task. Both paths produce the same rows.
        """
        rings = self._rings.where(where).select(*by, *RING_COLUMNS)
        if self._fit_one_task:
            polygons = assemble(rings, by).selectExpr(
                *by, "explode(geometry) AS polygon"
            )
            with_shell_hash = polygons.selectExpr(
                "*", "xxhash64(polygon[0]) AS shell_hash"
            )
            with_shell_hash = with_shell_hash.selectExpr(
                *by, "shell_hash", "explode(polygon) AS ring"
            )
        else:
            with_shell_hash = assign_holes_to_shells(rings, by)
        return Regions(
            measure_rings(rings, by, keys, *extra_columns),
            ring_rows(with_shell_hash, by),
        )


def merge_regions(
    rows: DataFrame,
    by: Sequence[str],
    keys: DataFrame,
    load: TileLoad = VERTICES_PER_TILE,
) -> Regions:
    """Like ``dissolve`` for the regions and attributes in ``keys``, but without holding a whole region in one row."""
    return Outlines(union_rings(rows, by, load), load).regions(by, keys)


def ring_rows(rings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the ``Regions.shapes`` table from rings with a ``shell_hash`` column."""
    with_ids = rings.selectExpr(
        *by, "shell_hash AS polygon_id", "xxhash64(ring) AS ring_id", "ring"
    )
    return with_ids.selectExpr(
        "* EXCEPT (ring)", "ring_id <> polygon_id AS is_hole", "ring"
    )
