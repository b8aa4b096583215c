"""Spatial joins on intersecting bounding boxes, implemented as equi-joins on grid cells.

Boxes of very different sizes are indexed on separate grids, so small boxes do not overload a cell and large ones do
not span too many. Each box is indexed on the *home* grid that matches its size and *probes* the coarser grids. To
avoid duplicates, a pair is emitted only by the cell containing the lower-left corner of the boxes' intersection. Skewed
cells are salted: their indexed boxes are split into buckets, each joined with all probe rows in its own task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.functions.shapes import BBOX_COLUMNS, bbox_around_point
from demarc.operators.joins import (
    lookup_join,
    materialize_lookup_with_stats,
    union_by_name,
)
from demarc.workspace import task_count

OTHER_PREFIX = "other_"
BOXES_PER_LOT = 1024
_LONGEST_SIDE = "greatest(x_max - x_min, y_max - y_min)"
_INDEX_COLUMNS = ("_home", "_grid", "_room", "_cell", "_lot")
# The cell-to-box size ratio above which a box moves to a finer grid, and the maximum box side length in cells.
_REFINEMENT_FACTOR = 16
_MAX_CELL_SPAN = 64


def choose_cell_sizes(*dfs: DataFrame) -> list[float]:
    """Choose grid cell sizes for the boxes in ``dfs``, coarsest first. Only a histogram of box sizes is collected."""
    side_lengths = union_by_name(
        *(df.selectExpr(f"pow(2, ceil(log2({_LONGEST_SIDE}))) AS side") for df in dfs)
    )
    histogram = dict(side_lengths.dropna().groupBy("side").count().collect())
    count_threshold = 10 * math.sqrt(sum(histogram.values()))
    cell_sizes = []
    while histogram and (not cell_sizes or sum(histogram.values()) > count_threshold):
        rms_side = math.sqrt(
            sum(side**2 * n for side, n in histogram.items()) / sum(histogram.values())
        )
        cell_sizes.append(max(rms_side, max(histogram) / _MAX_CELL_SPAN))
        histogram = {
            side: n
            for side, n in histogram.items()
            if side < cell_sizes[-1] / _REFINEMENT_FACTOR
        }
    return cell_sizes or [1.0]


def box_join(left: DataFrame, right: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Join rows with equal ``on`` keys whose boxes intersect or touch. Right columns are prefixed with ``other_``."""
    index = _GridIndex(choose_cell_sizes(left, right), on)
    # ``room`` encodes the probe direction: 0 for left boxes probing indexed right boxes, 1 for the reverse.
    left_entries = f"concat({_probe_grid_entries('_home + 1', room=0)}, if(_home < {index.finest}, {_home_grid_entries(room=1)}, array()))"
    right_entries = (
        f"concat({_probe_grid_entries('_home', room=1)}, {_home_grid_entries(room=0)})"
    )
    return index.match(
        index.enter(left, left_entries), index.enter(right, right_entries)
    )


def box_self_join(
    df: DataFrame, id_col: str, on: Sequence[str] = (), coarser: int = 2
) -> DataFrame:
    """Self-join ``df`` as in ``box_join``, returning each pair with different ``id_col`` values once, in either order.

    ``coarser`` scales the cell size. Larger cells replicate fewer rows but require more box comparisons.
    """
    index = _GridIndex(choose_cell_sizes(df), on, coarser)
    probe_df = index.enter(df, _probe_grid_entries("_home + 1"))
    indexed_df = index.enter(df, _home_grid_entries())
    dedup_condition = f"if(_home = {OTHER_PREFIX}_home, {id_col} < {OTHER_PREFIX}{id_col}, {id_col} <> {OTHER_PREFIX}{id_col})"
    return index.match(probe_df, indexed_df, dedup_condition)


def points_in_boxes(
    points: DataFrame, boxes: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point (``x``, ``y``) to every box that contains it and has equal ``on`` keys."""
    index = _GridIndex(choose_cell_sizes(boxes), on)
    probe_df = index.enter(
        points.select("*", *bbox_around_point()),
        _probe_grid_entries(str(index.finest + 1)),
    )
    matched_df = index.match(probe_df, index.enter(boxes, _home_grid_entries())).drop(
        *BBOX_COLUMNS
    )
    return matched_df.withColumnsRenamed(
        {OTHER_PREFIX + name: name for name in boxes.columns}
    )


def _home_grid_entries(room: int = 0) -> str:
    return f"array(named_struct('_grid', _home, '_room', {room}))"


def _probe_grid_entries(n_grids: str, room: int = 0) -> str:
    return f"transform(array_repeat(0, {n_grids}), (unused, i) -> named_struct('_grid', i, '_room', {room}))"


class _GridIndex:
    def __init__(self, cell_sizes: list[float], on: Sequence[str], coarser: int = 1):
        self.finest = len(cell_sizes) - 1
        self._on = list(on)
        self._home = " + ".join(
            [
                "0",
                *(
                    f"int({_LONGEST_SIDE} < {size / _REFINEMENT_FACTOR!r}D)"
                    for size in cell_sizes[:-1]
                ),
            ]
        )
        self._size = (
            f"array({', '.join(f'{size * coarser!r}D' for size in cell_sizes)})[_grid]"
        )

    def enter(self, df: DataFrame, entries_expr: str) -> DataFrame:
        """Explode each row into one row per cell it touches on the grids listed in the SQL array ``entries_expr``."""
        if self.finest:
            df = df.selectExpr("*", f"{self._home} AS _home").selectExpr(
                "*", f"inline({entries_expr})"
            )
        else:
            df = df.selectExpr("*", "0 AS _home", "0 AS _grid", "0 AS _room")
        for axis in "xy":
            cells_expr = f"sequence(floor({axis}_min / {self._size}), floor({axis}_max / {self._size}))"
            df = df.selectExpr("*", f"explode({cells_expr}) AS _cell_{axis}")
        return df.selectExpr(
            "* EXCEPT (_cell_x, _cell_y)",
            f"{self._cell('_cell_x', '_cell_y')} AS _cell",
        )

    def match(self, left: DataFrame, right: DataFrame, *conditions: str) -> DataFrame:
        intersection_min = {
            axis: f"greatest({axis}_min, {OTHER_PREFIX}{axis}_min)" for axis in "xy"
        }
        join_conditions = [
            f"_lot = {OTHER_PREFIX}_lot",
            *(
                f"{start} <= least({axis}_max, {OTHER_PREFIX}{axis}_max)"
                for axis, start in intersection_min.items()
            ),
            *conditions,
            f"_cell = {self._cell(*(f'floor({start} / {self._size})' for start in intersection_min.values()))}",
        ]
        left, right = _salt_join_keys(left, right)
        # Force a sort-merge join: Spark cannot estimate the exploded row counts, so it must not broadcast either side.
        prefixed_right = right.toDF(
            *(OTHER_PREFIX + name for name in right.columns)
        ).hint("merge")
        pairs = left.join(prefixed_right, F.expr(" AND ".join(join_conditions)))
        drop_cols = [
            *_INDEX_COLUMNS,
            *(OTHER_PREFIX + name for name in (*_INDEX_COLUMNS, *self._on)),
        ]
        return pairs.selectExpr(f"* EXCEPT ({', '.join(drop_cols)})")

    def _cell(self, cell_x: str, cell_y: str) -> str:
        """Build SQL that hashes a cell to a single key, which Spark sorts and compares much faster than a composite key."""
        return f"xxhash64({', '.join(['_grid', '_room', cell_x, cell_y, *(f'isnull({key}), {key}' for key in self._on)])})"


def _salt_join_keys(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    """Add the salted join key ``_lot``. Right rows go to one bucket of their cell; left rows are replicated to all."""
    bucket_counts = right.groupBy("_cell").agg(
        F.expr(f"ceil(count(*) / {BOXES_PER_LOT}) AS _lots")
    )
    skewed_cells, metrics = materialize_lookup_with_stats(
        bucket_counts.where("_lots > 1"), n_cells="count(*)"
    )
    if not metrics["n_cells"]:
        return [df.withColumn("_lot", F.col("_cell")) for df in (left, right)]
    return [
        lookup_join(df, skewed_cells, "_cell")
        .fillna({"_lots": 1})
        .selectExpr("* EXCEPT (_lots)", f"{salt} AS _lot")
        .withColumn("_lot", F.xxhash64("_cell", "_lot"))
        .repartition(task_count(df.sparkSession), "_lot")
        for df, salt in (
            (left, "explode(sequence(0, _lots - 1))"),
            (right, "pmod(xxhash64(*), _lots)"),
        )
    ]
