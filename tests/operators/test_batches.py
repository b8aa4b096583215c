"""Tests for size limits on the Arrow batches passed to Python workers."""

from itertools import product

import pytest
from pyspark import AccumulatorParam

from demarc.operators import batches
from demarc.operators.overlay import union_rings, union_rings_at_levels
from demarc.operators.tiling import TileLoad
from tests.support.builders import cell, create_geometry_df
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("at_levels", [True, False])
def test_tile_arrow_batches_have_bounded_size(spark, monkeypatch, at_levels):
    class ListAccumulatorParam(AccumulatorParam):
        def zero(self, _):
            return []

        def addInPlace(self, acc, values):
            return acc + values

    layer = create_geometry_df(
        spark, [("a", cell(x, y)) for x, y in product(range(40), repeat=2)]
    )
    batch_sizes = spark.sparkContext.accumulator([], ListAccumulatorParam())
    original_map_in_arrow = type(layer).mapInArrow

    def record_batch_size(batch):
        batch_sizes.add([batch.nbytes])
        return batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df, lambda batch_iter: func(map(record_batch_size, batch_iter)), schema
        )

    monkeypatch.setattr(type(layer), "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(batches, "BATCH_BYTES", 4096, raising=False)
    tile_load = TileLoad(128, 1024)
    if at_levels:
        rings = union_rings_at_levels(
            layer.selectExpr("array(struct(key)) AS regions", "geometry"), tile_load
        )
    else:
        rings = union_rings(layer, ["key"], tile_load)
    assert_same_rows(rings.select("key", "area", "perimeter"), [("a", 1600.0, 160.0)])
    assert sum(batch_sizes.value) > 32 * 4096 and max(batch_sizes.value) < 4 * 4096
