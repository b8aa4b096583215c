"""Tests for partition size limits when clipping regions to tiles."""

from itertools import product

import pytest

from demarc.operators import overlay
from demarc.operators.tiling import TileLoad, explode_to_grid
from demarc.operators.unfolding import explode_polygons
from tests.support.builders import box, create_geometry_df
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "side, copies", [(20, 1), (1, 400)], ids=["spread out", "piled up"]
)
def test_cached_polygon_partitions_have_bounded_load(spark, monkeypatch, side, copies):
    partition_loads = []
    original_cached = overlay.cached

    def cached_spy(df):
        load_by_partition = (
            df.selectExpr("spark_partition_id() AS task", "load")
            .groupBy("task")
            .sum("load")
        )
        partition_loads.extend(load for _, load in load_by_partition.collect())
        return original_cached(df)

    monkeypatch.setattr(overlay, "cached", cached_spy)
    monkeypatch.setattr(overlay, "VERTICES_PER_TASK", 400, raising=False)
    monkeypatch.setattr(overlay, "VERTICES_PER_TILE", TileLoad(100, 400))
    corners = list(product(range(0, 4 * side, 4), repeat=2))
    layer = create_geometry_df(
        spark, [("a", box(x + 1, y + 1, x + 3, y + 3)) for x, y in corners] * copies
    ).coalesce(1)
    rings = overlay.clipped_rings(
        explode_to_grid(explode_polygons(layer, ["key"]), 2), ["key"]
    )
    expected = [(x, y, 1.0) for x, y in product(range(2 * side), repeat=2)]
    assert_same_rows(rings.select("square_x", "square_y", "area"), expected)
    assert sum(partition_loads) >= 8000 and max(partition_loads) <= 1600
