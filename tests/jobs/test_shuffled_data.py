"""Tests that large builds avoid shuffling unnecessary data. All inputs are synthetic."""

import re

import pyarrow.parquet as pq

from demarc.operators import containment
from demarc.operators.overlay import union_rings
from demarc.sinks.store import Store
from demarc.sources.delimited import read_delimited
from tests.jobs.test_plans import capture_plans
from tests.support.builders import box, settings, create_geometry_df
from tests.support.compare import assert_same_rows


def test_line_numbering_does_not_shuffle_line_contents(spark, tmp_path):
    (tmp_path / "all.csv").write_text("1\n2\nA\nx\n\ny\nend\n")

    def read_and_verify():
        records_df, _ = read_delimited(spark, [str(tmp_path / "all.csv")], ["A"])
        assert_same_rows(
            records_df.select("line_no", "record_no", "line"),
            [(4, 1, "x"), (6, 2, "y")],
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput (.*)", capture_plans(spark, read_and_verify)
        )
    assert shuffle_inputs and not any("line#" in columns for columns in shuffle_inputs)


def test_hole_assignment_searches_only_shells_of_keys_with_holes(spark, monkeypatch):
    searched_keys = []
    original_covering = containment.covering

    def covering_spy(points, polygons, *args):
        searched_keys.extend(row.key for row in polygons.select("key").collect())
        return original_covering(points, polygons, *args)

    monkeypatch.setattr(containment, "covering", covering_spy)
    box_with_hole = [[box(0, 0, 3, 3)[0][0], box(1, 1, 2, 2)[0][0]]]
    layer_df = create_geometry_df(
        spark,
        [("holed", box_with_hole), (None, box_with_hole), ("plain", box(0, 0, 3, 3))],
    )
    rings_df = containment.assign_holes_to_shells(
        union_rings(layer_df, ["key"]), ["key"]
    )
    areas_df = (
        rings_df.groupBy("piece_id", "key")
        .sum("area")
        .drop("piece_id")
        .toDF("key", "area")
    )
    assert_same_rows(areas_df, [("holed", 8.0), (None, 8.0), ("plain", 9.0)])
    assert set(searched_keys) == {"holed", None}


def test_store_uses_configured_compression_codec(spark, tmp_path):
    assert (
        Store(spark, tmp_path, compression="zstd")
        .write("numbers", spark.range(0, 9, 1, 1))
        .count()
        == 9
    )
    (file,) = tmp_path.glob("numbers/*/part-*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
