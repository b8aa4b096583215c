"""Tests for the union jobs at default settings on a skewed layer: 200 overlapping polygons for one municipality."""

import pytest

from demarc.plans.boundaries import regions, repair
from demarc.plans.maps import drawing
from tests.support.builders import (
    as_geometries,
    cell,
    near_duplicate_rings,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows

OVERLAPPING_GEOMETRIES = as_geometries(near_duplicate_rings(200, 300))
CELL = (1.0, 4.0, 1, 0)


@pytest.fixture(scope="module")
def piled_dir(tmp_path_factory):
    features = [("1", None, geometry) for geometry in OVERLAPPING_GEOMETRIES] + [
        ("2", "Alone", cell(0, 0))
    ]
    return write_tables(
        tmp_path_factory.mktemp("piled"),
        boundary_features=[
            {
                "feature_id": feature_id,
                "g_id": code,
                "g_name": name,
                "geometry": geometry,
            }
            for feature_id, (code, name, geometry) in enumerate(features)
        ],
        municipality_rows=[
            {"municipality_code": code, "postal_code_of_the_municipal": f"{code}000"}
            for code in "12"
        ],
        postal_rows=[
            {"plz": f"{n}000", "bundesland": state, "adressierbar": "Ja"}
            for n, state in enumerate("WT", 1)
        ],
    )


@pytest.fixture(scope="module")
def land(jts):
    return jts.union(OVERLAPPING_GEOMETRIES)


@pytest.mark.parametrize(
    "job, piled_key, other_key",
    [
        (regions.state_boundaries, ["Vienna"], ["Tyrol"]),
        (regions.municipality_boundaries, ["Vienna", None], ["Tyrol", "Alone"]),
        (regions.postal_boundaries, ["1000"], ["2000"]),
    ],
    ids=["states", "municipalities", "postal codes"],
)
def test_skewed_union_is_split_across_tasks_and_matches_jts(
    spark, jts, piled_dir, land, lots, job, piled_key, other_key
):
    rows = collect_rows(job(spark, piled_dir))
    assert_same_rows(
        [row[:-1] for row in rows], [(*piled_key, *land.measures), (*other_key, *CELL)]
    )
    assert lots[0].n_tasks > 1 and all(
        jts.shape(row.geometry).java.isValid() for row in rows
    )


def test_map_rings_union_overlapping_polygons_at_every_level(
    spark, piled_dir, land, lots
):
    totals_df = (
        drawing.read_map_rings(spark, piled_dir)
        .groupBy("label")
        .sum("area", "perimeter")
    )
    expected = [(label, *land.measures[:2]) for label in ("Vienna", "1000")]
    assert_same_rows(
        totals_df.collect(),
        expected + [(label, *CELL[:2]) for label in ("Tyrol", "Alone", "2000")],
    )
    assert lots[0].n_tasks > 1


def test_repair_divides_union_area_among_overlapping_features(
    spark, piled_dir, land, lots
):
    areas = (
        repair.repair_coverage(spark, piled_dir, sliver_width=0)
        .where("g_id = '1'")
        .select("area_before", "area")
    )
    areas = sorted(areas.collect(), key=lambda row: -row.area)
    assert areas[0].area == pytest.approx(areas[0].area_before) and len(areas) == len(
        OVERLAPPING_GEOMETRIES
    )
    assert (
        sum(row.area for row in areas) == pytest.approx(land.area, rel=1e-9)
        and lots[0].n_tasks > 1
    )
