"""Tests for address counts by postal region, using synthetic tables."""

import pytest

from demarc.plans.addresses.locating import postal_area_agreement, postal_choropleth
from tests.jobs.test_plans import capture_plans
from tests.support.builders import box, write_tables
from tests.support.compare import assert_same_rows

SHAPES = [
    ("1", box(0, 0, 1000, 1000)),
    ("1", box(500, 0, 1000, 1000)),
    ("2", box(500, 0, 1500, 1000)),
    ("3", None),
]
ADDRESSES = [
    (700.0, "A"),
    (700.0, "A"),
    (700.0, "B"),
    (700.0, "C"),
    (700.0, None),
    (1500.0, "A"),
    (-1.0, "A"),
]
EXPECTED = {
    postal_area_agreement: [
        ("A", True, 4, 2, 1, 1),
        ("B", True, 1, 1, 0, 0),
        ("C", False, 1, 0, 1, 0),
    ],
    postal_choropleth: [("A", 5, 5.0, 1), ("B", 6, 6.0, 3)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_counts_addresses_without_joining_back_on_coordinates(spark, tmp_path, job):
    addresses = 2 * list(enumerate([*ADDRESSES, (None, "A"), (float("nan"), "D")]))
    data_dir = write_tables(
        tmp_path,
        boundary_features=[
            {"feature_id": n, "g_id": code, "geometry": geom}
            for n, (code, geom) in enumerate(SHAPES)
        ],
        municipality_rows=[
            {"municipality_code": code, "postal_code_of_the_municipal": postal_code}
            for code, postal_code in zip("123", "ABC")
        ],
        address_points=[
            {"address_id": n, "x": x, "y": 9.0, "postal_code": code}
            for n, (x, code) in addresses
        ],
    )
    plans = capture_plans(
        spark, lambda: assert_same_rows(job(spark, data_dir), EXPECTED[job])
    )
    join_keys = [line for line in plans.splitlines() if line.startswith("Left keys")]
    assert join_keys and not any("isnull(x#" in keys for keys in join_keys)
