"""Compare address jobs with brute-force reference implementations."""

from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from demarc.plans.addresses import dated, locating, postal_areas
from demarc.plans.addresses.sql import COVERING_FEATURES
from demarc.sinks.store import Store
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.world import group_by_key


def test_unmatched_addresses_snap_to_nearest_boundary(spark, data_dir, world, jts):
    covered_ids = {row.address_id for row in world.sql(COVERING_FEATURES)}
    expected = []
    for address_id, x, y, *_ in (
        a for a in world.placed_addresses if a.address_id not in covered_ids
    ):
        point = jts.points((x, y)).java
        distances = {
            key: s.java.distance(point)
            for key, s in world.shapes.items()
            if s.is_near((x, y, x, y), 2001)
        }
        if (min_distance := min(distances.values(), default=np.inf)) <= 2000:
            key = min(
                key
                for key, distance in distances.items()
                if distance <= min_distance + 1e-6
            )
            expected.append((address_id, key, world.features[key].g_id, min_distance))
        else:
            expected.append((address_id, None, None, None))
    assert_same_rows(locating.snap_stray_addresses(spark, data_dir), expected)


def test_choropleth_matches_brute_force(spark, data_dir, world):
    codes = group_by_key((row.feature_id, row.postal_code) for row in world.enriched)
    matches = {
        (code, address_id)
        for address_id, feature_id in world.sql(COVERING_FEATURES)
        for code in codes[feature_id]
    }
    counts = Counter(code for code, _ in matches)
    areas = {
        code: region.area
        for code, region in world.postal_regions.items()
        if region.polygons
    }
    ranked = sorted(counts[code] for code in areas)
    expected = [
        (
            code,
            counts[code],
            counts[code] / area * 1e6,
            1 + 5 * bisect_left(ranked, counts[code]) // len(ranked),
        )
        for code, area in areas.items()
    ]
    assert_same_rows(locating.postal_choropleth(spark, data_dir), expected)


def test_postal_code_is_predicted_from_nearest_neighbor(
    spark, data_dir, world, tmp_path
):
    labeled = [
        address for address in world.placed_addresses if address.postal_code is not None
    ]
    ids, xs, ys = (np.array(values) for values in list(zip(*labeled))[:3])
    expected = []
    for address_id, x, y, declared, _ in world.placed_addresses:
        predicted = labeled[
            np.where(ids == address_id, np.inf, (xs - x) ** 2 + (ys - y) ** 2).argmin()
        ].postal_code
        expected.append(
            (address_id, declared, predicted, declared not in (None, predicted))
        )
    assert_same_rows(
        postal_areas.predict_address_postal_code(spark, data_dir, tmp_path), expected
    )
    report = Store(spark, tmp_path).read("postal_prediction_accuracy").first()
    assert report.share_correct == pytest.approx(
        sum(row[1] == row[2] for row in expected) / len(labeled)
    )


def test_postal_areas_are_voronoi_cells_clipped_to_land(
    spark, data_dir, world, jts, tmp_path
):
    declared = group_by_key(
        ((a.x, a.y), a.postal_code)
        for a in world.placed_addresses
        if a.postal_code is not None
    )
    sites = {position: min(codes) for position, codes in declared.items()}
    counts = Counter(sites.values())
    areas = jts.nearest_site_areas(sites, world.land)
    expected = [(code, counts[code], area) for code, area in areas.items() if area >= 1]
    assert_same_rows(
        postal_areas.postal_areas_from_addresses(spark, data_dir, tmp_path), expected
    )
    parts = collect_rows(Store(spark, tmp_path).read("postal_areas_from_addresses"))
    written = world.merged((part.postal_code, part.geometry) for part in parts)
    assert_same_rows(
        [
            (code, counts[code], shape.area)
            for code, shape in written.items()
            if shape.area >= 1
        ],
        expected,
    )
    assert (jts.union(part.geometry for part in parts) ^ world.land).area < 0.01


def test_addresses_as_of_date_matches_brute_force(spark, data_dir, world, jts):
    revisions = {
        r.revision_id: r
        for r in world.table("boundary_revisions")
        if None not in (r.g_id, r.valid_from)
    }
    revisions = [r for r in revisions.values() if world.status(r.geometry) == "valid"]
    revisions = [
        (r, jts.shape(r.geometry))
        for r in sorted(revisions, key=lambda r: (r.valid_from, r.revision_id))
    ][::-1]

    def get_code_as_of(x, y, as_of):
        latest_shapes = {}
        for revision, shape in revisions:
            if revision.valid_from <= (as_of or revision.valid_from):
                latest_shapes.setdefault(revision.g_id, shape)
        base_layer = [
            (world.features[key].g_id, shape)
            for key, shape in sorted(world.shapes.items())
        ]
        layer = [
            *latest_shapes.items(),
            *(row for row in base_layer if row[0] not in (None, *latest_shapes)),
        ]
        candidates = (row for row in layer if row[1].is_near((x, y, x, y)))
        return next(
            (
                code
                for code, shape in candidates
                if shape.java.covers(jts.points((x, y)).java)
            ),
            None,
        )

    expected = {
        address.address_id: (None, None) for address in world.table("address_points")
    }
    recorded_at = {
        address.address_id: address.recorded_at
        for address in world.table("address_points")
    }
    for key, x, y, *_ in world.placed_addresses:
        expected[key] = recorded_at[key] and get_code_as_of(
            x, y, recorded_at[key]
        ), get_code_as_of(x, y, None)
    rows = [
        (key, old, new, None not in (old, new) and old != new)
        for key, (old, new) in expected.items()
    ]
    assert_same_rows(dated.addresses_as_of_date(spark, data_dir), rows)
