"""Tests for merged regions, using JTS unions as the reference."""

import math
from collections import Counter

from demarc.plans.boundaries import proximity, regions
from demarc.plans.changes import register, revisions
from demarc.plans.changes.sql import MUNICIPALITY_REGISTER_MERGE
from demarc.plans.registers.sql import CODE_MENTIONS
from demarc.sinks.store import Store
from tests.support.compare import assert_same_rows, nulls_last, collect_rows
from tests.support.stored import assert_stored_shapes
from tests.support.world import group_by_key


def assert_regions(df, expected, jts):
    """Assert that keys and measures match, and that each geometry is valid and matches the expected shape."""
    rows = collect_rows(df)
    assert_same_rows(
        [row[:-1] for row in rows],
        [(*key, *shape.measures) for key, shape in expected.items()],
    )
    for row in rows:
        shape = jts.shape(row.geometry)
        assert len(row.geometry) == row.n_parts and shape.java.isValid()
        assert not row.geometry or (shape ^ expected[row[:-5]]).area < 1e-3


def test_state_boundaries(spark, data_dir, world, jts):
    assert_regions(
        regions.state_boundaries(spark, data_dir),
        {(k,): v for k, v in world.states.items()},
        jts,
    )


def test_postal_boundaries(spark, data_dir, world, jts):
    assert_regions(
        regions.postal_boundaries(spark, data_dir),
        {(k,): v for k, v in world.postal_regions.items()},
        jts,
    )


def test_municipality_boundaries(spark, data_dir, world, jts):
    expected = world.merged(
        ((row.state, row.municipality), row.geometry) for row in world.enriched
    )
    assert_regions(regions.municipality_boundaries(spark, data_dir), expected, jts)


def test_municipality_boundaries_by_name(spark, data_dir, world, jts):
    sorted_rows = sorted(
        world.enriched,
        key=lambda row: nulls_last([row.country, row.postal_code, row.state]),
    )
    states = {
        row.municipality: row.state
        for row in reversed(sorted_rows)
        if row.state is not None
    }
    expected = {
        (name, states.get(name)): shape for name, shape in world.named_regions.items()
    }
    assert_regions(
        regions.municipality_boundaries_by_name(spark, data_dir), expected, jts
    )


def test_district_boundaries(spark, data_dir, world, jts):
    names = {
        row[0]: row[1:]
        for row in sorted(world.table("district_rows"), key=nulls_last, reverse=True)
    }
    merged = world.merged(
        (f.g_id[:3], f.geometry) for f in world.features.values() if f.g_id is not None
    )
    expected = {
        (code, *names.get(code, (None, None))): shape for code, shape in merged.items()
    }
    assert_regions(regions.district_boundaries(spark, data_dir), expected, jts)


def test_boundary_hierarchy(spark, data_dir, world, jts, tmp_path):
    members = []
    for _, code, _, geometry in world.features.values():
        keys = [("country", "AT", None)]
        if code is not None:
            keys += [
                ("municipality", code, code[:3]),
                ("district", code[:3], code[:1]),
                ("province", code[:1], "AT"),
            ]
        members += [(key, geometry) for key in keys]
    counts = Counter(key for key, _ in members)
    merged = world.merged(members)
    expected = [(*key, counts[key], *shape.measures) for key, shape in merged.items()]
    assert_same_rows(regions.boundary_hierarchy(spark, data_dir, tmp_path), expected)
    assert_stored_shapes(
        Store(spark, tmp_path),
        "boundary_hierarchy",
        ["level", "code", "parent_code"],
        merged,
        jts,
    )


def test_postal_boundaries_by_localities(spark, data_dir, world, jts, tmp_path):
    pair_counts = Counter(
        (row.municipality_code, row.postal_code) for row in world.sql(CODE_MENTIONS)
    )
    top_postal_codes = dict(
        sorted(pair_counts, key=lambda pair: (-pair_counts[pair], pair), reverse=True)
    )
    groups = group_by_key(
        (top_postal_codes[f.g_id], f)
        for f in world.features.values()
        if f.g_id in top_postal_codes
    )
    expected = [
        (
            code,
            len({f.g_id for f in features}),
            *world.jts.union(f.geometry for f in features).measures,
        )
        for code, features in groups.items()
    ]
    assert_same_rows(
        regions.postal_boundaries_by_localities(spark, data_dir, tmp_path), expected
    )
    merged = world.merged(
        ((code,), f.geometry) for code, features in groups.items() for f in features
    )
    assert_stored_shapes(
        Store(spark, tmp_path),
        "postal_boundaries_by_localities",
        ["postal_code"],
        merged,
        jts,
    )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, data_dir, world, jts, tmp_path, monkeypatch
):
    def group_features(register_rows):
        codes = group_by_key(
            (row[0], row[2]) for row in register_rows if row[2] is not None
        )
        return group_by_key(
            (code, key)
            for key, f in world.features.items()
            for code in set(codes.get(f.g_id, ()))
        )

    before = group_features(world.table("municipality_rows"))
    after = group_features(world.sql(MUNICIPALITY_REGISTER_MERGE))
    expected = [
        (
            code,
            (
                "added"
                if code not in before
                else "kept" if before[code] == keys else "changed"
            ),
            *world.jts.union(world.features[key].geometry for key in keys).measures,
        )
        for code, keys in after.items()
    ]
    computed_codes = []
    original_merge = register.merge_regions

    def merge_spy(features, *args):
        computed_codes.append(
            {row.postal_code for row in features.select("postal_code").collect()}
        )
        return original_merge(features, *args)

    monkeypatch.setattr(register, "merge_regions", merge_spy)
    for _ in range(2):
        assert_same_rows(
            register.postal_boundaries_refresh(spark, data_dir, tmp_path), expected
        )
    assert computed_codes == [
        set(before),
        {row[0] for row in expected if row[1] != "kept"},
    ]
    merged = world.merged(
        ((code,), world.features[key].geometry)
        for code, keys in after.items()
        for key in keys
    )
    assert_stored_shapes(
        Store(spark, tmp_path),
        "refreshed_postal_boundaries",
        ["postal_code"],
        merged,
        jts,
    )


def test_revision_upsert_replaces_features_and_is_idempotent(
    spark, data_dir, world, jts, tmp_path
):
    latest_revisions = world.winning_revisions
    unrevised = [
        (f.feature_id, None, f)
        for f in world.features.values()
        if f.g_id not in latest_revisions
    ]
    rows = unrevised + [
        (None, revision.revision_id, revision) for revision in latest_revisions.values()
    ]
    expected = [
        (*ids, row.g_id, row.g_name, jts.shape(row.geometry).area) for *ids, row in rows
    ]
    for _ in range(2):
        assert_same_rows(
            revisions.boundary_revision_upsert(spark, data_dir, tmp_path), expected
        )


def test_revision_crosswalk(spark, data_dir, world, jts):
    expected = []
    for new_code, revision in world.winning_revisions.items():
        new_shape = jts.shape(revision.geometry)
        for old_code, old_shape in world.municipalities.items():
            if (
                old_shape.polygons
                and old_shape.is_near(new_shape.box)
                and (overlap := (old_shape & new_shape).area) >= 1
            ):
                expected.append(
                    (
                        old_code,
                        new_code,
                        overlap,
                        overlap / old_shape.area,
                        overlap / new_shape.area,
                    )
                )
    assert_same_rows(revisions.revision_crosswalk(spark, data_dir), expected)


def test_postal_codes_in_radius(spark, data_dir, world):
    centroids = {
        code: region.java.getCentroid()
        for code, region in world.postal_regions.items()
        if region.polygons
    }
    coords = {
        code: (centroid.getX(), centroid.getY()) for code, centroid in centroids.items()
    }
    pairs = [
        (a, b, *coords[a], math.dist(coords[a], coords[b]))
        for a in coords
        for b in coords
    ]
    radius = sorted(pair[-1] for pair in pairs)[len(pairs) // 3] + 0.01
    expected = [pair for pair in pairs if pair[-1] <= radius]
    assert_same_rows(
        proximity.postal_codes_in_radius(spark, data_dir, radius), expected
    )
