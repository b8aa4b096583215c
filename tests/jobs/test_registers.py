"""Tests for the register jobs, using brute-force implementations as the reference."""

import unicodedata

from demarc.plans.registers import audits, postal_codes
from tests.support.brute import connected_components, edit_distance
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.world import group_by_key


def tokens(row):
    return set((row.postleitzahl or "").split(" ")) - {""}


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, world):
    localities = [
        row
        for row in world.table("locality_rows")
        if row.gemeindekennziffer is not None
    ]
    districts = group_by_key(
        (row.gemeindekennziffer[:3], row) for row in localities
    ) | {None: localities}
    estimates = collect_rows(postal_codes.approx_district_counts(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(code, len(rows)) for code, rows in districts.items()],
    )
    for code, _, n_codes, n_names in estimates:
        exact_n_codes = len(set().union(*map(tokens, districts[code])))
        exact_n_names = len({row.ortschaftsname for row in districts[code]} - {None})
        for estimate, exact in ((n_codes, exact_n_codes), (n_names, exact_n_names)):
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_postal_zones(spark, data_dir, world):
    localities = [
        row
        for row in world.table("locality_rows")
        if row.gemeindekennziffer is not None
    ]
    edges = [
        (("m", row.gemeindekennziffer), ("p", token))
        for row in localities
        for token in tokens(row)
    ]
    expected = []
    for zone in connected_components(
        edges + [(("m", row.gemeindekennziffer),) * 2 for row in localities]
    ):
        codes = [code for kind, code in zone if kind == "m"]
        expected += [
            (code, min(zone)[1], len(codes), len(zone) - len(codes)) for code in codes
        ]
    assert_same_rows(postal_codes.postal_zones(spark, data_dir), expected)


def test_unlisted_features_are_fuzzy_matched_by_name(spark, data_dir, world):
    def normalize_name(name):
        name = unicodedata.normalize("NFC", name).lower().strip(" ")
        return (
            name.replace("ä", "ae")
            .replace("ö", "oe")
            .replace("ü", "ue")
            .replace("ß", "ss")
        )

    register = world.table("municipality_rows")
    register_codes = {row.municipality_code for row in register}
    feature_codes = {f.g_id for f in world.features.values()}
    unmatched = [
        (code, name)
        for code, name, _ in register
        if code not in feature_codes and None not in (code, name)
    ]
    expected = []
    for f in (
        f
        for f in world.features.values()
        if f.g_id is not None and f.g_id not in register_codes
    ):
        candidates = [
            entry
            for entry in unmatched
            if entry[0][:3] == f.g_id[:3] and f.g_name is not None
        ]
        distances = [
            (edit_distance(normalize_name(f.g_name), normalize_name(name)), code)
            for code, name in candidates
        ]
        best_match = min(distances, default=(3, None))
        expected.append(
            (
                f.feature_id,
                f.g_id,
                *(best_match[::-1] if best_match[0] <= 2 else (None, None)),
            )
        )
    assert_same_rows(audits.match_unlisted_features(spark, data_dir), expected)
