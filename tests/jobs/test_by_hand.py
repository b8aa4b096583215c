"""Compare job output with hand-computed results for a small synthetic country."""

from datetime import UTC, date, datetime

import pytest

from demarc.catalog import JOBS
from demarc.sinks.store import Store
from demarc.sources.tables import SCHEMAS
from tests.support.builders import box, cell, write_tables
from tests.support.compare import assert_same_rows


def utc_day(day, hour=0):
    return datetime(2024, 1, day, hour, tzinfo=UTC)


LINK_MARKER = b'title="PLZ Verzeichnis"'
TABLES = {
    "postal_rows": [
        ("01", "Aue", "W", "Ja"),
        ("01", "Bach", "W", "Ja"),
        ("02", "Carl", "K", "ja"),
        ("03", "Dorf", "W/V", "Ja"),
    ],
    "municipality_rows": [
        ("1011", "A", "01"),
        ("1012", "B", "02"),
        *[("9", "C", "03")] * 2,
        ("2021", "D", "04"),
    ],
    "district_rows": [("101", "North", "Hills"), (None, "Nowhere", "Void")],
    "locality_rows": [
        ("1011", "A", "a", "01 02"),
        ("1011", "A", "a", "01 02"),
        ("2021", "D", "d", "02 "),
        (None, "N", "n", None),
    ],
    "boundary_features": [
        (1, "1011", "Au", box(0, 0, 2, 1)),
        (2, "1012", "Au", cell(2, 0)),
        (3, "9", "Au", cell(5, 0)),
        (4, "2021", "Berg", cell(7, 0)),
        (5, "777", "Berg ", cell(9, 0)),
        (6, "777", None, []),
    ],
    "municipality_changes": [
        (1, "9", "upsert", "C2", "01", None, utc_day(1)),
        (2, "9", "upsert", "C2", "01", None, utc_day(2)),
        (4, "1011", "retire", None, None, "1012", utc_day(5)),
        (3, "1011", "upsert", "A3", "03", None, utc_day(5)),
        (9, "1011", "upsert", "A2", None, None, utc_day(3)),
        (5, "1012", "retire", None, None, "9", utc_day(1)),
        (6, "5", "retire", None, None, "5", utc_day(1)),
        (7, "2021", "Retire", None, None, None, utc_day(1)),
    ],
    "boundary_revisions": [
        (1, "1012", "Au", utc_day(2), utc_day(9), box(1, 0, 3, 1)),
        (2, "1012", "Au", utc_day(4), utc_day(8), box(0, 0, 3, 1)),
    ],
    "address_points": [
        (1, 0.5, 0.5, "01", utc_day(1, 23)),
        (1, 0.5, 0.5, "01", utc_day(1, 23)),
        (2, 2.0, 0.5, "03", utc_day(1)),
        (3, 4.0, 0.5, "99", utc_day(2)),
        (4, None, 0.5, "01", None),
    ],
    "landing_pages": [
        (
            1,
            "u",
            utc_day(2),
            b'href="a.xlsx"\r\n<a href="b.pdf" '
            + LINK_MARKER
            + b' href="c.xlsx?d.xlsx">\r\n',
        ),
        (2, "u", utc_day(1), LINK_MARKER + b' href="old.xlsx"'),
        (3, "u", utc_day(3), LINK_MARKER + b'\nhref="e.xlsx"'),
        (4, "v", utc_day(1), LINK_MARKER.lower()),
        (5, "v", utc_day(1), b"\xff"),
    ],
}
DISTRICT_CODES = [
    ("Hills", "101", "North", "02"),
    (None, "202", None, "02"),
    ("Hills", "101", "North", "01"),
    (None, "202", None, ""),
    ("Void", None, "Nowhere", None),
]
EXPECTED = {
    "postal_directory": [
        ("AT", "01", "Vienna", "Aue"),
        ("AT", "01", "Vienna", "Bach"),
        ("AT", "03", None, "Dorf"),
    ],
    "postal_directory_pattern_states": [
        ("AT", "01", "Vienna", "Aue"),
        ("AT", "01", "Vienna", "Bach"),
        ("AT", "03", "Vorarlbergienna/Vorarlberg", "Dorf"),
    ],
    "municipalities_in_order": [
        (1, "1011", "A", "01"),
        (2, "1012", "B", "02"),
        (3, "2021", "D", "04"),
        (4, "9", "C", "03"),
        (5, "9", "C", "03"),
    ],
    "districts_in_order": [(1, "101", "North", "Hills"), (2, None, "Nowhere", "Void")],
    "locality_postal_codes": [
        *[("101", "1011", "A", "a", 1, "01"), ("101", "1011", "A", "a", 2, "02")] * 2,
        ("202", "2021", "D", "d", 1, "02"),
        ("202", "2021", "D", "d", 2, ""),
        (None, None, "N", "n", None, None),
    ],
    "district_postal_codes": DISTRICT_CODES,
    "shared_postal_codes": DISTRICT_CODES[:2],
    "postal_district_weights": [
        ("01", "101", 1, 1.0, True),
        ("02", "101", 1, 0.5, True),
        ("02", "202", 1, 0.5, False),
    ],
    "register_key_audit": [
        ("municipalities", "9", 2, 1),
        ("districts", None, 1, 1),
        ("postal", "01", 2, 2),
    ],
    "municipality_code_reconciliation": [
        ("1012", 1, 1, 0),
        ("9", 1, 2, 0),
        ("777", 2, 0, 0),
    ],
    "postal_code_coverage": [
        ("01", True, True, 1, 2, True),
        ("02", True, False, 1, 3, True),
        ("03", True, True, 1, 0, True),
        ("04", False, False, 1, 0, True),
    ],
    "unmapped_features": [
        (2, "1012", "not_addressable", 1.0),
        (3, "9", "unknown_state", 1.0),
        (4, "2021", "not_in_directory", 1.0),
        (5, "777", "not_in_register", 1.0),
        (6, "777", "no_shape", 0.0),
    ],
    "namesake_municipalities": [("Au", 3, 1, True)],
    "state_province_crosstab": [
        ("Vienna", "Hills", 1, 2.0),
        (None, "Hills", 1, 1.0),
        (None, None, 4, 3.0),
    ],
    "enriched_boundaries": [
        (1, "AT", "Vienna", "1011", "Au", "Aue", "01"),
        (1, "AT", "Vienna", "1011", "Au", "Bach", "01"),
        (2, None, None, "1012", "Au", None, "02"),
        *[(3, "AT", None, "9", "Au", "Dorf", "03")] * 2,
        (4, None, None, "2021", "Berg", None, "04"),
        (5, None, None, "777", "Berg ", None, None),
        (6, None, None, "777", None, None, None),
    ],
    "workbook_links": [
        (1, "u", "found", "c.xlsx?d.xlsx"),
        (2, "u", "found", "old.xlsx"),
        (3, "u", "no_link", None),
        (4, "v", "no_marker", None),
        (5, "v", "unreadable", None),
    ],
    "municipality_register_merge": [("9", "C2", "01", 2), ("2021", "D", "04", None)],
    "municipality_history": [
        ("9", utc_day(1), None, "C2", "01"),
        ("1011", utc_day(3), utc_day(5), "A2", None),
    ],
    "municipality_successors": [
        ("1011", "resolved", "9", 2),
        ("1012", "resolved", "9", 1),
        ("5", "cycle", None, None),
    ],
    "locate_addresses": [
        (1, 1, "1011", "Au", 1),
        (2, 1, "1011", "Au", 2),
        *((n, None, None, None, 0) for n in (3, 4)),
    ],
    "postal_area_agreement": [
        ("01", True, 1, 1, 0, 0),
        ("03", True, 1, 0, 1, 0),
        ("99", False, 1, 0, 0, 1),
    ],
    "stream_latest_workbook_link": [
        ("u", "c.xlsx?d.xlsx", utc_day(2), 3, 2, True),
        ("v", None, None, 2, 0, True),
    ],
    "stream_municipality_register": [
        ("9", 2, utc_day(2), True, "C2", "01", "Vienna"),
        ("1011", 4, utc_day(5), False, None, None, None),
        ("1012", 5, utc_day(1), False, None, None, None),
        ("5", 6, utc_day(1), False, None, None, None),
    ],
    "stream_shared_postal_codes": [("02", 2, "101", "202")],
    "stream_address_counts": [
        (date(2024, 1, 1), "101", 2),
        (date(2024, 1, 2), None, 1),
    ],
}


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory):
    tables = {
        name: [dict(zip(SCHEMAS[name], row)) for row in rows]
        for name, rows in TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("country"), **tables)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_results(spark, country, job):
    assert_same_rows(JOBS[job](spark, country).drop("geometry"), EXPECTED[job])


def test_point_in_time_address_lookup_and_boundary_validity_periods(
    spark, country, tmp_path
):
    expected = [
        (1, "1011", "1012", True),
        (2, "1011", "1012", True),
        (3, None, None, False),
        (4, None, None, False),
    ]
    assert_same_rows(JOBS["addresses_as_of_date"](spark, country, tmp_path), expected)
    versions_df = Store(spark, tmp_path).read("dated_boundaries").where("g_id = '1012'")
    expected_periods = [
        (None, None, utc_day(2)),
        (1, utc_day(2), utc_day(4)),
        (2, utc_day(4), None),
    ]
    assert_same_rows(
        versions_df.select("revision_id", "valid_from", "valid_to"), expected_periods
    )
