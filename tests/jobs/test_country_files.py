"""End-to-end tests that build a small synthetic country from files exceeding the ``binaryFile`` size limit."""

import struct

import pytest

from demarc.__main__ import main
from demarc.plans.conventions import DIRECTORY_HEADERS, REGISTER_HEADERS
from demarc.plans.downloads.loose import load_layer_file
from demarc.sinks.store import Store
from tests.files.test_binary_sources import build_shp, build_workbook
from tests.support.builders import cell, settings, build_zip
from tests.support.compare import assert_same_rows


def layer(name, *records):
    """Build .shp and .dbf files from (five-character code, one-character name, unit square x or None) records."""
    fields = struct.pack("<11sc4xB15x", b"g_id", b"C", 5) + struct.pack(
        "<11sc4xB15x", b"g_name", b"C", 1
    )
    dbf_records = "".join(f" {code}{label}" for code, label, _ in records).encode()
    return {
        f"{name}.shp": build_shp(
            [[] if x is None else [cell(x, 0)[0][0][::-1]] for *_, x in records]
        ),
        f"{name}.dbf": struct.pack("<B3xIHH20x", 3, len(records), 97, 7)
        + fields
        + b"\r"
        + dbf_records,
    }


def sheet(*rows):
    xml_rows = (
        "".join(f'<c t="str"><v>{text}</v></c>' for text in row)
        for row in [DIRECTORY_HEADERS, *rows]
    )
    return build_workbook(Codes="".join(f"<row>{row}</row>" for row in xml_rows))


def register(register_type, *records):
    return "\n".join(
        ["Title", "", ";".join(REGISTER_HEADERS[register_type]), *records, "End"]
    ).encode()


ARCHIVE = build_zip(
    layer("west", ("10101", "A", 0), ("10102", "B", 1))
    | layer("east", ("10102", "B", None), ("99999", "C", 5))
)


@pytest.fixture(autouse=True)
def no_whole_files(spark):
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        yield


def test_builds_country_from_cli_paths(spark, tmp_path):
    files = {
        "layers.zip": ARCHIVE,
        "1.xlsx": sheet(("1000", "Here", "W", "Ja"), ("1000", "There", "W", "Ja")),
        "2.xlsx": sheet(("2000", "Yonder", "W", "Ja"), ("2000", "Box", "T", "Nein")),
        "3.xlsx": b"",
        "m.csv": register(
            "municipalities", "10101;A;1000", "10102;B;1000", "10102;B;2000", "1;2;3;4"
        ),
        "d.csv": register("districts", "101;First;Province"),
        "l.csv": register(
            "localities", "10101;A;a;1000", "10102;B;b;1000", "10201;Z;z;1000 3000"
        ),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    paths = [
        f"{tmp_path}/{name}"
        for name in ("layers.zip", "*.xlsx", "m.csv", "d.csv", "l.csv", "out")
    ]
    main(["build_country", *paths])

    store = Store(spark, tmp_path / "out")
    expected = [
        ("state", "Vienna", None, None, 3, None, 2.0, 6.0, 1, 0),
        ("municipality", "Vienna", "A", None, 1, None, 1.0, 4.0, 1, 0),
        ("municipality", "Vienna", "B", None, 2, None, 1.0, 4.0, 1, 0),
        ("municipality", None, "C", None, 1, None, 1.0, 4.0, 1, 0),
        ("postal_code", None, None, "1000", 3, 2, 2.0, 6.0, 1, 0),
        ("postal_code", None, None, "2000", 2, 0, 1.0, 4.0, 1, 0),
    ]
    assert_same_rows(store.read("region_summary"), expected)
    assert_same_rows(
        store.read("shared_postal_codes").select("political_district"),
        [("First",), (None,)],
    )
    assert_same_rows(
        store.read("quarantined_municipalities").select("reason", "line"),
        [("surplus_fields", "1;2;3;4")],
    )
    assert store.read("quarantined_workbooks").first().url.endswith("3.xlsx")
    assert all(
        map(
            store.has,
            [
                "postal_directory",
                "districts",
                "enriched_boundaries",
                "state_regions_shapes",
            ],
        )
    )


def test_loads_all_layers_from_single_archive(spark, tmp_path):
    (tmp_path / "all [1].zip").write_bytes(ARCHIVE)
    square, empty = (1, 0, 5, 1.0), (0, 0, 0, 0.0)
    expected = [
        ("10101", "A", *square),
        ("10102", "B", *square),
        ("10102", "B", *empty),
        ("99999", "C", *square),
    ]
    loaded_df = load_layer_file(spark, tmp_path / "all [1].zip").drop("geometry")
    assert_same_rows(
        loaded_df, [(record_no, *row) for record_no, row in enumerate(expected, 1)]
    )


@pytest.mark.parametrize(
    "content",
    [b"", ARCHIVE[:-30], build_zip({"notes.txt": "none"})],
    ids=["empty", "cut", "other"],
)
def test_unusable_archive_raises_descriptive_error(spark, tmp_path, content):
    (tmp_path / "a.zip").write_bytes(content)
    with pytest.raises(ValueError, match=r"a\.zip is no usable layer archive"):
        load_layer_file(spark, tmp_path / "a.zip")
