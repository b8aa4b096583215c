"""Reference file readers that parse one value at a time with the standard library, independently of the package's parsers."""

import csv
import io
import re
import struct
import zipfile
from xml.dom import minidom

from demarc.plans.conventions import REGISTER_HEADERS, STATE_NAMES
from demarc.plans.downloads.sql import WORKBOOK_LINKS
from tests.support.world import group_by_key


def unzip(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return {}


def parse_register(file):
    """Return the file's parse status and the values of each record, with None for rejected records."""
    if file.register_kind not in REGISTER_HEADERS:
        return "unknown_kind", []
    try:
        lines = [
            line.removesuffix("\r") for line in file.content.decode().split("\n")[2:]
        ]
    except (AttributeError, UnicodeDecodeError):
        return "unreadable", []
    rows = [next(csv.reader([line], delimiter=";")) for line in lines if line]
    if len(rows) < 2:
        return "too_short", []
    header = rows[0]
    required_columns = REGISTER_HEADERS[file.register_kind]
    if not set(required_columns) <= set(header):
        return "missing_column", []
    padded_rows = [
        None if len(row) > len(header) else row + [""] * len(header)
        for row in rows[1:-1]
    ]
    projected_rows = [
        row and [row[header.index(name)] for name in required_columns]
        for row in padded_rows
    ]
    return "ok", [
        row and [None if value in ("", "NA") else value for value in row]
        for row in projected_rows
    ]


def register(dataset, kind):
    files = (
        file for file in dataset.table("register_files") if file.register_kind == kind
    )
    return [
        (f.file_id, record_no, *row)
        for f in files
        for record_no, row in enumerate(parse_register(f)[1], 1)
        if row
    ]


def read_sheets(content):
    """Parse an XLSX workbook into ``{sheet_name: {(row, column): text}}``, preserving sheet order."""
    parts = unzip(content)

    def find_elements(part, tag):
        return (
            minidom.parseString(parts[part]).getElementsByTagName(tag)
            if part in parts
            else []
        )

    def get_text(element, tag):
        return "".join(
            child.data
            for node in element.getElementsByTagName(tag)
            for child in node.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(
            "xl/" + targets[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
        ):
            value = get_text(cell, "v")
            cell_ref = cell.getAttribute("r")
            if cell.getAttribute("t") == "s":
                value = shared_strings[int(value)]
            elif value:
                value = f"{float(value):.6f}".rstrip("0").rstrip(".")
            if value := value or get_text(cell, "t"):
                cells[int(cell_ref[1:]), ord(cell_ref[0]) - 64] = value
    return sheets


def has_directory(content):
    headers = {
        text
        for (row, _), text in read_sheets(content).get("Plz_Anhang", {}).items()
        if row == 1
    }
    return headers >= {"PLZ", "Ort", "Bundesland", "adressierbar"}


def read_directory(dataset, sheet_name=None):
    """Read addressable postal rows from ``sheet_name`` in all workbooks, or by default the first sheet of linked ones."""
    links = {page.link for page in dataset.sql(WORKBOOK_LINKS)}
    rows = []
    for workbook in dataset.table("postal_workbooks"):
        sheets = (
            read_sheets(workbook.content) if sheet_name or workbook.url in links else {}
        )
        cells = sheets.get(sheet_name or next(iter(sheets), None), {})
        column_by_header = {
            text: column for (row, column), text in reversed(cells.items()) if row == 1
        }
        required_columns = [
            column_by_header.get(header)
            for header in ("PLZ", "Bundesland", "Ort", "adressierbar")
        ]
        for row in {row for row, _ in cells if row > 1 and all(required_columns)}:
            postal_code, state, city, addressable = (
                cells.get((row, column)) for column in required_columns
            )
            if addressable == "Ja":
                rows.append(
                    (
                        workbook.file_id,
                        row,
                        "AT",
                        postal_code,
                        STATE_NAMES.get(state),
                        city,
                    )
                )
    return rows


def layer(jts, content, name):
    """Return the record number, attributes and polygons of each non-deleted record in a zipped shapefile layer."""
    files = {path.rpartition("/")[2]: data for path, data in unzip(content).items()}
    shp = io.BytesIO(files.get(f"{name}.shp", b""))
    dbf = files.get(f"{name}.dbf")
    if not dbf or shp.read(100)[32:36] != b"\x05\0\0\0":
        return []
    geometries = []
    while record_header := shp.read(8):
        geometries.append(
            _polygons(jts, shp.read(2 * int.from_bytes(record_header[4:])))
        )
    n_records, header_size, record_size = struct.unpack("<IHH", dbf[4:12])
    fields = {
        re.match(rb"\w+", dbf[offset:])[0].decode(): dbf[offset + 16]
        for offset in range(32, header_size - 1, 32)
    }
    record_format = "c" + "".join(f"{size}s" for size in fields.values())
    attributes = list(
        struct.iter_unpack(
            record_format, dbf[header_size : header_size + n_records * record_size]
        )
    )
    return [
        (
            record_no,
            {
                field: value.decode().strip(" ") or None
                for field, value in zip(fields, values)
            },
            geometry,
        )
        for record_no, ((deletion_flag, *values), geometry) in enumerate(
            zip(attributes, geometries), 1
        )
        if deletion_flag != b"*" and len(attributes) == len(geometries)
    ]


def _polygons(jts, record):
    if record[0] == 0:
        return []
    n_rings, n_points = struct.unpack("<2i", record[36:44])
    ring_offsets = [
        *struct.unpack(f"<{n_rings}i", record[44 : 44 + 4 * n_rings]),
        n_points,
    ]
    points = list(struct.iter_unpack("<2d", record[44 + 4 * n_rings :]))
    rings = [points[start:end] for start, end in zip(ring_offsets, ring_offsets[1:])]
    rings_by_area = sorted(
        (sum((b[0] - a[0]) * (b[1] + a[1]) for a, b in zip(ring, ring[1:])), ring)
        for ring in rings
    )
    polygons = [[ring] for clockwise_area, ring in rings_by_area if clockwise_area > 0]
    for hole in (ring for clockwise_area, ring in rings_by_area if clockwise_area < 0):
        next(
            p
            for p in polygons
            if jts.shape([p[:1]]).java.covers(jts.shape([[hole]]).java)
        ).append(hole)
    return polygons


def features(dataset):
    return [
        (archive.file_id, record_no, attributes["g_id"], attributes["g_name"], geometry)
        for archive in dataset.table("boundary_archives")
        for record_no, attributes, geometry in layer(
            dataset.jts, archive.content, "GEM_20230101"
        )
    ]


def enriched(dataset, sheet_name=None):
    """Left-join boundary features to the municipality register and the postal directory.

    Each row holds file ID, record number, country, state, municipality code, name, city, postal code and geometry.
    """
    postal_codes = group_by_key(
        (row[2], row[4]) for row in register(dataset, "municipalities")
    )
    postal_lookup = group_by_key(
        (row[3], (row[2], *row[4:])) for row in read_directory(dataset, sheet_name)
    )
    return [
        (file_id, record_no, country, state, code, name, city, postal_code, geometry)
        for file_id, record_no, code, name, geometry in features(dataset)
        for postal_code in postal_codes.get(code, [None])
        for country, state, city in postal_lookup.get(postal_code, [(None, None, None)])
    ]
