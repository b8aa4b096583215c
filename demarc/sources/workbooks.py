"""Read XLSX workbooks (ECMA-376) as string columns, so that codes keep their exact digits."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import partial
from itertools import islice
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

from pyspark.sql import DataFrame

from demarc.operators.columns import quoted
from demarc.sources.decoding import DecodeResult, UnusableFileError, decode_files
from demarc.sources.ranges import FileBytes

# A sheet row: (row number, {column number: cell text}), with empty cells omitted.
Row = tuple[int, dict[int, str]]

_ROWS_PER_CHUNK = 50_000
_CELL_COLUMNS = {
    "sheet_no": "bigint",
    "sheet_name": "string",
    "row_no": "bigint",
    "col_no": "bigint",
    "header": "string",
    "cell_text": "string",
}
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2}|FFF[EF])_")


def read_cells(workbooks: DataFrame) -> DecodeResult:
    """Return one row per non-empty cell below each sheet's header row, with its position and column header."""
    return decode_files(
        workbooks,
        _decode_cells,
        ", ".join(f"{name} {dtype}" for name, dtype in _CELL_COLUMNS.items()),
    )


def read_sheet(
    workbooks: DataFrame, headers: Sequence[str], sheet: int | str = 0
) -> DecodeResult:
    """Read one sheet of each workbook into the columns ``file_id``, ``row_no`` and the given ``headers``.

    ``sheet`` is a zero-based index or a name. Row 1 must contain the headers, in any order. A workbook that is
    missing the sheet or any of the headers is reported as unusable.
    """
    columns = ", ".join(f"{quoted(header)} string" for header in headers)
    return decode_files(
        workbooks,
        partial(_decode_sheet, headers=list(headers), sheet=sheet),
        f"row_no bigint, {columns}",
    )


def _decode_cells(file: FileBytes) -> Iterator[dict]:
    def iter_cells() -> Iterator[tuple]:
        for sheet_no, (name, rows) in enumerate(_iter_sheets(file), 1):
            headers = {}
            for row_no, row in rows:
                if row_no == 1:
                    headers = row
                else:
                    yield from (
                        (sheet_no, name, row_no, col, headers.get(col), text)
                        for col, text in row.items()
                    )

    return _chunk_records(iter_cells(), list(_CELL_COLUMNS))


def _decode_sheet(
    file: FileBytes, headers: list[str], sheet: int | str
) -> Iterator[dict]:
    rows = next(
        (
            rows
            for index, (name, rows) in enumerate(_iter_sheets(file))
            if sheet in (index, name)
        ),
        None,
    )
    if rows is None:
        raise UnusableFileError("missing_sheet", f"There is no sheet {sheet!r}.")
    row_no, first_row = next(rows, (0, {}))
    col_by_header = {
        text: col
        for col, text in sorted(first_row.items(), reverse=True)
        if row_no == 1
    }
    if missing := [header for header in headers if header not in col_by_header]:
        raise UnusableFileError("missing_column", f"Row 1 lacks {missing}.")
    selected_cols = [col_by_header[header] for header in headers]
    return _chunk_records(
        ((row_no, *map(row.get, selected_cols)) for row_no, row in rows),
        ["row_no", *headers],
    )


def _chunk_records(records: Iterator[tuple], column_names: list[str]) -> Iterator[dict]:
    while chunk := list(islice(records, _ROWS_PER_CHUNK)):
        yield dict(zip(column_names, zip(*chunk)))


def _iter_sheets(file: FileBytes) -> Iterator[tuple[str, Iterator[Row]]]:
    """Yield each sheet's name and a lazy row iterator in workbook order, which may differ from file name order."""
    package = ZipFile(file.open())
    workbook_part = _read_relationships(package, "")["officeDocument"]
    parts = _read_relationships(package, workbook_part)
    shared_strings = (
        list(map(_extract_text, _iter_elements(package, parts["sharedStrings"], "si")))
        if "sharedStrings" in parts
        else []
    )
    for sheet in fromstring(package.read(workbook_part)).iterfind("{*}sheets/{*}sheet"):
        attributes = {_local_name(name): value for name, value in sheet.items()}
        yield attributes["name"], _iter_rows(
            package, parts[attributes["id"]], shared_strings
        )


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts that ``part`` references, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for relationship in fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return parts


def _iter_elements(package: ZipFile, part: str, tag: str) -> Iterator[Element]:
    with package.open(part) as xml:
        for _, element in iterparse(xml):
            if _local_name(element.tag) == tag:
                yield element
                element.clear()


def _iter_rows(package: ZipFile, part: str, shared_strings: list[str]) -> Iterator[Row]:
    row_no = 0
    for row in _iter_elements(package, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        col_no = 0
        text_by_col = {}
        for cell in row:
            address = cell.get("r")
            col_no = _column_number(address) if address else col_no + 1
            if text := _cell_text(cell, shared_strings):
                text_by_col[col_no] = text
        yield row_no, text_by_col


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    children = {_local_name(child.tag): child for child in cell}
    if "is" in children:
        return _extract_text(children["is"])
    value = children["v"].text if "v" in children else None
    if not value:
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value in ("1", "true") else "FALSE"
    return _format_number(value) if cell_type == "n" else value


def _extract_text(item: Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    nodes = (
        node
        for child in item
        for node in (child if _local_name(child.tag) == "r" else [child])
    )
    text = "".join(node.text or "" for node in nodes if _local_name(node.tag) == "t")
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _format_number(value: str) -> str:
    if value.lstrip("-").isdecimal():
        return str(int(value))
    return format(Decimal(repr(float(value) + 0.0)).normalize(), "f")


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
