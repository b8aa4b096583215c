"""Zipped shapefile writer for polygons, following the ESRI Shapefile Technical Description (1998)."""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demarc.functions.shapes import has_shape
from demarc.kernels.edges import read_polygons
from demarc.kernels.ragged import reverse_paths, unnest
from demarc.sinks.staging import FileFactory, publish_files
from demarc.sinks.store import Store
from demarc.sources.layers import FILE_CODE, HEADER_BYTES, NULL_SHAPE, POLYGON

LAYER_BYTES = 128 << 20

# Shapefile size limits in bytes: per file, per attribute name and per attribute value.
MAX_FILE_BYTES = 2**31 - 1
MAX_FIELD_NAME_LENGTH = 10
MAX_VALUE_BYTES = 254


class _Record(NamedTuple):
    shape: bytes
    values: tuple[bytes, ...]


def write_layers(
    df: DataFrame,
    store: Store,
    table: str,
    layer: str,
    crs: str | None = None,
    layer_bytes: int = LAYER_BYTES,
) -> str:
    """Overwrite the export ``table`` with the rows that have a ``geometry`` and return the output directory.

    All other columns become text attributes. Rolls over to a new archive before a file would exceed ``layer_bytes``.
    """
    fields = [name for name in df.columns if name != "geometry"]
    if invalid_names := [
        name for name in fields if len(name.encode()) > MAX_FIELD_NAME_LENGTH
    ]:
        raise ValueError(
            f"Shapefile attribute names have at most {MAX_FIELD_NAME_LENGTH} bytes: {invalid_names}"
        )
    records = df.where(has_shape()).selectExpr(
        "geometry", *(f"string(`{name}`) AS `{name}`" for name in fields)
    )
    write = partial(
        _write,
        layer=layer,
        fields=fields,
        crs=crs,
        limit=min(layer_bytes, MAX_FILE_BYTES),
    )
    return publish_files(records, store.next_path(table), write)


def polygon_records(geometries: pa.Array) -> Iterator[bytes]:
    """Yield each geometry's record content, with the interior to the right of each ring, or a null shape if empty."""
    polygons, polygon_offsets = unnest(geometries)
    rings, polygon_indices, interior_side = read_polygons(polygons)
    points, ring_offsets = reverse_paths(rings, interior_side > 0)
    for start, end in pairwise(np.searchsorted(polygon_indices, polygon_offsets)):
        if start == end:
            yield struct.pack("<i", NULL_SHAPE)
            continue
        vertices = points[ring_offsets[start] : ring_offsets[end]].astype("<c16")
        bbox = (
            vertices.real.min(),
            vertices.imag.min(),
            vertices.real.max(),
            vertices.imag.max(),
        )
        parts = (ring_offsets[start:end] - ring_offsets[start]).astype("<i4")
        yield struct.pack(
            "<i4d2i", POLYGON, *bbox, len(parts), len(vertices)
        ) + parts.tobytes() + vertices.tobytes()


def shape_file_header(body_bytes: int, bbox: Sequence[float]) -> bytes:
    """Build a .shp or .shx file header. Both formats measure lengths and offsets in 16-bit words."""
    length = (HEADER_BYTES + body_bytes) // 2
    return struct.pack(">i20xi", FILE_CODE, length) + struct.pack(
        "<2i4d32x", 1000, POLYGON, *bbox
    )


def attribute_file_header(
    n_records: int, fields: Sequence[str], widths: Sequence[int]
) -> bytes:
    """Build the header of a dBASE III table of text fields."""
    header = struct.pack(
        "<4BI2H20x", 3, 70, 1, 1, n_records, 33 + 32 * len(fields), 1 + sum(widths)
    )
    descriptors = (
        struct.pack("<11sc4xB15x", name.encode(), b"C", width)
        for name, width in zip(fields, widths)
    )
    return header + b"".join(descriptors) + b"\r"


def _write(
    batches: Iterator[pa.RecordBatch],
    create: FileFactory,
    layer: str,
    fields: list[str],
    crs: str | None,
    limit: int,
) -> None:
    for records in _split_into_layers(
        (record for batch in batches for record in _encode_records(batch, fields)),
        len(fields),
        limit,
    ):
        members = {
            **_build_shape_files(records),
            "dbf": _build_attribute_file(records, fields),
            "cpg": "UTF-8",
            "prj": crs,
        }
        with create(f"{layer}-{uuid.uuid4().hex}.zip") as stream, ZipFile(
            stream, "w", ZIP_DEFLATED
        ) as archive:
            for extension, content in members.items():
                if content:
                    archive.writestr(f"{layer}.{extension}", content)


def _encode_records(batch: pa.RecordBatch, fields: list[str]) -> Iterator[_Record]:
    for shape, *attributes in zip(
        polygon_records(batch["geometry"]),
        *(batch[name].to_pylist() for name in fields),
    ):
        values = tuple((attribute or "").encode() for attribute in attributes)
        if HEADER_BYTES + 8 + len(shape) > MAX_FILE_BYTES or any(
            len(value) > MAX_VALUE_BYTES for value in values
        ):
            raise ValueError(f"The record {attributes} is too large for a shapefile.")
        yield _Record(shape, values)


def _split_into_layers(
    records: Iterator[_Record], n_fields: int, limit: int
) -> Iterator[list[_Record]]:
    header_size = HEADER_BYTES + 32 * n_fields
    layer, layer_size = [], header_size
    for record in records:
        record_size = max(8 + len(record.shape), 1 + MAX_VALUE_BYTES * n_fields)
        if layer and layer_size + record_size > limit:
            yield layer
            layer, layer_size = [], header_size
        layer.append(record)
        layer_size += record_size
    if layer:
        yield layer


def _build_shape_files(records: list[_Record]) -> dict[str, bytes]:
    """Build the main file (.shp) and its index (.shx), keyed by extension."""
    bboxes = np.array(
        [struct.unpack_from("<4d", record.shape, 4) for record in records]
    )
    bbox = *bboxes[:, :2].min(axis=0), *bboxes[:, 2:].max(axis=0)
    shapes, index = bytearray(), bytearray()
    for record_no, record in enumerate(records, 1):
        index += struct.pack(
            ">2i", (HEADER_BYTES + len(shapes)) // 2, len(record.shape) // 2
        )
        shapes += struct.pack(">2i", record_no, len(record.shape) // 2) + record.shape
    return {
        ext: shape_file_header(len(body), bbox) + body
        for ext, body in (("shp", shapes), ("shx", index))
    }


def _build_attribute_file(records: list[_Record], fields: list[str]) -> bytes:
    """Build the .dbf file, sizing each field to its longest value."""
    widths = [
        max(1, *(len(record.values[i]) for record in records))
        for i in range(len(fields))
    ]
    rows = b"".join(
        b" " + b"".join(map(bytes.ljust, record.values, widths)) for record in records
    )
    return attribute_file_header(len(records), fields, widths) + rows + b"\x1a"
