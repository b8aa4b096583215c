"""Read zipped polygon shapefiles as feature rows, following the ESRI Shapefile Technical Description (1998).

A compressed member can only be read sequentially, but decompression is cheap compared to decoding. One task per
layer therefore streams the layer's files together and splits them into parts at the record boundaries given by the
``.shx`` index. The parts of a large layer are distributed across the cluster for decoding, as are the layers of a
large standalone archive. A small layer is split the same way but decoded within the same task.
"""

from __future__ import annotations

import posixpath
import struct
from collections.abc import Iterator, Sequence
from contextlib import suppress
from io import BytesIO
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demarc.functions.shapes import GEOMETRY_TYPE
from demarc.kernels.exact import compute_signed_areas
from demarc.kernels.outlines import assemble_geometries
from demarc.kernels.ragged import (
    Paths,
    iter_bounded_slices,
    counts_to_offsets,
    offsets_to_parent_indices,
    take_paths,
)
from demarc.operators.columns import quoted
from demarc.sources.archives import MEMBER_TYPE, Member, list_members, open_member
from demarc.sources.decoding import (
    CORRUPT_FILE_ERRORS,
    DecodeResult,
    DecodeStep,
    UnusableFileError,
    decode_files,
)
from demarc.sources.ranges import FileBytes

FILE_CODE = 9994
HEADER_BYTES, RECORD_HEADER_BYTES = 100, 8
NULL_SHAPE = 0
POLYGON = 5
POLYGON_Z = 15
POLYGON_M = 25
# Keep parts small, because a task that writes or reads a checkpoint buffers 100 rows at a time.
CHUNK_BYTES = 1 << 19
PARTS_PER_TASK = 32

_EXTENSIONS = ("shp", "shx", "dbf", "prj")
_LAYER_TYPE = f"struct<first_record:long,{','.join(f'{extension}:{MEMBER_TYPE}' for extension in _EXTENSIONS)}>"
_PART_TYPE = """struct<first_record:long,shape_type:int,crs:string,
    shapes:binary,offsets:array<long>,attributes:binary,spans:array<array<int>>>"""
# Limits reads whose size comes from an unverified index. Longer records are located by their own headers.
_MAX_UNVERIFIED_BYTES = 64 << 20

# Consecutive records of a .shp file, and the offsets of their boundaries.
RecordBlock = tuple[bytes, np.ndarray]


def read_layer(
    archives: DataFrame,
    layer: str | None,
    fields: Sequence[str],
    encoding: str = "utf-8",
    chunk_bytes: int = CHUNK_BYTES,
) -> DecodeResult:
    """Read the named polygon layer from any folder of each archive, or all layers in order if ``layer`` is None.

    Returns one row per non-deleted record: ``file_id``, ``record_no`` (1-based across the archive), the attribute
    ``fields`` as strings, ``area``, ``geometry``, ``crs`` (the full text of the ``.prj`` file) and ``is_malformed``.
    A record is malformed if a ring is unclosed, too short or has non-finite coordinates; its row is kept with a null
    geometry. A missing or incorrect ``.shx`` index does not affect the result.
    """
    reader = _LayerReader(layer, list(fields), encoding, chunk_bytes)
    attribute_ddl = "".join(f"{quoted(field)} string, " for field in fields)
    return decode_files(
        archives,
        reader.deal_layers,
        f"record_no bigint, {attribute_ddl}area double, geometry {GEOMETRY_TYPE}, crs string, is_malformed boolean",
        [
            DecodeStep("_layer", _LAYER_TYPE, reader.deal_parts),
            DecodeStep("_part", _PART_TYPE, reader.features, PARTS_PER_TASK),
        ],
    )


class _LayerReader(NamedTuple):
    layer: str | None
    fields: list[str]
    encoding: str
    chunk_bytes: int

    def deal_layers(self, file: FileBytes) -> Iterator[dict]:
        record_offset = 0
        for members in _find_layers(list_members(file), self.layer):
            layer = members | {"first_record": record_offset + 1}
            yield from (
                self.deal_parts(file, layer)
                if file.location is None
                else [{"_layer": [layer]}]
            )
            record_offset += _read_dbf_header(open_member(file, members["dbf"]))[0]

    def deal_parts(self, file: FileBytes, layer: dict) -> Iterator[dict]:
        is_small = (
            layer["shp"]["size"] + layer["dbf"]["size"]
            <= PARTS_PER_TASK * self.chunk_bytes
        )
        for part in self._parts(file, layer):
            yield from self.features(file, part) if is_small else [{"_part": [part]}]

    def features(self, _: FileBytes, part: dict) -> Iterator[dict]:
        offsets = part["offsets"]
        attributes = part["attributes"]
        shapes = [
            part["shapes"][start + RECORD_HEADER_BYTES : end]
            for start, end in zip(offsets, offsets[1:])
        ]
        if {struct.unpack_from("<i", shape)[0] for shape in shapes} - {
            NULL_SHAPE,
            part["shape_type"],
        }:
            raise ValueError("A shape is of another type than its layer.")
        width = len(attributes) // len(shapes)
        if active_indices := [
            i
            for i, deletion_flag in enumerate(attributes[::width])
            if deletion_flag != ord("*")
        ]:
            chunk = {
                "record_no": np.add(active_indices, part["first_record"]),
                "crs": [part["crs"]] * len(active_indices),
            }
            records = [attributes[i * width : (i + 1) * width] for i in active_indices]
            for field, (start, end) in zip(self.fields, part["spans"]):
                raw_values = (record[start:end].strip(b" \0") for record in records)
                chunk[field] = [
                    value.decode(self.encoding, "replace") or None
                    for value in raw_values
                ]
            yield chunk | _decode_geometries([shapes[i] for i in active_indices])

    def _parts(self, file: FileBytes, layer: dict) -> Iterator[dict]:
        crs = _read_crs(open_member(file, layer["prj"])) if layer.get("prj") else None
        shp = open_member(file, layer["shp"])
        dbf = open_member(file, layer["dbf"])
        shape_type, (n_records, width, spans) = _read_shape_type(shp), _read_dbf_header(
            dbf
        )
        if missing := [field for field in self.fields if field.lower() not in spans]:
            raise UnusableFileError("missing_column", f"The attributes lack {missing}.")

        layer_metadata = {
            "shape_type": shape_type,
            "crs": crs,
            "spans": [spans[field.lower()] for field in self.fields],
        }
        n_read = 0
        max_records = max(self.chunk_bytes // (width + len(crs or "")), 1)
        block_offsets = _read_block_offsets(
            file, layer.get("shx"), self.chunk_bytes, max_records
        )
        for shapes, offsets in _read_record_blocks(
            shp, block_offsets, self.chunk_bytes, max_records
        ):
            first_record = layer["first_record"] + n_read
            n_read = n_read + len(offsets) - 1
            if n_read > n_records:
                break
            part_data = {
                "first_record": first_record,
                "shapes": shapes,
                "offsets": offsets.tolist(),
            }
            yield layer_metadata | part_data | {
                "attributes": _take(dbf, (len(offsets) - 1) * width)
            }
        if n_read != n_records:
            raise UnusableFileError(
                "unequal_record_counts",
                f"The .dbf file has {n_records} records, unlike the .shp file.",
            )
        # Drain the stream, because a member's checksum is only verified at EOF.
        while dbf.read(1 << 16):
            pass


def _find_layers(members: list[Member], wanted: str | None) -> list[dict[str, Member]]:
    """Return each layer's files keyed by extension, in archive order. Hidden files are ignored."""
    layers: dict[str, dict[str, Member]] = {}
    for member in members:
        stem, extension = posixpath.splitext(member["name"].replace("\\", "/"))
        name, extension = posixpath.basename(stem), extension[1:].lower()
        if extension in _EXTENSIONS and (
            name == wanted or wanted is None and not name.startswith(".")
        ):
            files = layers.setdefault(wanted or stem, {})
            if files.setdefault(extension, member) is not member and extension != "shx":
                raise UnusableFileError(
                    "ambiguous_layer", f"There is more than one {name}.{extension}."
                )
    shape_layers = {
        name: files
        for name, files in layers.items()
        if "shp" in files or "shx" in files
    }
    for name, files in (shape_layers or layers or {wanted or "*": {}}).items():
        if missing := [
            f"{name}.{extension}"
            for extension in ("shp", "dbf")
            if extension not in files
        ]:
            raise UnusableFileError(
                "missing_layer_file", f"The archive lacks {missing}."
            )
    return list(shape_layers.values())


def _read_crs(prj: IO[bytes]) -> str | None:
    try:
        return prj.read().decode().strip() or None
    except UnicodeDecodeError:
        return None


def _take(stream: IO[bytes], size: int) -> bytes:
    if size < 0 or len(content := stream.read(size)) < size:
        raise ValueError(f"{stream.name} is cut short.")
    return content


def _read_shape_type(shp: IO[bytes]) -> int:
    header = _take(shp, HEADER_BYTES)
    (file_code,), (shape_type,) = struct.unpack_from(">i", header), struct.unpack_from(
        "<i", header, 32
    )
    if file_code != FILE_CODE:
        raise ValueError("The .shp file does not start like a shapefile.")
    if shape_type not in (POLYGON, POLYGON_Z, POLYGON_M):
        raise UnusableFileError(
            "not_polygons", f"The layer has shape type {shape_type}."
        )
    return shape_type


def _read_dbf_header(dbf: IO[bytes]) -> tuple[int, int, dict[str, list[int]]]:
    """Return a dBASE table's record count, record width, and each field's byte range keyed by lowercase name."""
    n_records, header_size, width = struct.unpack_from("<IHH", _take(dbf, 32), 4)
    if not width:
        raise ValueError("The .dbf file has records of no width.")
    descriptors = _take(dbf, header_size - 32)
    spans = {}
    field_start = 1
    for offset in range(0, len(descriptors) - 32, 32):
        if descriptors[offset] == 0x0D:
            break
        name, size = struct.unpack_from("11s5xB", descriptors, offset)
        spans.setdefault(
            name.partition(b"\0")[0].decode("latin-1").lower(),
            [field_start, field_start + size],
        )
        field_start += size
    return n_records, width, spans


def _read_block_offsets(
    file: FileBytes, index: Member | None, block_bytes: int, max_records: int
) -> Iterator[np.ndarray]:
    """Yield the offsets of each ``RecordBlock`` from the index, stopping silently where it becomes unreadable.

    The index stores lengths in 16-bit words.
    """
    if index is None:
        return
    with suppress(*CORRUPT_FILE_ERRORS):
        shx = open_member(file, index)
        shx.read(HEADER_BYTES)
        while entries := shx.read(RECORD_HEADER_BYTES * max_records):
            sizes = RECORD_HEADER_BYTES + 2 * np.frombuffer(entries, ">u4")[
                1::2
            ].astype(np.int64)
            yield from (
                counts_to_offsets(sizes[block])
                for block in iter_bounded_slices(sizes, block_bytes)
            )


def _read_record_blocks(
    shp: IO[bytes],
    block_offsets: Iterator[np.ndarray],
    block_bytes: int,
    max_records: int,
) -> Iterator[RecordBlock]:
    """Read blocks using the index while it matches the record headers, then fall back to a sequential header scan."""
    leftover = BytesIO()
    for offsets in block_offsets:
        shapes = shp.read(min(int(offsets[-1]), block_bytes + _MAX_UNVERIFIED_BYTES))
        if len(shapes) < offsets[-1] or not np.array_equal(
            _declared_record_sizes(shapes, offsets[:-1]), np.diff(offsets)
        ):
            leftover = BytesIO(shapes)
            break
        yield shapes, offsets

    shapes, boundaries = bytearray(), [0]
    while header := (prefix := leftover.read(RECORD_HEADER_BYTES)) + shp.read(
        RECORD_HEADER_BYTES - len(prefix)
    ):
        size = 2 * struct.unpack(">4xI", header)[0]
        shapes += (
            header + (prefix := leftover.read(size)) + _take(shp, size - len(prefix))
        )
        boundaries.append(len(shapes))
        if len(shapes) >= block_bytes or len(boundaries) > max_records:
            yield bytes(shapes), np.array(boundaries)
            shapes, boundaries = bytearray(), [0]
    if shapes:
        yield bytes(shapes), np.array(boundaries)


def _declared_record_sizes(shapes: bytes, starts: np.ndarray) -> np.ndarray:
    n_words = np.frombuffer(shapes, np.uint8)[
        starts[:, None] + np.arange(4, RECORD_HEADER_BYTES)
    ].view(">u4")
    return RECORD_HEADER_BYTES + 2 * n_words.ravel().astype(np.int64)


def _parse_rings(record: bytes) -> tuple[np.ndarray, list[int]]:
    """Return a record's vertices and the vertex count of each ring."""
    if struct.unpack_from("<i", record)[0] == NULL_SHAPE:
        return np.empty(0, complex), []
    n_rings, n_points = struct.unpack_from("<II", record, 36)
    starts = [*struct.unpack_from(f"<{n_rings}I", record, 44), n_points]
    sizes = [end - start for start, end in zip(starts, starts[1:])]
    if min(sizes, default=4) < 4:
        raise ValueError("A ring is too short.")
    return np.frombuffer(record, "<c16", n_points, 44 + 4 * n_rings)[starts[0] :], sizes


def _decode_geometries(records: Sequence[bytes]) -> dict:
    """Decode polygon records into areas and geometries. Exterior rings are clockwise; rings may come in any order."""
    points, ring_sizes = [np.empty(0, complex)], []
    ring_counts = np.zeros(len(records), np.int64)
    is_malformed = np.zeros(len(records), bool)
    for i, record in enumerate(records):
        try:
            vertices, sizes = _parse_rings(record)
        except (struct.error, ValueError):
            is_malformed[i] = True
        else:
            points.append(vertices)
            ring_sizes += sizes
            ring_counts[i] = len(sizes)
    rings = Paths(np.concatenate(points), counts_to_offsets(np.array(ring_sizes)))
    record = offsets_to_parent_indices(counts_to_offsets(ring_counts))
    is_malformed[
        record[rings.points[rings.offsets[:-1]] != rings.points[rings.offsets[1:] - 1]]
    ] = True
    is_malformed[
        record[offsets_to_parent_indices(rings.offsets)[~np.isfinite(rings.points)]]
    ] = True
    rings = take_paths(rings, ~is_malformed[record])
    record = record[~is_malformed[record]]

    ring_area = -compute_signed_areas(rings)
    masked_indices = pa.array(
        np.arange(len(records)), mask=is_malformed | (ring_counts == 0)
    )
    return {
        "area": np.abs(np.bincount(record, ring_area, len(records)), dtype=float),
        "geometry": assemble_geometries(rings, record, ring_area, len(records)).take(
            masked_indices
        ),
        "is_malformed": is_malformed,
    }
