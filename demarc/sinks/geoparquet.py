"""GeoParquet 1.1 polygon writer, with a file layout optimized for data skipping.

Rows are sorted along a Z-order curve, so each file and row group covers a compact area and readers can prune them
using Parquet statistics on the ``bbox`` column. Spark's built-in writer cannot add the GeoParquet file metadata.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.kernels.ragged import iter_bounded_slices, read_paths, unnest
from demarc.operators.box_tree import z_order_expr
from demarc.operators.columns import quoted
from demarc.operators.ordering import sort_rows
from demarc.sinks.staging import FileFactory, publish_files
from demarc.sinks.store import Store

FILE_BYTES = 512 << 20
ROW_GROUP_BYTES = 16 << 20

# GeoParquet bounding box field names.
_BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")
# WKB byte order and geometry type codes.
_LITTLE_ENDIAN, _POLYGON, _MULTIPOLYGON = 1, 3, 6
# The Hive/Spark placeholder for null partition values, and the characters they escape in partition paths.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CHARS_TO_ESCAPE = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_geoparquet(
    df: DataFrame,
    store: Store,
    table: str,
    partition_by: Sequence[str] = (),
    crs: Mapping | None = None,
    file_bytes: int = FILE_BYTES,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Overwrite the export ``table`` with all rows of ``df`` and return a DataFrame over the written files.

    ``geometry`` is encoded as a WKB multipolygon with rings and vertices unchanged, and ``bbox`` is its bounding box.
    Both are null for null or empty geometries. ``crs`` is PROJJSON, or None if unknown. ``partition_by`` uses
    Hive-style partitioning, so empty strings in those columns read back as null. Sizes are in uncompressed bytes.
    """
    attributes = [
        quoted(name)
        for name in df.columns
        if name not in ("geometry", "bbox", *partition_by)
    ]
    partition_cols = [f"folder_{i}" for i in range(len(partition_by))]
    with_bbox = df.select(
        F.struct(*attributes, "geometry").alias("row"),
        *(
            F.col(quoted(name)).cast("string").alias(alias)
            for name, alias in zip(partition_by, partition_cols)
        ),
        *shapes.box("flatten(flatten(geometry))"),
    )
    bbox = F.when(
        F.isnotnull("x_min"),
        F.struct(
            *(
                F.col(name).alias(field)
                for name, field in zip(shapes.BBOX_COLUMNS, _BBOX_FIELDS)
            )
        ),
    )
    ordered = sort_rows(
        with_bbox.withColumn("curve", F.expr(z_order_expr(with_bbox))),
        *partition_cols,
        "curve",
    )
    ordered = ordered.select(
        "row",
        bbox.alias("bbox"),
        F.array(*partition_cols).cast("array<string>").alias("folders"),
    )
    write = partial(
        _write_partition,
        keys=list(partition_by),
        crs=crs,
        file_bytes=file_bytes,
        row_group_bytes=row_group_bytes,
    )
    path = publish_files(ordered, store.next_path(table), write)
    schema_overrides = {
        "geometry": F.lit(None).cast("binary"),
        "bbox": F.lit(None).cast(ordered.schema["bbox"].dataType),
    }
    schema = df.withColumns(schema_overrides).schema
    return (
        df.sparkSession.read.schema(schema)
        .parquet(path)
        .select(*map(quoted, schema.names))
    )


def intersects_bbox(west: float, south: float, east: float, north: float) -> Column:
    """Return a predicate for rows whose ``bbox`` intersects the given bounds. Supports Parquet predicate pushdown."""
    x_min, y_min, x_max, y_max = (F.col(f"bbox.{field}") for field in _BBOX_FIELDS)
    return (x_min <= east) & (x_max >= west) & (y_min <= north) & (y_max >= south)


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    create: FileFactory,
    keys: list[str],
    crs: Mapping | None,
    file_bytes: int,
    row_group_bytes: int,
) -> None:
    for values, partition_groups in groupby(
        _row_groups(batches, row_group_bytes), itemgetter(0)
    ):
        partition_dir = "".join(
            f"{_escape_path_name(key)}={_escape_path_name(value or _NULL_PARTITION)}/"
            for key, value in zip(keys, values)
        )
        row_groups = map(itemgetter(1), partition_groups)
        for first_group in row_groups:
            with create(f"{partition_dir}part-{uuid.uuid4().hex}.parquet") as stream:
                _write_file(stream, first_group, row_groups, crs, file_bytes)


def _write_file(
    stream: pa.NativeFile,
    first_group: pa.RecordBatch,
    remaining_groups: Iterator[pa.RecordBatch],
    crs: Mapping | None,
    limit: int,
) -> None:
    """Write row groups to one file until their uncompressed size reaches ``limit`` bytes."""
    bboxes, total_bytes = [], 0
    with pq.ParquetWriter(
        stream, first_group.schema, compression="zstd", store_schema=False
    ) as writer:
        for group in chain([first_group], remaining_groups):
            writer.write_batch(group)
            if group["bbox"].null_count < len(group):
                bboxes.append(
                    [
                        pc.min_max(coords)[field[1:]].as_py()
                        for field, coords in zip(_BBOX_FIELDS, group["bbox"].flatten())
                    ]
                )
            if (total_bytes := total_bytes + group.nbytes) >= limit:
                break
        column_metadata = {
            "encoding": "WKB",
            "geometry_types": ["MultiPolygon"],
            "crs": crs,
            "covering": {"bbox": {field: ["bbox", field] for field in _BBOX_FIELDS}},
        }
        if bboxes:
            column_metadata["bbox"] = [
                agg(coords) for agg, coords in zip((min, min, max, max), zip(*bboxes))
            ]
        geo_metadata = {
            "version": "1.1.0",
            "primary_column": "geometry",
            "columns": {"geometry": column_metadata},
        }
        writer.add_key_value_metadata({"geo": json.dumps(geo_metadata)})


def _row_groups(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[tuple[list[str | None], pa.RecordBatch]]:
    """Yield (partition values, row group) pairs, each with about ``limit`` bytes of WKB-encoded geometry."""
    for batch in batches:
        *attributes, geometries = batch["row"].flatten()
        encoded = pa.record_batch(
            [*attributes, _as_wkb(geometries), batch["bbox"]],
            [*batch["row"].type.names, "bbox"],
        )
        sizes, start = pc.binary_length(encoded["geometry"]).fill_null(0).to_numpy(), 0
        for values, run in groupby(batch["folders"].to_pylist()):
            row_range = slice(start, start := start + len(list(run)))
            yield from (
                (values, encoded[row_range][chunk])
                for chunk in iter_bounded_slices(sizes[row_range], limit)
            )


def _as_wkb(geometries: pa.Array) -> pa.Array:
    def pack_geometries(
        wkb_type: int, parts: list[bytes], offsets: np.ndarray
    ) -> list[bytes]:
        groups = (parts[start:end] for start, end in pairwise(offsets.tolist()))
        return [
            struct.pack("<BII", _LITTLE_ENDIAN, wkb_type, len(group)) + b"".join(group)
            for group in groups
        ]

    polygons, polygon_offsets = unnest(geometries)
    rings, ring_offsets = unnest(polygons)
    points, offsets = read_paths(rings)
    rings = [
        struct.pack("<I", len(ring)) + ring.tobytes()
        for ring in np.split(points.astype("<c16"), offsets[1:])
    ]
    encoded = pack_geometries(
        _MULTIPOLYGON, pack_geometries(_POLYGON, rings, ring_offsets), polygon_offsets
    )
    return pa.array(encoded, pa.binary(), mask=np.diff(polygon_offsets) == 0)


def _escape_path_name(text: str) -> str:
    return _CHARS_TO_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", text)
