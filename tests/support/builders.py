"""Builders for small synthetic test inputs."""

import io
import zipfile
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demarc.functions.shapes import GEOMETRY_TYPE
from demarc.sources.tables import SCHEMAS, table_path


def ring(*coordinates):
    """Build a closed ring from ``x, y, x, y, ...``."""
    points = [(float(x), float(y)) for x, y in zip(coordinates[::2], coordinates[1::2])]
    return points + points[:1]


def box(west, south, east, north):
    return [[ring(west, south, east, south, east, north, west, north)]]


def cell(x, y):
    return box(x, y, x + 1, y + 1)


def create_geometry_df(spark, rows, keys="key string"):
    """Create a DataFrame from tuples of key values followed by a geometry."""
    return spark.createDataFrame(list(rows), f"{keys}, geometry {GEOMETRY_TYPE}")


def random_triangle(rng, span, x=0, y=0):
    """Generate a triangle on a small grid, making shared vertices, overlapping edges and coincident crossings likely."""
    while True:
        ax, ay, bx, by, cx, cy = (rng.randint(0, span) for _ in range(6))
        if (bx - ax) * (cy - ay) != (by - ay) * (cx - ax):
            return [[ring(x + ax, y + ay, x + bx, y + by, x + cx, y + cy)]]


def near_duplicate_rings(count, n_vertices=500, redrawn=False, seed=0):
    """Generate copies of a jagged closed ring of complex points, jittered per ring, or per vertex if ``redrawn``."""
    rng = np.random.default_rng(seed)
    base_ring = (
        4e5
        + 3e5j
        + rng.uniform(900, 1100, n_vertices)
        * np.exp(2j * np.pi * np.arange(n_vertices) / n_vertices)
    )
    copies = base_ring + rng.uniform(
        -1, 1, (count, n_vertices if redrawn else 1, 2)
    ) @ [1, 1j]
    return np.hstack([copies, copies[:, :1]])


def as_geometries(rings):
    return [
        [[[(point.real, point.imag) for point in points]]] for points in rings.tolist()
    ]


def create_files_df(spark, *contents):
    rows = [
        (file_id, f"https://files.example/{file_id}", content)
        for file_id, content in enumerate(contents, 1)
    ]
    return spark.createDataFrame(rows, "file_id bigint, url string, content binary")


def build_zip(members, compression=zipfile.ZIP_STORED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet from lists of row dicts. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        schema = to_arrow_schema(
            StructType.fromDDL(", ".join(map(" ".join, columns.items())))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema), table_path(folder, name)
        )
    return str(folder)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
