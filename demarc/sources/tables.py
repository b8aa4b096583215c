"""Schemas and readers for the input tables."""

from __future__ import annotations

from contextlib import AbstractContextManager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.folders import Folder, find_empty_files, escape_glob
from demarc.functions.shapes import GEOMETRY_TYPE
from demarc.operators.columns import cast_codes_to_string, select_required
from demarc.operators.joins import union_by_name
from demarc.sources.pieces import can_hold_pieces, copy_in_pieces
from demarc.sources.ranges import has_ranged_reads
from demarc.workspace import cap_size_setting

WHOLE_FILE_BYTES = 32 << 20
# Opening a file takes about as long as decoding this many bytes.
_OPEN_COST_BYTES = 32 << 10

_STORED_FILE_SCHEMA = {
    "file_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp",
    "content": "binary",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "landing_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp",
        "body": "binary",
    },
    "postal_workbooks": _STORED_FILE_SCHEMA,
    "register_files": _STORED_FILE_SCHEMA | {"register_kind": "string"},
    "boundary_archives": _STORED_FILE_SCHEMA,
    "postal_rows": dict.fromkeys(
        ["plz", "ort", "bundesland", "adressierbar"], "string"
    ),
    "municipality_rows": dict.fromkeys(
        ["municipality_code", "municipality_name", "postal_code_of_the_municipal"],
        "string",
    ),
    "district_rows": dict.fromkeys(
        ["pol_district_code", "political_district", "federal_province"], "string"
    ),
    "locality_rows": dict.fromkeys(
        ["gemeindekennziffer", "gemeindename", "ortschaftsname", "postleitzahl"],
        "string",
    ),
    "boundary_features": {
        "feature_id": "bigint",
        "g_id": "string",
        "g_name": "string",
        "geometry": GEOMETRY_TYPE,
    },
    "boundary_revisions": {
        "revision_id": "bigint",
        "g_id": "string",
        "g_name": "string",
        "valid_from": "timestamp",
        "received_at": "timestamp",
        "geometry": GEOMETRY_TYPE,
    },
    "municipality_changes": {
        "change_id": "bigint",
        "municipality_code": "string",
        "change_type": "string",
        "municipality_name": "string",
        "postal_code": "string",
        "successor_code": "string",
        "effective_at": "timestamp",
        "received_at": "timestamp",
    },
    "address_points": {
        "address_id": "bigint",
        "x": "double",
        "y": "double",
        "postal_code": "string",
        "recorded_at": "timestamp",
    },
}


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's declared columns, casting numeric codes to strings. A missing column raises an error.

    Workbooks, archives and registers may also be supplied as standalone files in the folders ``postal_workbooks``,
    ``boundary_archives`` and ``register_files/<register_kind>``.
    """
    schema, folder = SCHEMAS[table], Folder(spark, str(data_dir))
    if (
        "content" in schema
        and not folder.glob(f"{table}.parquet")
        and folder.glob(table)
    ):
        df = read_files(
            spark,
            f"{escape_glob(folder.path)}/{table}",
            nested=True,
            are_text="register_kind" in schema,
        )
        df = df.withColumn("register_kind", F.expr("split_part(url, '/', -2)"))
        schema = schema | {"location": "string"}
    else:
        df = spark.read.parquet(table_path(data_dir, table))
    df = select_required(df, list(schema), source=table)
    return cast_codes_to_string(
        df, [column for column, dtype in schema.items() if dtype == "string"]
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly arriving files using its declared schema."""
    reader = spark.readStream.schema(
        ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source treats a plain path as a folder, whereas a glob can also match a single file.
    return reader.parquet(
        f"{escape_glob(str(data_dir).rstrip('/'))}/{{{table}.parquet}}"
    )


def read_files(
    spark: SparkSession,
    *paths: str,
    names: str = "*",
    nested: bool = False,
    are_text: bool = False,
) -> DataFrame:
    """Read standalone files into the stored-file schema, plus ``n_bytes``. ``file_id`` is a hash of the path.

    Only files matching the glob ``names`` are read, recursively if ``nested``. Empty files are skipped.

    Large files are not loaded: they get a ``location`` instead of ``content``, and readers fetch them incrementally.
    Spark splits text files itself. Other files need ranged reads; if their file system lacks them, they are first
    copied to the shared folder in parallel. If the shared folder lacks them too, files are loaded whole up to Spark's
    size limit, and larger ones have neither content nor location.
    """
    read_options = {"pathGlobFilter": names, "recursiveFileLookup": nested}
    files = spark.read.load(list(paths), "binaryFile", **read_options)
    max_bytes = int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    location = F.expr("string(null)")
    if are_text or all(
        map(
            has_ranged_reads,
            {urlsplit(uri)[:2]: uri for uri in files.inputFiles()}.values(),
        )
    ):
        max_bytes = min(max_bytes, WHOLE_FILE_BYTES)
        location = F.col("_metadata.file_path")
    elif can_hold_pieces(spark):
        max_bytes = min(max_bytes, WHOLE_FILE_BYTES)
        if not files.where(f"length > {max_bytes}").isEmpty():
            location = copy_in_pieces(spark, list(paths), max_bytes, **read_options)
    metadata = (
        "xxhash64(path) AS file_id",
        "path AS url",
        "modificationTime AS fetched_at",
        "length AS n_bytes",
    )
    loaded = files.where(f"length <= {max_bytes}").selectExpr(
        *metadata, "content", "string(null) AS location"
    )
    return loaded.union(
        files.where(f"length > {max_bytes}").select(
            *map(F.expr, [*metadata, "binary(null)"]), location
        )
    )


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the file open cost within a ``with`` block, so that scans pack files into partitions by actual size.

    By default Spark adds 4 MiB per file, so a folder of small files gets one task per 32 files. Data persisted from
    such a scan keeps those partitions, and each one adds driver overhead on every later pass.
    """
    return cap_size_setting(spark, "spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)


def read_named_files(
    spark: SparkSession, pattern: str, are_text: bool = False
) -> DataFrame:
    """Read a few explicitly requested files like ``read_files``, but also return a row for each empty file."""
    files = read_files(spark, pattern, are_text=are_text)
    if not (empty_files := find_empty_files(spark, pattern)):
        return files
    urls = spark.range(1).select(F.explode(F.lit(empty_files)).alias("url"))
    return union_by_name(
        files,
        urls.selectExpr("xxhash64(url) AS file_id", "url", "binary('') AS content"),
    )
