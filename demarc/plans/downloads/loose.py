"""Load downloads stored as plain files in a folder."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.folders import escape_glob
from demarc.operators.columns import MissingColumnError
from demarc.operators.joins import lookup_join, union_by_name
from demarc.plans import conventions
from demarc.plans.downloads import loading
from demarc.sinks.store import Store
from demarc.sources.delimited import read_delimited
from demarc.sources.tables import pack_small_files, read_files, read_named_files
from demarc.workspace import checkpoint, run_concurrently

_FILE_NAME = "substring_index(url, '/', -1) AS file_name"


def load_download_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    layer: str = conventions.LAYER_NAME,
    sheet: str = conventions.DIRECTORY_SHEET,
) -> DataFrame:
    """Load a folder of .xlsx, .csv and .zip files into their tables, and report each file's load status.

    A register file is assigned the first register kind whose headers it contains. Files may be of any size.
    """
    # This listing only supplies names and sizes; reading as text avoids copying the files.
    store = Store(spark, output_dir)
    files = read_files(spark, escape_glob(str(folder)), are_text=True)

    def read_by_suffix(suffix: str) -> DataFrame:
        return read_files(
            spark,
            escape_glob(str(folder)),
            names=f"*{suffix}",
            are_text=suffix == ".csv",
        )

    # Use shuffle joins for the per-file tables: broadcasting would collect them again for each of the many joins.
    with pack_small_files(spark):
        directory, features, registers, file_metadata = run_concurrently(
            spark,
            lambda: loading.load_directory(read_by_suffix(".xlsx"), sheet),
            lambda: loading.load_features(read_by_suffix(".zip"), layer),
            lambda: _parse_with_inferred_kind(read_by_suffix(".csv")),
            lambda: checkpoint(files.selectExpr("file_id", _FILE_NAME, "n_bytes")).hint(
                "shuffle_hash"
            ),
        )
    tables = {
        kind: loading.accepted_records(registers, kind)
        for kind in conventions.REGISTER_HEADERS
    }
    tables |= {"postal_directory": directory.rows, "boundary_layer": features.rows}
    rejected = loading.rejected_records(registers)
    quarantined = union_by_name(
        directory.findings["quarantined_workbooks"],
        features.findings["quarantined_archives"],
        rejected.where("record_no IS NULL"),
    )

    # Spark lists empty files but does not read them.
    file_names = [(unquote(uri.rpartition("/")[2]),) for uri in files.inputFiles()]
    report = lookup_join(
        spark.createDataFrame(file_names, "file_name string"),
        file_metadata,
        "file_name",
    )
    for lookup in (
        quarantined.select("file_id", "reason", "detail"),
        registers.select("file_id", "register_kind").distinct(),
        union_by_name(*(rows.select("file_id") for rows in tables.values()))
        .groupBy("file_id")
        .count(),
    ):
        report = lookup_join(report, lookup, "file_id")
    kind_expr = "CASE WHEN file_name LIKE '%.xlsx' THEN 'postal' WHEN file_name LIKE '%.zip' THEN 'boundaries' END"
    report = report.withColumn(
        "kind", F.coalesce(F.expr(kind_expr), "register_kind")
    ).fillna(0, ["n_bytes", "count"])
    reason_expr = "CASE WHEN n_bytes = 0 THEN 'empty' WHEN kind IS NULL THEN 'unknown_type' ELSE reason END"
    report = checkpoint(report.withColumn("reason", F.expr(reason_expr)))

    tables["rejected_records"] = rejected.where("record_no IS NOT NULL").drop("url")
    tables["malformed_shapes"] = features.findings["malformed_shapes"]
    store.write_all(
        **{
            table: lookup_join(rows, file_metadata, "file_id").drop(
                "file_id", "n_bytes"
            )
            for table, rows in tables.items()
        },
        quarantined_files=report.where("reason IS NOT NULL").select(
            "file_name", "reason", "detail"
        ),
    )
    return report.selectExpr(
        "file_name",
        "n_bytes",
        "if(reason IS NULL, kind, null) AS loaded_as",
        "count AS n_rows",
    )


def load_locality_file(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the locality register from a single text file of any size, read in parallel."""
    headers = conventions.REGISTER_HEADERS["localities"]
    records, invalid_files = read_delimited(
        spark, [escape_glob(str(path))], list(headers)
    )
    if (failure := invalid_files.first()) and failure.status == "unreadable":
        raise ValueError(f"{path} is not UTF-8 text.")
    if failure or spark.read.text(escape_glob(str(path))).isEmpty():
        raise MissingColumnError(
            f"{path} lacks a header line with all of {list(headers)}, or its footer."
        )
    columns = (
        f"fields[{index}] AS {name}" for index, name in enumerate(headers.values())
    )
    return Store(spark, output_dir).write_all(
        localities=records.where("NOT is_rejected").selectExpr("record_no", *columns),
        quarantined_localities=records.where("is_rejected").selectExpr(
            "'surplus_fields' reason", "record_no", "line"
        ),
    )


def load_layer_file(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    layer: str | None = None,
) -> DataFrame:
    """Publish the municipality polygons from a single zipped shapefile of any size, decoded in parallel.

    Shapefile layers are limited to 2 GiB, so a large country is split across several. Unless ``layer`` is given, all
    layers are read in archive order, with records numbered consecutively. An invalid archive raises ``ValueError``.
    """
    rows, findings = loading.load_features(
        read_named_files(spark, escape_glob(str(path))), layer
    )
    if failure := findings.pop("quarantined_archives").first():
        raise ValueError(
            f"{path} is no usable layer archive ({failure.reason}): {failure.detail}"
        )
    features = loading.with_shape_counts(rows).drop("file_id")
    return (
        Store(spark, output_dir)
        .write_all(boundary_layer=features, **findings)
        .drop("crs")
    )


def _parse_with_inferred_kind(files: DataFrame) -> DataFrame:
    """Run ``parse_registers``, inferring ``register_kind``. Only a kind with matching headers yields records."""
    kinds = F.posexplode(F.lit(list(conventions.REGISTER_HEADERS))).alias(
        "kind_no", "register_kind"
    )
    parsed = checkpoint(
        loading.parse_registers(
            files.select("file_id", "url", "content", "location", kinds)
        )
    )
    inferred_kinds = parsed.groupBy("file_id").agg(
        F.expr("min((status <> 'ok', kind_no)).kind_no AS kind_no")
    )
    return lookup_join(
        parsed,
        checkpoint(inferred_kinds).hint("shuffle_hash"),
        ["file_id", "kind_no"],
        "left_semi",
    )
