"""Load stored downloads into clean tables, quarantining invalid input with a reason."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions import shapes
from demarc.functions.pages import first_line_containing, extract_last_link, decode_utf8
from demarc.operators.joins import flag_duplicate_keys, lookup_join
from demarc.operators.ordering import sort_rows
from demarc.plans import conventions
from demarc.plans.boundaries.enrichment import ATTRIBUTES, enrich_features
from demarc.plans.registers.cleaning import clean_directory
from demarc.plans.registers.postal_codes import DISTRICT, link_districts
from demarc.sinks.store import Store
from demarc.sources.archives import expand_archives
from demarc.sources.delimited import parse_files
from demarc.sources.layers import read_layer
from demarc.sources.tables import read_table
from demarc.sources.workbooks import read_cells, read_sheet
from demarc.workspace import checkpoint, run_concurrently, repartition_small_scan


class LoadResult(NamedTuple):
    """Clean rows, plus the related quarantine tables and reports keyed by table name."""

    rows: DataFrame
    findings: dict[str, DataFrame]


def find_links(pages: DataFrame) -> DataFrame:
    """Replace each page's ``body`` with the extracted workbook ``link`` and a ``status`` explaining any missing link."""
    with_text = pages.withColumn("text", decode_utf8(F.col("body")))
    with_line = with_text.withColumn(
        "line", first_line_containing(F.col("text"), conventions.LINK_MARKER)
    )
    with_link = with_line.withColumn(
        "link", extract_last_link(F.col("line"), conventions.LINK_SUFFIX)
    )
    status_expr = """CASE WHEN text IS NULL THEN 'unreadable' WHEN line IS NULL THEN 'no_marker'
                     WHEN link IS NULL THEN 'no_link' ELSE 'found' END"""
    return with_link.withColumn("status", F.expr(status_expr)).drop(
        "body", "text", "line"
    )


def load_directory(workbooks: DataFrame, sheet: int | str) -> LoadResult:
    """Load the postal directory from one sheet of each workbook, selected by index or name."""
    rows, quarantined = read_sheet(
        repartition_small_scan(workbooks, "file_id"),
        list(conventions.DIRECTORY_HEADERS),
        sheet,
    )
    directory = clean_directory(
        rows.withColumnsRenamed(conventions.DIRECTORY_HEADERS), "file_id", "row_no"
    )
    return LoadResult(directory, {"quarantined_workbooks": quarantined})


def load_linked_directory(pages: DataFrame, workbooks: DataFrame) -> LoadResult:
    """Load the postal directory from the first sheet of each workbook linked from a landing page."""
    links = checkpoint(find_links(pages).select("page_id", "url", "status", "link"))
    linked = lookup_join(
        workbooks,
        links.selectExpr("link AS url").distinct(),
        "url",
        "left_semi",
        nulls_match=False,
    )
    stored_urls = workbooks.selectExpr("url AS link").distinct()
    unresolved = lookup_join(
        links, stored_urls, "link", "left_anti", nulls_match=False
    ).replace("found", "not_stored", "status")
    directory, findings = load_directory(linked, 0)
    return LoadResult(directory, findings | {"unresolved_pages": unresolved})


def parse_registers(files: DataFrame) -> DataFrame:
    """Run ``parse_files`` with the required headers for each file's ``register_kind``."""
    headers_by_kind = conventions.REGISTER_HEADERS
    required = F.create_map(
        *(
            F.lit(value)
            for kind, headers in headers_by_kind.items()
            for value in (kind, list(headers))
        )
    )
    parsed = parse_files(files, F.try_element_at(required, F.col("register_kind")))
    status = F.when(
        F.col("register_kind").isin(*headers_by_kind), F.col("status")
    ).otherwise("unknown_kind")
    return parsed.withColumn("status", status)


def accepted_records(
    parsed: DataFrame, kind: str, source: str = "file_id"
) -> DataFrame:
    """Return the accepted records of one register kind, with their fields as named columns."""
    columns = (
        f"fields[{index}] AS {name}"
        for index, name in enumerate(conventions.REGISTER_HEADERS[kind].values())
    )
    return parsed.where(f"register_kind = '{kind}' AND NOT is_rejected").selectExpr(
        source, "record_no", *columns
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return rejected records and invalid files. File-level failures have a null ``record_no``."""
    return parsed.where("status <> 'ok' OR is_rejected").selectExpr(
        "file_id",
        "url",
        "register_kind",
        "if(is_rejected, 'surplus_fields', status) AS reason",
        "record_no",
        "line",
    )


def load_register(files: DataFrame, kind: str) -> LoadResult:
    """Load the records from all register files of the given kind."""
    parsed = checkpoint(
        parse_registers(files.where(F.col("register_kind") == kind).drop("fetched_at"))
    )
    return LoadResult(
        accepted_records(parsed, kind),
        {f"quarantined_{kind}": rejected_records(parsed)},
    )


def load_features(
    archives: DataFrame, layer: str | None = conventions.LAYER_NAME
) -> LoadResult:
    """Load the municipality polygons from all archives. Malformed records are reported and kept without geometry."""
    rows, quarantined = read_layer(
        repartition_small_scan(archives, "file_id"),
        layer,
        list(conventions.LAYER_FIELDS),
    )
    findings = {
        "quarantined_archives": quarantined,
        "malformed_shapes": rows.where("is_malformed").selectExpr(
            "file_id", "record_no", "'malformed_ring' AS reason"
        ),
        "doubtful_coordinate_systems": find_crs_issues(rows),
    }
    return LoadResult(
        rows.drop("is_malformed").withColumnsRenamed(conventions.LAYER_FIELDS), findings
    )


def with_shape_counts(features: DataFrame) -> DataFrame:
    """Project ``load_features`` rows to the published schema, adding part, hole and vertex counts."""
    return features.select(
        "file_id",
        "record_no",
        "municipality_code",
        "municipality",
        shapes.n_parts().alias("n_parts"),
        shapes.n_holes().alias("n_holes"),
        shapes.n_vertices().alias("n_vertices"),
        "area",
        "geometry",
        "crs",
    )


def find_crs_issues(features: DataFrame) -> DataFrame:
    """Report ``missing`` or ``mixed`` coordinate reference systems, with archive and feature counts for each."""
    crs_counts = features.groupBy("crs").agg(
        F.expr("count(DISTINCT file_id) n_archives"), F.expr("count(*) n_features")
    )
    is_mixed = crs_counts.agg(F.count("crs") > 1).scalar()
    finding = F.when(F.isnull("crs"), "missing").when(is_mixed, "mixed")
    return crs_counts.withColumn("finding", finding).where("finding IS NOT NULL")


def enrich_loaded(
    features: DataFrame, municipalities: DataFrame, directory: DataFrame
) -> DataFrame:
    enriched = enrich_features(features, municipalities, directory)
    return enriched.select(
        "file_id", "record_no", *ATTRIBUTES, "area", "geometry", "crs"
    )


def workbook_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the link to the postal directory on every stored landing page."""
    return find_links(read_table(spark, data_dir, "landing_pages")).select(
        "page_id", "url", "status", "link"
    )


def workbook_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every cell of every stored workbook as text, with its column header."""
    cells, unreadable = read_cells(
        repartition_small_scan(
            read_table(spark, data_dir, "postal_workbooks"), "file_id"
        )
    )
    Store(spark, output_dir).write("unreadable_workbooks", unreadable)
    return cells


def archive_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the extracted members of all stored archives in numbered chunks, and list their sizes and checksums."""
    chunks, unreadable = expand_archives(
        repartition_small_scan(
            read_table(spark, data_dir, "boundary_archives"), "file_id"
        )
    )
    return Store(spark, output_dir).write_all(
        archive_members=chunks.where("sha256 IS NOT NULL").drop("chunk_no", "content"),
        archive_member_chunks=chunks.select(
            "file_id", "member_no", "chunk_no", "content"
        ),
        unreadable_archives=unreadable,
    )


def register_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each register file's headers, and count its accepted records, rejected records and null codes."""
    parsed = parse_registers(read_table(spark, data_dir, "register_files"))
    predicates = {
        "n_records": "NOT is_rejected",
        "n_rejected": "is_rejected",
        "n_null_codes": "NOT is_rejected AND fields[0] IS NULL",
    }
    return parsed.groupBy("file_id", "register_kind", "status").agg(
        *(
            F.expr(f"if(status = 'ok', count_if({predicate}), null) AS {name}")
            for name, predicate in predicates.items()
        )
    )


def municipality_register_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish municipality codes, names and postal codes from the stored register files."""
    rows, findings = load_register(
        read_table(spark, data_dir, "register_files"), "municipalities"
    )
    return Store(spark, output_dir).write_all(
        municipalities=sort_rows(rows, "municipality_code"), **findings
    )


def district_register_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish district codes, names and provinces from the stored register files."""
    rows, findings = load_register(
        read_table(spark, data_dir, "register_files"), "districts"
    )
    return Store(spark, output_dir).write_all(
        districts=sort_rows(rows, DISTRICT), **findings
    )


def district_postal_codes_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the district-to-postal-code mapping from the stored files, and report duplicate postal codes."""
    files = read_table(spark, data_dir, "register_files")
    localities, districts = run_concurrently(
        spark,
        lambda: load_register(files, "localities"),
        lambda: load_register(files, "districts"),
    )
    mapping = checkpoint(link_districts(localities.rows, districts.rows))
    flagged = flag_duplicate_keys(mapping, ["postal_code"], "is_shared")
    return Store(spark, output_dir).write_all(
        district_postal_codes=sort_rows(flagged, DISTRICT, "postal_code"),
        shared_postal_codes=sort_rows(
            flagged.where("is_shared").drop("is_shared"), "postal_code"
        ),
        **localities.findings,
        **districts.findings,
    )


def postal_directory_from_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the addressable postal codes in the workbooks linked from the landing pages."""
    rows, findings = read_linked_directory(spark, data_dir)
    return Store(spark, output_dir).write_all(
        postal_directory=sort_rows(rows, "country", "postal_code"), **findings
    )


def postal_directory_from_named_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet: str = conventions.DIRECTORY_SHEET,
) -> DataFrame:
    """Publish the addressable postal codes on the named sheet of every stored workbook, linked or not."""
    rows, findings = load_directory(
        read_table(spark, data_dir, "postal_workbooks"), sheet
    )
    return Store(spark, output_dir).write_all(
        postal_directory=sort_rows(rows, "postal_code"), **findings
    )


def boundary_layer_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer: str = conventions.LAYER_NAME,
) -> DataFrame:
    """Publish the municipality polygons from all stored archives as one table, with their CRS."""
    rows, findings = load_features(
        read_table(spark, data_dir, "boundary_archives"), layer
    )
    return (
        Store(spark, output_dir)
        .write_all(boundary_layer=with_shape_counts(rows), **findings)
        .drop("crs")
    )


def enriched_boundaries_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer: str = conventions.LAYER_NAME,
) -> DataFrame:
    """Publish every polygon in the stored archives, enriched with postal code, city, state and country."""
    features, municipalities, directory = run_concurrently(
        spark,
        lambda: load_features(read_table(spark, data_dir, "boundary_archives"), layer),
        lambda: load_register(
            read_table(spark, data_dir, "register_files"), "municipalities"
        ),
        lambda: read_linked_directory(spark, data_dir),
    )
    enriched = sort_rows(
        enrich_loaded(features.rows, municipalities.rows, directory.rows),
        "country",
        "postal_code",
    )
    findings = features.findings | municipalities.findings | directory.findings
    return (
        Store(spark, output_dir)
        .write_all(enriched_boundaries=enriched, **findings)
        .drop("crs")
    )


def read_linked_directory(spark: SparkSession, data_dir: str) -> LoadResult:
    pages, workbooks = (
        read_table(spark, data_dir, table)
        for table in ("landing_pages", "postal_workbooks")
    )
    return load_linked_directory(pages, workbooks)
