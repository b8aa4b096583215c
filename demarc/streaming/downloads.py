"""Streaming jobs for fetched pages, register files and boundary archives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.operators.joins import lookup_join
from demarc.plans.conventions import LAYER_NAME, REGISTER_HEADERS
from demarc.plans.downloads import loading
from demarc.sinks.journal import Journal
from demarc.sinks.store import Store
from demarc.sources.tables import read_table, stream_table
from demarc.streaming.running import run_available_now, run_available_now_stateful
from demarc.workspace import checkpoint, run_concurrently


def stream_latest_workbook_link(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each site's latest postal directory link from fetched pages, which may arrive out of order.

    A site is marked stale if its most recent fetch had no link.
    """
    store = Store(spark, output_dir)
    link_history = Journal(
        store, "workbook_link_sightings", ["url", "link"], index=["url"]
    )
    current_links = Journal(store, "current_links", ["url"])

    def upsert_links(batch_df: DataFrame, batch_id: int) -> None:
        link_history.add(batch_df, batch_id)
        summary = (
            link_history.matching(batch_df)
            .groupBy("url")
            .agg(
                F.expr(
                    "max_by(link, last_fetch) FILTER (WHERE link IS NOT NULL) AS link"
                ),
                F.expr(
                    "max(last_fetch.fetched_at) FILTER (WHERE link IS NOT NULL) AS link_fetched_at"
                ),
                F.expr("sum(n_fetches) AS n_fetches"),
                F.expr("count(link) AS n_links"),
                F.expr("max_by(link IS NULL, last_fetch) AS is_stale"),
            )
        )
        current_links.add(summary, batch_id)

    link_stats = (
        loading.find_links(
            stream_table(spark, data_dir, "landing_pages", files_per_batch)
        )
        .groupBy("url", "link")
        .agg(
            F.expr("count(*) AS n_fetches"),
            F.expr("max(struct(fetched_at, page_id)) AS last_fetch"),
        )
    )
    run_available_now_stateful(link_stats, store, "workbook_links", upsert_links)
    return current_links.read()


def stream_register_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally ingest register files into one table per register, deduplicating files by content hash."""
    store = Store(spark, output_dir)
    content_keys = ["register_kind", "sha256"]
    contents = Journal(store, "register_contents", index=content_keys)
    deliveries = Journal(store, "register_deliveries")

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        file_metadata = checkpoint(files.drop("content"))
        new_files = contents.unseen(
            file_metadata.groupBy(*content_keys).agg(F.expr("min(file_id) AS file_id")),
            batch_id,
        )
        parsed = checkpoint(
            loading.parse_registers(
                lookup_join(files, new_files.select("file_id"), "file_id", "left_semi")
            )
        )
        contents.add(
            parsed.groupBy(*content_keys, "status").agg(
                F.expr("count_if(NOT is_rejected) AS n_records")
            ),
            batch_id,
        )
        file_statuses = checkpoint(
            lookup_join(file_metadata, contents.matching(file_metadata), content_keys)
        )
        tables = {
            f"ingested_{kind}": loading.accepted_records(parsed, kind, "sha256")
            for kind in REGISTER_HEADERS
        }
        tables["rejected_register_records"] = loading.rejected_records(parsed).where(
            "record_no IS NOT NULL"
        )
        tables["unusable_register_files"] = file_statuses.where("status <> 'ok'").drop(
            "n_records"
        )
        tables[deliveries.table] = file_statuses.where("status = 'ok'").drop("status")
        run_concurrently(
            spark,
            *(
                partial(Journal(store, table).add, df, batch_id)
                for table, df in tables.items()
            ),
        )

    file_stream = stream_table(spark, data_dir, "register_files", files_per_batch)
    run_available_now(
        file_stream.withColumn("sha256", F.sha2("content", 256)),
        store,
        "register_files",
        ingest_batch,
    )
    return (
        deliveries.read()
        .groupBy(*content_keys)
        .agg(
            F.expr("count(*) AS n_copies"),
            F.expr("min(fetched_at) AS first_fetched_at"),
            F.expr("max(n_records) AS n_records"),
        )
    )


def stream_archive_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    layer: str = LAYER_NAME,
) -> DataFrame:
    """Enrich and append the polygons of incoming boundary archives, and return totals by archive and state."""
    store = Store(spark, output_dir)
    enriched = Journal(store, "arrived_boundaries")
    municipalities, directory = run_concurrently(
        spark,
        lambda: loading.load_register(
            read_table(spark, data_dir, "register_files"), "municipalities"
        ).rows,
        lambda: loading.read_linked_directory(spark, data_dir).rows,
    )

    def enrich_batch(archives: DataFrame, batch_id: int) -> None:
        features, issues = loading.load_features(archives, layer)
        run_concurrently(
            spark,
            lambda: enriched.add(
                loading.enrich_loaded(features, municipalities, directory), batch_id
            ),
            lambda: Journal(store, "unusable_arrived_archives").add(
                issues["quarantined_archives"], batch_id
            ),
            lambda: Journal(store, "malformed_arrived_shapes").add(
                issues["malformed_shapes"], batch_id
            ),
        )

    run_available_now(
        stream_table(spark, data_dir, "boundary_archives", files_per_batch),
        store,
        "boundary_archives",
        enrich_batch,
    )
    return (
        enriched.read()
        .groupBy("file_id", "state", "record_no", "area")
        .count()
        .groupBy("file_id", "state")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(*) AS n_features"),
            F.expr("sum(area) AS area"),
        )
    )
