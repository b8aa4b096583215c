"""Streaming jobs for municipality changes and locality rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.functions.codes import district_code
from demarc.operators.joins import lookup_join
from demarc.plans.changes.register import CODE_COLUMN, change_struct, rejection_reason
from demarc.plans.registers.cleaning import clean_localities, read_directory
from demarc.plans.registers.postal_codes import explode_postal_codes
from demarc.sinks.journal import Journal
from demarc.sinks.store import Store
from demarc.sources.tables import stream_table
from demarc.streaming.running import run_available_now_stateful
from demarc.workspace import run_concurrently


def stream_municipality_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest record for each changed municipality, enriched with the state it belongs to.

    The change feed may contain late and duplicate events.
    """
    store = Store(spark, output_dir)
    current = Journal(store, "current_municipalities", [CODE_COLUMN])
    rejected = Journal(store, "refused_changes", ["change_id"])
    state_lookup = (
        read_directory(spark, data_dir)
        .groupBy("postal_code")
        .agg(F.expr("min(state) AS state"))
    )

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        fields = (
            "change_id",
            "effective_at",
            "is_active",
            "municipality",
            "postal_code",
        )
        latest_changes = batch_df.where("refused IS NULL").select(
            CODE_COLUMN, *(f"entry.{name}" for name in fields)
        )
        enriched = lookup_join(latest_changes, state_lookup, "postal_code").withColumn(
            "state", F.expr("if(is_active, state, null)")
        )
        run_concurrently(
            spark,
            lambda: current.add(enriched, batch_id),
            lambda: rejected.add(
                batch_df.where("refused IS NOT NULL").select("refused.*"), batch_id
            ),
        )

    # Each rejected change forms its own group, so a single pass over the feed populates both tables.
    changes = stream_table(
        spark, data_dir, "municipality_changes", files_per_batch
    ).withColumn("reason", rejection_reason())
    groups = changes.withColumn(
        "refused", F.expr("if(reason IS NULL, null, struct(*))")
    ).groupBy(CODE_COLUMN, "refused")
    run_available_now_stateful(
        groups.agg(F.max(change_struct()).alias("entry")),
        store,
        "municipality_changes",
        apply_changes,
    )
    return current.read()


def stream_shared_postal_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally report postal codes that span multiple districts as locality rows arrive."""
    store = Store(spark, output_dir)
    report = Journal(store, "spanning_postal_codes", ["postal_code"])
    # The aggregation state per postal code is just its set of three-character district codes, however many
    # localities use it.
    multi_district_codes = (
        explode_postal_codes(
            clean_localities(
                stream_table(spark, data_dir, "locality_rows", files_per_batch)
            )
        )
        .groupBy("postal_code")
        .agg(F.collect_set(district_code("municipality_code")).alias("districts"))
        .where("size(districts) > 1")
        .selectExpr(
            "postal_code",
            "bigint(size(districts)) AS n_districts",
            "array_min(districts) AS first_district",
            "array_max(districts) AS last_district",
        )
    )
    run_available_now_stateful(multi_district_codes, store, "locality_rows", report.add)
    return report.read()
