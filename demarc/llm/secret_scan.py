"""Incrementally scan all file versions for secrets, processing each distinct text once per rule version.

A blob is a text content-addressed by its SHA-256. The ledger caches which rule versions have scanned each blob and
their findings, storing only offsets and never the secrets. Each run scans the uncached (blob, rule version) pairs,
appends them in one atomic batch, and joins the findings back to every path. A partial run leaves the ledger unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.llm.spans import Rule, build_span_report
from demarc.llm.tables import read_documents
from demarc.llm.text import slice_batches, sanitised_text
from demarc.operators.joins import broadcast_if_small, lookup_join, total_bytes_expr
from demarc.sinks.store import Store
from demarc.workspace import ScratchTables, save_with_metrics, scratch_table

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

BASE_RULES = (
    Rule("assign", _ASSIGNMENT + "{6,}", skip=_ASSIGNMENT + "+"),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of PEM private keys, JSON Web Tokens, passwords in URLs, and GitHub and Slack tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("web_token", r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", skip=r"eyJ[\w-]*"),
    Rule("url_password", r"://[\w.%+-]+:[\w.%+!$*~-]+@"),
    Rule("service_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + FORMAT_RULES

_FINDING_FIELDS = {
    "rule_version": pa.string(),
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_SCANS_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version:string,kind:string,start:long,end:long>>"
)
_SCAN_BYTES = 1 << 22


def rule_version(rule: Rule) -> str:
    """Return a version identifier that changes whenever the rule's kind or patterns change."""
    return f"{rule.kind}-{hashlib.sha256(repr((rule.pattern, rule.skip)).encode()).hexdigest()[:16]}"


class ScanCache:
    """Ledger of scan results in ``folder``, by default a new one in the shared folder. Assumes a single writer."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._store = Store(spark, folder)

    def read(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the ``rule_versions`` applied and their ``findings``."""
        return self._store.spark.read.schema(_SCANS_SCHEMA).parquet(
            *self._store.versions("scans")
        )

    def append(self, scans_df: DataFrame) -> None:
        self._store.write("scans", scans_df)


def scan_versions(
    versions_df: DataFrame,
    keys: Sequence[str],
    cache: ScanCache,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each row's ``keys``, such as path and revision, and the ``spans`` that ``rules`` match in its ``text``.

    A null text is treated as empty and has no spans. Keys may be null or duplicated; each row still gets the spans
    of its own text. Other columns are ignored, as are cached findings from rules that are not in ``rules``.
    """
    rules_by_version = {rule_version(rule): rule for rule in rules}
    active_versions = F.lit(list(rules_by_version)).cast("array<string>")
    hashed_df = versions_df.select(
        F.struct(*keys).alias("keys"),
        F.xxhash64(*keys).alias("holder"),
        F.unhex(F.sha2(sanitised_text(), 256)).alias("blob"),
        sanitised_text().alias("text"),
    )
    paths_df = scratch_table(hashed_df.drop("text"))

    with ScratchTables() as scratch:
        scanned_df = (
            cache.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        )
        pending_df = lookup_join(
            paths_df.groupBy("blob").agg(F.min("holder").alias("holder")),
            scanned_df,
            "blob",
        )
        pending_df = pending_df.where(
            F.isnull("seen") | (F.size(F.array_except(active_versions, "seen")) > 0)
        )
        pending_df, metrics = save_with_metrics(
            pending_df, scratch.table, n_bytes=total_bytes_expr(pending_df)
        )
        if metrics["n_bytes"]:
            # Fetch each blob's text from one representative row.
            texts_df = lookup_join(
                hashed_df,
                broadcast_if_small(pending_df, metrics["n_bytes"]),
                ["blob", "holder"],
                "inner",
            )
            cache.append(
                _scan_blobs(texts_df.select("blob", "seen", "text"), rules_by_version)
            )

    def to_span(finding: Column) -> Column:
        return finding.dropFields("rule_version")

    active_findings = F.filter(
        "findings",
        lambda finding: F.array_contains(active_versions, finding["rule_version"]),
    )
    spans_df = (
        cache.read()
        .select("blob", F.transform(active_findings, to_span).alias("spans"))
        .where("size(spans) > 0")
    )
    spans_df = spans_df.groupBy("blob").agg(
        F.sort_array(F.flatten(F.collect_set("spans"))).alias("spans")
    )
    return lookup_join(paths_df, spans_df, "blob").select(
        "keys.*", F.coalesce("spans", F.array()).alias("spans")
    )


def secret_report(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Count and locate the secrets in every document, reusing the scan results cached in ``ledger_dir``."""
    spans_df = scan_versions(
        read_documents(spark, data_dir), ["doc_id"], ScanCache(spark, ledger_dir)
    )
    return build_span_report(
        spans_df,
        *([rule.kind for rule in rules] for rules in (BASE_RULES, FORMAT_RULES)),
    )


def _scan_blobs(blobs_df: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SCAN_BYTES):
            pending_versions = [
                [version for version in rules if version not in (seen or ())]
                for seen in batch["seen"].to_pylist()
            ]
            findings = [[] for _ in pending_versions]
            for version, rule in rules.items():
                rows = np.flatnonzero(
                    [version in versions for versions in pending_versions]
                )
                for row, match in rule.matches(batch["text"].take(rows)):
                    findings[rows[row]].append((version, rule.kind, *match.span()))
            yield pa.record_batch(
                {
                    "blob": batch["blob"],
                    "rule_versions": pa.array(pending_versions, pa.list_(pa.string())),
                    "findings": pa.array(
                        findings, pa.list_(pa.struct(_FINDING_FIELDS))
                    ),
                }
            )

    return blobs_df.mapInArrow(scan_batches, _SCANS_SCHEMA)
