"""Filter URLs with allow and block lists, using only built-in functions and without joining or shuffling the pages.

A URL's candidate keys are its host suffixes concatenated with its path prefixes, at the lengths that occur in the
rules. Bloom filter cascades built over all pages' keys determine exactly which keys match a rule, and which of those
rules block.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.llm.bloom_cascade import build_cascade, allow_lambda_subqueries
from demarc.llm.tables import read_pages
from demarc.workspace import ScratchTables, save_with_metrics, scratch_table

RULES_PER_PASS = 4_000_000
# Once a scan's filters reach this size (about 25 million rules), materialize the pages and start a new scan.
FILTER_BYTES_PER_SCAN = 32 << 20

# Default crawl policy, as (verdict, host, path prefix).
DEFAULT_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Hostname keywords that indicate adult, gambling, pharmacy, advertising and abusive sites.
BLOCKED_HOST_WORDS = tuple(
    "adult porn xxx casino bets betting poker pills ads spam malware phishing".split()
)

_BEST_RULE_TYPE = "struct<length:int,host_length:int,key:string,blocks:boolean>"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of rules with ``verdict``, ``host`` and ``path`` columns."""
    rule_expr = F.explode(
        F.from_json(F.lit(json.dumps(list(rules))), "array<array<string>>")
    ).alias("rule")
    return (
        spark.range(1, numPartitions=1)
        .select(rule_expr)
        .selectExpr("rule[0] verdict", "rule[1] host", "rule[2] path")
    )


def find_hosts_with_words(
    pages: DataFrame, words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Build a block list of the distinct hosts that contain any of ``words`` when split on dots and hyphens."""
    hosts = _parse_urls(pages).select("host")
    return hosts.where(
        F.arrays_overlap(F.split("host", "[.-]"), F.lit(list(words)))
    ).distinct()


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` (the matching rule or null) and ``verdict`` (allow or block).

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest rule wins; ties go to the longer host, then to the blocking rule. A page that matches no
    rule is blocked if its host or a parent domain is a ``host`` in ``blocked_hosts``.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Rules without a host are ignored,
    and a null rule path matches every path. Rows are classified independently, other columns are preserved, and empty
    input produces empty output. Lists can be any size: building the filters takes one URL-only pass for every
    ``rules_per_pass`` rules.
    """
    matched = _with_best_rule(_parse_urls(pages), rules, "ruled", rules_per_pass)
    block_flags = [F.col("ruled.blocks")]
    if blocked_hosts is not None:
        host_rules = blocked_hosts.selectExpr(
            "'block' AS verdict", "host", "'' AS path"
        )
        matched = _with_best_rule(matched, host_rules, "listed", rules_per_pass)
        block_flags.append(F.col("listed.blocks"))
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("ruled.key"),
        "verdict": F.when(F.coalesce(*block_flags), "block").otherwise("allow"),
    }
    passthrough_cols = {
        name: F.col("row")[name]
        for name in pages.columns
        if name.lower() not in added_cols
    }
    return matched.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | added_cols).items()
        )
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    policy: str | None = None,
    block_list: str | None = None,
) -> DataFrame:
    """Classify every page by the crawl policy, falling back to a host block list when no rule matches.

    ``policy`` is the path to a Parquet table of ``verdict``, ``host`` and ``path`` that replaces the default rules.
    ``block_list`` is the path to a table with a ``host`` column. By default, hosts containing one of
    ``BLOCKED_HOST_WORDS`` are blocked.
    """
    pages = read_pages(spark, data_dir).select("page_id", "url")
    rules = (
        spark.read.parquet(policy)
        if policy
        else create_rule_table(spark, DEFAULT_RULES)
    )
    blocked_hosts = (
        spark.read.parquet(block_list) if block_list else find_hosts_with_words(pages)
    )
    return classify_urls(pages, rules, blocked_hosts).drop("url")


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return pages.select(
        F.struct("*").alias("row"), _lower_ascii(host).alias("host"), path.alias("path")
    )


def _with_best_rule(
    urls: DataFrame, rules: DataFrame, name: str, rules_per_pass: int
) -> DataFrame:
    rules = rules.select(
        _lower_ascii("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    rules = rules.where(
        "host <> '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    ).selectExpr(
        "concat(host, path) AS key",
        "size(split(host, '[.]')) AS n_labels",
        "length(path) AS n_chars",
        "verdict",
    )
    urls = urls.withColumn(name, F.lit(None).cast(_BEST_RULE_TYPE))
    with ScratchTables() as scratch:
        rules, metrics = save_with_metrics(rules, scratch.table, n_rules="count(*)")
        n_passes, scan_filter_bytes = ceil(metrics["n_rules"] / rules_per_pass), 0
        for pass_index in range(n_passes):
            if scan_filter_bytes >= FILTER_BYTES_PER_SCAN:
                urls, scan_filter_bytes = scratch_table(urls), 0
            best_rule, n_bytes = _match_best_rule(
                urls, rules.where(f"pmod(xxhash64(key), {n_passes}) = {pass_index}")
            )
            with allow_lambda_subqueries(urls.sparkSession):
                urls, scan_filter_bytes = (
                    urls.withColumn(name, F.greatest(name, best_rule)),
                    scan_filter_bytes + n_bytes,
                )
    return urls


def _match_best_rule(urls: DataFrame, rules: DataFrame) -> tuple[Column, int]:
    """Return an expression for each URL's best matching rule (null if none), and its Bloom filters' size in bytes."""
    lengths_json, all_block = rules.selectExpr(
        "to_json(collect_set(array(n_labels, n_chars)))", "every(verdict <=> 'block')"
    ).first()

    def build_candidate(lengths: Column) -> Column:
        host = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -lengths[0]
        )
        key = F.concat(host, F.left("path", lengths[1]))
        return F.struct(
            F.length(key).alias("length"),
            F.length(host).alias("host_length"),
            key.alias("key"),
        )

    candidates = F.transform(
        F.from_json(F.lit(lengths_json), "array<array<int>>"), build_candidate
    )
    rule_filter = build_cascade(rules, urls.select(F.inline(candidates)))
    matches = F.filter(
        candidates, lambda candidate: rule_filter.contains(candidate["key"])
    )
    if all_block:
        return (
            F.array_max(
                F.transform(matches, lambda rule: rule.withField("blocks", F.lit(True)))
            ),
            rule_filter.n_bytes,
        )
    block_filter = build_cascade(rules.where("verdict = 'block'"), rules)
    classified = F.transform(
        matches,
        lambda rule: rule.withField("blocks", block_filter.contains(rule["key"])),
    )
    return F.array_max(classified), rule_filter.n_bytes + block_filter.n_bytes
