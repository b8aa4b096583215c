import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demarc.llm import bloom_cascade, url_filter
from demarc.llm.bloom_cascade import build_cascade, allow_lambda_subqueries
from demarc.llm.url_filter import (
    DEFAULT_RULES,
    BLOCKED_HOST_WORDS,
    classify_urls,
    create_rule_table,
    url_verdicts,
)
from tests.llm.corpus import sample_dir, sample_rows, table
from tests.support.compare import assert_same_rows

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string()})


def reference_verdict(url, rules, is_blocklisted=lambda host: False):
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(
            matching_rules,
            default=(0, 0, None, "block" if is_blocklisted(host) else "allow"),
        )[2:],
    )


def test_multilevel_bloom_cascade_is_exact_on_its_universe(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_LEVEL_BYTES", 1024)
    universe = spark.range(30_000).selectExpr("id", "string(id % 20000) AS key")
    cascade = build_cascade(universe.where("id < 500"), universe, n_probes=2)
    assert len(cascade.levels) >= 3 and cascade.levels[0].n_probes == 4
    with allow_lambda_subqueries(spark):
        matched_rows = (
            universe.where(cascade.contains(F.col("key"))).select("id").collect()
        )
    assert sorted(row.id for row in matched_rows) == [
        *range(500),
        *range(20_000, 20_500),
    ]


def test_classifies_known_url_cases(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/a?x#y",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "http://É.com/de/\nx://b.org/",
            "É.com",
            "/de/\nx://b.org/",
            "com/de/",
            "block",
        ),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://m.bad.com/", "m.bad.com", "/", None, "block"),
        ("http://bad.com/fr/", "bad.com", "/fr/", "com/fr/", "allow"),
        (
            f"://{'a.' * 50_000}com/de/",
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = table(
        spark,
        [(None, case[0]) for case in cases],
        PAGES,
        clashing=["Verdict", "row", "ruled"],
    )
    blocklist_df = spark.createDataFrame([("BAD.com",), (None,), ("",)], "host string")
    classified_df = classify_urls(
        pages, create_rule_table(spark, DEFAULT_RULES), blocklist_df
    )
    assert_same_rows(
        classified_df, [(None, url, "kept", "kept", *rest) for url, *rest in cases]
    )


@pytest.mark.parametrize(
    ("filter_bytes", "n_rewrites"), [(url_filter.FILTER_BYTES_PER_SCAN, 0), (1, 1)]
)
def test_multipass_rule_evaluation_matches_reference(
    spark, monkeypatch, filter_bytes, n_rewrites
):
    rng = Random(1)
    scratch_tables = []
    original_scratch_table = url_filter.scratch_table
    monkeypatch.setattr(
        url_filter,
        "scratch_table",
        lambda df: scratch_tables.append(original_scratch_table(df))
        or scratch_tables[-1],
    )
    monkeypatch.setattr(url_filter, "FILTER_BYTES_PER_SCAN", filter_bytes)

    def generate_host_and_path(depth):
        return ".".join(rng.choices(["a", "b", "ab"], k=depth)), "/" + "".join(
            rng.choices("xy/", k=depth)
        )

    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_host_and_path(1 + i % 3)[0],
            generate_host_and_path(i % 4)[1],
        )
        for i in range(1, 60)
    ]
    pages = [
        (i, "http://" + "".join(generate_host_and_path(1 + i % 4))) for i in range(500)
    ]
    classified_df = classify_urls(
        table(spark, pages, PAGES), create_rule_table(spark, rules), rules_per_pass=30
    )
    assert_same_rows(
        classified_df, [(*page, *reference_verdict(page[1], rules)) for page in pages]
    )
    assert len(scratch_tables) == n_rewrites


def test_million_host_blocklist_is_exact_and_not_inlined_in_plan(spark, tmp_path):
    policy_path = str(tmp_path / "policy")
    blocklist_path = str(tmp_path / "hosts")
    create_rule_table(spark, [("allow", "h0.test", "/")]).write.parquet(policy_path)
    spark.range(0, 2_000_000, 2).selectExpr(
        "'h' || id || '.test' AS host"
    ).write.parquet(blocklist_path)
    pages = spark.range(0, 2_000_000, 199).selectExpr(
        "id AS page_id", "'http://www.h' || id || '.test/' AS url"
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    classified_df = url_verdicts(spark, str(tmp_path), policy_path, blocklist_path)
    expected = [
        (n, "allow" if n % 2 or not n else "block") for n in range(0, 2_000_000, 199)
    ]
    assert_same_rows(
        classified_df.union(classified_df).select("page_id", "verdict"), 2 * expected
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert len(plan) < 50_000 and not re.search("Join|Python|Arrow", plan)


def test_classifies_sample_pages_without_joins_or_python_udfs(spark):
    def is_blocklisted(host):
        return bool(set(re.split("[.-]", host)) & set(BLOCKED_HOST_WORDS))

    classified_df = url_verdicts(spark, sample_dir("sf0.01"))
    pages = sample_rows("pages", "page_id", "url", scale="sf0.01")
    assert_same_rows(
        classified_df,
        [
            (page_id, *reference_verdict(url, DEFAULT_RULES, is_blocklisted))
            for page_id, url in pages
        ],
    )
    assert not re.search(
        "Join|Python|Arrow",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_tables(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES), create_rule_table(spark, DEFAULT_RULES)
        ).collect()
        == []
    )
    assert (
        classify_urls(table(spark, [(1, "a://b")], PAGES), create_rule_table(spark, []))
        .first()
        .verdict
        == "allow"
    )
