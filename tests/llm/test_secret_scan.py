"""All credentials in this module are fake test data."""

import hashlib
import re
from random import Random

import pyarrow as pa

from demarc.__main__ import main
from demarc.llm.catalog import JOBS
from demarc.llm.secret_scan import BASE_RULES, ScanCache, rule_version, scan_versions
from demarc.llm.spans import Rule, build_span_report
from demarc.sinks.store import Store
from tests.llm.corpus import edge_case_documents, sample_dir, sample_rows, table
from tests.support.compare import assert_same_rows

VERSIONS = pa.schema({"path": pa.string(), "revision": pa.int64(), "text": pa.string()})
# Each entry is (kind, pattern, capture group, minimum length of that group).
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_report(doc_id, text):
    spans_by_rule = [
        [
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        for kind, pattern, group, min_length in REFERENCE_RULES
    ]
    serialized = ",".join(
        ":".join(map(str, span))
        for span in sorted(sum(spans_by_rule, []), key=lambda span: span[1])
    )
    return (
        doc_id,
        *map(len, spans_by_rule),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_rules_match_reference_regexes(spark):
    rng = Random(2)
    fragments = [
        *" =:\"'é",
        "token",
        "token=",
        "Api_Key",
        "to\u212aen",
        "\u017fecret",
        "AKIA",
        "00000000",
        "abcdef",
        "X",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=20))) for i in range(3000)] + [
        (-1, "token:token:abcdef")
    ]
    rows += edge_case_documents()
    scanned_df = scan_versions(
        table(spark, rows, clashing=["blob", "spans"]),
        ["doc_id"],
        ScanCache(spark),
        BASE_RULES,
    )
    assert_same_rows(
        build_span_report(scanned_df, ["assign", "access", "hex"], []),
        [reference_report(*row) for row in rows],
    )


def test_scans_only_uncached_blob_rule_pairs(spark, tmp_path, either_join):
    pin_rule = Rule("pin", "[0-9]{4}")
    word_rule = Rule("word", "hush")
    updated_word_rule = Rule("word", "hush+")
    history = [("a", 1, "1234"), ("a", 2, "gone"), ("b", 1, "1234"), (None, None, None)]

    def scan(rows, *rules):
        cache = ScanCache(spark, tmp_path)
        cached_rows = cache.read().collect()
        results = scan_versions(
            table(spark, rows, VERSIONS), ["path", "revision"], cache, rules
        ).collect()
        new_scans = sorted(
            row.rule_versions
            for row in cache.read().collect()
            if row not in cached_rows
        )
        return {
            row[:2]: [*map(tuple, row.spans)] for row in results if row.spans
        }, new_scans

    pin_spans = {("a", 1): [("pin", 0, 4)], ("b", 1): [("pin", 0, 4)]}
    rule_versions = [rule_version(pin_rule), rule_version(word_rule)]
    assert scan(history, pin_rule, word_rule) == (pin_spans, [rule_versions] * 3)
    history += [("c", 1, "1234"), ("a", 3, "hushh")]
    pin_spans["c", 1] = [("pin", 0, 4)]
    assert scan(history, pin_rule, word_rule) == (
        pin_spans | {("a", 3): [("word", 0, 4)]},
        [rule_versions],
    )
    assert scan(history, pin_rule, updated_word_rule) == (
        pin_spans | {("a", 3): [("word", 0, 5)]},
        [[rule_version(updated_word_rule)]] * 4,
    )
    assert scan(history, pin_rule) == (pin_spans, [])
    assert len(list(tmp_path.glob("scans/v*"))) == 3


def test_detects_known_secret_formats(spark):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nQUJD",
        "web_token": "eyJXXXXXXXXXX.eyJYYYYYYYYYY.ZZZZZZZZZZ",
        "url_password": "db://user:made-up@host.example",
        "service_token": "ghp_" + "X" * 36,
    }
    versions = table(spark, [(kind, 1, text) for kind, text in texts.items()], VERSIONS)
    scanned_df = scan_versions(versions, ["path"], ScanCache(spark))
    assert {
        row.path: [span.kind for span in row.spans] for row in scanned_df.collect()
    } == {kind: [kind] for kind in texts}


def test_cli_scans_sample_documents(spark, tmp_path):
    main(
        [
            "secret_report",
            sample_dir("sf0.01"),
            str(tmp_path),
            "--ledger-dir",
            str(tmp_path / "ledger"),
        ],
        JOBS,
    )
    docs = sample_rows("documents", "doc_id", "text", scale="sf0.01")
    assert_same_rows(
        Store(spark, tmp_path).read("secret_report"),
        [reference_report(*row) for row in docs],
    )
    assert ScanCache(spark, tmp_path / "ledger").read().count() == len(
        {text for _, text in docs}
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_versions(table(spark, []), ["doc_id"], ScanCache(spark)).collect() == []
