"""Tests for licence detection. All notices and file headers are synthetic."""

import re
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from demarc.llm.licence_terms import (
    RESTRICTIONS,
    LicencePolicy,
    family_of,
    restriction_score,
    to_postfix,
)
from demarc.llm.licences import (
    drop_restricted,
    licence_report,
    scan_licences,
    summarise_licences,
)
from tests.llm.corpus import (
    edge_case_documents,
    generate_text,
    sample_dir,
    sample_rows,
    table,
)
from tests.support.compare import assert_same_rows, collect_rows

BASIC = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
TAG = "SPDX-License-Identifier:"

# Each case is (text, expected labels, expected expression, expected score).
CASES = [
    (None, "", "", 0.0),
    ("Mit Lizenz fährt ein Apache über public roads.", "", "", 0.0),
    ("Released under the MIT License.", "mit", "mit", 0.2),
    ("# GNU General\n# Public LICENSE", "gpl", "gpl", 0.6),
    ("the GNU Lesser General Public License", "gpl,lgpl", "lgpl", 0.4),
    (
        "Licensed under CC BY-NC-SA 4.0.",
        "cc-by,cc-by-nc,cc-by-nc-sa",
        "cc-by-nc-sa",
        0.8,
    ),
    ("© Tous droits réservés.", "reserved", "reserved", 1.0),
    (
        "All rights reserved. Redistribution and use in source and binary forms",
        "bsd,reserved",
        "bsd",
        0.2,
    ),
    (
        f"All rights reserved. {generate_text(1, 80)} MIT License",
        "mit,reserved",
        "reserved AND mit",
        1.0,
    ),
    (
        "the Apache License, Version 2.0 or (at your option) the GNU GPL",
        "apache,gpl",
        "apache OR gpl",
        0.2,
    ),
    (
        "GPLv2 or later. The MIT License covers the icons.",
        "gpl,mit",
        "gpl AND mit",
        0.6,
    ),
    (
        "GPLv2 only, with the Classpath exception",
        "exception,gpl",
        "gpl WITH exception",
        0.45,
    ),
    (
        f"/* {TAG} GPL-2.0+ WITH Linux-syscall-note */ and more",
        "exception,gpl",
        "gpl WITH exception",
        0.45,
    ),
    (
        f"{TAG} MIT OR AGPL-3.0-only AND MPL-2.0",
        "agpl,mit,mpl",
        "mit OR agpl AND mpl",
        0.2,
    ),
    (
        f"{TAG} (MIT or AGPL-3.0-only) and MPL-2.0",
        "agpl,mit,mpl",
        "(mit OR agpl) AND mpl",
        0.4,
    ),
    (
        f"<!-- {TAG} CC-BY-NC-4.0 OR MIT-->",
        "cc-by,cc-by-nc,mit",
        "cc-by-nc OR mit",
        0.2,
    ),
    (
        f"{TAG} Apache-2.0 WITH Commons-Clause",
        "apache,commons-clause",
        "apache WITH commons-clause",
        0.8,
    ),
    (f"{TAG} MIT\nor ask us", "mit", "mit", 0.2),
    (
        f"{TAG} MIT OR ISC {TAG} LGPL-2.1 {TAG} LGPL-3.0",
        "isc,lgpl,mit",
        "(mit OR isc) AND lgpl",
        0.4,
    ),
    (f"{TAG} LicenseRef-Ours", "unknown", "unknown", 0.9),
    (f"{TAG} (MIT OR", "mit", "mit AND unknown", 0.9),
    (TAG, "", "unknown", 0.9),
]


def reference_report(doc_id, text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in BASIC.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def random_expression(rng, depth):
    """Return (text, lowest-precedence operator, score) for a random, minimally parenthesised SPDX expression."""
    if not depth or rng.random() < 0.2:
        family = rng.choice(sorted(RESTRICTIONS))
        has_exception = rng.random() < 0.3
        return (
            f"{family}-1.0" + " WITH LLVM-exception" * has_exception,
            "",
            RESTRICTIONS[family] * 0.75**has_exception,
        )
    operator = rng.choice(["AND", "OR"])
    operands = [random_expression(rng, depth - 1) for _ in range(2)]
    texts = (
        f"({text})" if (operator, child_operator) == ("AND", "OR") else text
        for text, child_operator, _ in operands
    )
    return (
        f" {operator} ".join(texts),
        operator,
        {"AND": max, "OR": min}[operator](operand[2] for operand in operands),
    )


def test_basic_notices_match_brute_force_search(spark):
    rng = Random(1)
    fragments = [
        "cc ",
        "CC-",
        "by ",
        "By",
        "general public\n",
        "license ",
        "licenses ",
        "All_Rights ",
        "reserved. ",
        "é",
    ]
    fragments += [" ", "\U0001f600 ", "\x00", "\x7f", "K ", "7", "c"]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 40))) for i in range(1500)
    ] + edge_case_documents()
    rows.append((-1, "cc by " * 30_000))
    scanned = scan_licences(
        table(spark, rows, clashing=["licence", "n_words", "score"])
    )
    assert_same_rows(
        [row[:6] for row in collect_rows(summarise_licences(scanned))],
        [reference_report(*row) for row in rows],
    )


def test_phrases_do_not_match_across_documents(spark):
    docs = table(
        spark, list(enumerate(["cc", "by all", None, "rights reserved"])), partitions=1
    ).orderBy("doc_id")
    assert [
        row.n_base for row in summarise_licences(scan_licences(docs)).collect()
    ] == [0] * 4


def test_extracts_licence_terms_from_notices_and_spdx_tags(spark):
    report = summarise_licences(
        scan_licences(
            table(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
        )
    )
    expected = [
        (doc_id, *case[1:], case[3] <= 0.5) for doc_id, case in enumerate(CASES)
    ]
    assert_same_rows(
        report.select("doc_id", "labels", "expression", "score", "is_permitted"),
        expected,
    )


def test_scores_match_generated_expression_trees(spark):
    rng = Random(2)
    trees = [random_expression(rng, depth % 7) for depth in range(300)]
    trees.append(("(" * 3000 + "gpl" + " OR mit)" * 3000, "", 0.2))
    scanned = scan_licences(
        table(
            spark,
            [(doc_id, f"// {TAG} {tree[0]}") for doc_id, tree in enumerate(trees)],
        )
    )
    assert_same_rows(
        scanned.select("doc_id", "licence.score"),
        [(doc_id, tree[2]) for doc_id, tree in enumerate(trees)],
    )


def test_parser_accepts_valid_and_rejects_malformed_expressions():
    for tokens in (
        tokens
        for length in range(8)
        for tokens in product(["x", "OR", "(", ")"], repeat=length)
    ):
        text = "".join(tokens)
        while (reduced := re.sub(r"\(x\)|xORx", "x", text)) != text:
            text = reduced
        assert (to_postfix(tokens) is not None) == (text == "x"), tokens


def test_identifiers_map_to_longest_matching_family():
    identifiers = [
        "gpl-3.0-or-later",
        "lgpl-2.1+",
        "cc-by-nc-nd-4.0",
        "mit-0",
        "mitre",
        "gpl-2.0-with-gcc-exception",
    ]
    assert list(map(family_of, identifiers)) == [
        "gpl",
        "lgpl",
        "cc-by-nc-nd",
        "mit",
        "unknown",
        "gpl",
    ]


def test_finding_offsets_match_source_text(spark):
    text = f"\U0001f600 é All\n * rights reserved. {TAG} BSD-3-Clause"
    findings = scan_licences(table(spark, [(1, text)])).first().licence.findings
    expected = [
        ("notice", 2, "All\n * rights reserved"),
        ("identifier", 5, "BSD-3-Clause"),
    ]
    assert [
        (finding.kind, finding.word, text[finding.start : finding.end])
        for finding in findings
    ] == expected


def test_scan_supports_custom_notices_and_rescoring(spark):
    docs = table(spark, [(1, "For internal use only, or under the MIT License")])
    scanned = scan_licences(
        docs, notices={"Internal Use": "internal", "MIT license": "mit"}
    )
    strict_policy = LicencePolicy({"internal": 1, "mit": 0.7})
    assert scanned.select(
        "licence.score", restriction_score(F.col("licence.postfix"), strict_policy)
    ).first() == (0.2, 0.7)
    with pytest.raises(ValueError, match="one word"):
        scan_licences(docs, notices={"(!)": "nothing"})


def test_drops_restricted_rows_and_preserves_permitted_rows(spark):
    permitted = [*edge_case_documents(), (1, "MIT License")]
    docs = table(
        spark, [*permitted, (2, "All rights reserved")], clashing=["licence", "row"]
    )
    assert_same_rows(
        drop_restricted(docs), [(*row, None, "kept", "kept") for row in permitted]
    )


def test_sample_report_matches_reference(spark):
    report = collect_rows(licence_report(spark, sample_dir("sf0.01")))
    docs = sample_rows("documents", "doc_id", "text", scale="sf0.01")
    assert_same_rows(
        [row[:6] for row in report], [reference_report(*row) for row in docs]
    )
    ids_with_notice = {
        doc_id
        for doc_id, text in docs
        if re.search("licensed under|MIT License|rights reserved", text, re.I)
    }
    assert {row.doc_id for row in report if row.score > 0} == ids_with_notice


def test_empty_input_returns_no_rows(spark):
    assert summarise_licences(scan_licences(table(spark, []))).collect() == []
