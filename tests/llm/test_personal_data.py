"""Tests for personal data (PII) detection. All names, addresses and numbers are synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import product
from pydoc_data.topics import topics
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from demarc.llm.entity_examples import generate_annotated_examples
from demarc.llm.personal_data import (
    PATTERNS,
    find_personal_data,
    fit_entity_model,
    personal_data_report,
)
from demarc.llm.skip_chain import ENTITY_KINDS, GraphBuilder, SkipChain
from demarc.llm.spans import SPANS_TYPE, build_span_report
from demarc.llm.word_usage import compute_word_usage
from tests.llm.corpus import (
    edge_case_documents,
    generate_text,
    sample_dir,
    sample_rows,
    table,
)
from tests.support.compare import assert_same_rows

BASE_KINDS = ["email", "ip", "card", "phone"]

# Handwritten examples, with names annotated in square brackets and identifiers in braces.
ENGLISH = [
    "Turn left on Mulholland Dr. The house is on the right, behind the old water tower.",
    "The form lists SSN {123-45-6789} and asks us to pay into IBAN {AT61 1904 3002 3457 3201} before March.",
    "[John Smith] said that the bridge over the Danube would reopen on Monday. [Smith] has run the works since 2019.",
    "We were shown round by Mr. [O'Brien] and Mrs. [van der Berg], who have kept bees in Kent for years.",
    "Dear Ms. [Okafor],\nthank you for your letter of 12 May. It reached us late.\nKind regards,\n[Peter Lindqvist]",
    "The request timed out after 250 ms. Retrying did not help. Check the host name. It must be lower case.",
    "She said the train was late. They wrote to the company twice, and nobody answered.",
    '"We never saw it coming," said [Maria Alvarez], who owns the bakery on Elm Street. [Alvarez] plans to rebuild.',
    "Patient: [Helen Marsh]\nSeen by Dr [Nguyen] on Tuesday. Her temperature was 38.5 and fell overnight.",
    "My name is [Tobias Reuter] and my customer number is {4471-2209}. The parcel left Hamburg on 3 June.",
    "Please quote passport no. {K2938475} at the desk. If {K2938475} has expired, call the embassy in Lisbon.",
    "Prof. [A. Whitcombe] teaches at Leeds University. Students find [Whitcombe] strict but fair.",
    "The shop at 14 Lakeside Dr. in Portland opens at nine. Order 88213940 is ready there.",
    "After lunch [Priya] drove [Marcus] to the airport.",
    "Herr [Müller] signed the lease, and the deposit went to account {00912837465}. The keys are with [Müller] now.",
]


@pytest.fixture(scope="module")
def model():
    return SkipChain.fit(generate_annotated_examples())


def extract_entities(model, text):
    return [
        (kind, text[start:end])
        for _, (kind, start, end) in model.spans(GraphBuilder().build(pa.array([text])))
    ]


def is_valid(kind, match):
    digits = re.sub(r"\D", "", match)
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_report(doc_id, text):
    matches = [
        (rule.kind, match)
        for rule in PATTERNS
        for match in re.finditer(rule.pattern, text or "")
    ]
    spans = sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )
    serialised_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
    )


def test_spans_match_hand_labelled_example(spark, model):
    text = "\U0001f600 a@b.c_d@e.f 1.2.3.4 1.2.3.256 x 4111 1111 1111 1111, 4111111111111112, +43 (1) 234-5678, Dr. Wu"
    spans = find_personal_data(table(spark, [(1, text)]), model).first().spans
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        ("email", "a@b.c"),
        ("email", "_d@e.f"),
        ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+43 (1) 234-5678"),
        ("name", "Wu"),
    ]


def test_pattern_spans_match_regex_reference(spark, model):
    rng = Random(1)
    fragments = [
        *"a@.-+ (é_",
        "a@b.c",
        "1.2.",
        "0255",
        "256",
        "00000",
        "4111 1111 ",
        "+1 ",
        "\u0663",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=25))) for i in range(1500)
    ] + edge_case_documents()
    annotated = find_personal_data(
        table(spark, rows, clashing=["spans", "n_ip"]), model
    )
    assert_same_rows(
        build_span_report(annotated, BASE_KINDS, ENTITY_KINDS),
        [reference_report(*row) for row in rows],
    )


def test_long_character_runs_take_linear_time(spark, model):
    text = f"{'a' * 500_000} {'7' * 500_000} {'0' * 5000}.0.0.1 x@y.z"
    assert [
        span.kind
        for span in find_personal_data(table(spark, [(1, text)]), model).first().spans
    ] == ["ip", "email"]


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions(model):
    filler = generate_text(1, 3000)
    text = f"Quill left Oslo. {filler}. Dear Ada Quill, passport no. X7654321 {filler} QUILL and Adas x7654321. Oslo"
    cued_mentions = [("name", "Ada Quill"), ("identifier", "X7654321")]
    distant_mentions = [("name", "QUILL"), ("name", "Adas"), ("identifier", "x7654321")]
    assert extract_entities(model, text) == [
        ("name", "Quill"),
        *cued_mentions,
        *distant_mentions,
    ]
    linear_chain_model = replace(model, pairwise=model.pairwise * [1, 0, 0])
    assert not {("name", "Quill"), *distant_mentions} & set(
        extract_entities(linear_chain_model, text)
    )


def test_detects_names_in_lowercase_and_caseless_scripts(model):
    text = "The clerk met Dr Ada Quill the next day in Oslo. Then ada quill left oslo, and the pen of quill stayed."
    assert extract_entities(model, text) == [
        ("name", "Ada Quill"),
        ("name", "ada quill"),
        ("name", "quill"),
    ]
    assert extract_entities(model, "we met Dr Smith and later smith left") == [
        ("name", "Smith"),
        ("name", "smith"),
    ]
    assert extract_entities(model, "we met Dr A. Quill in a shop") == [
        ("name", "A. Quill")
    ]
    assert (
        extract_entities(model, "we met Dr 王伟 in 北京 and later 王伟 left")
        == [("name", "王伟")] * 2
    )


def test_pattern_match_propagates_label_to_reformatted_numbers(spark, model):
    text = "call +43 (1) 234-5678 or 43 1 234 5678 or 4312345678, not 43 1 234 5679 or room 234"
    rows = find_personal_data(
        table(spark, [(1, text), (2, "order 4312345678")], partitions=1), model
    ).collect()
    assert {
        row.doc_id: [(kind, row.text[start:end]) for kind, start, end in row.spans]
        for row in rows
    } == {
        1: [
            ("phone", "+43 (1) 234-5678"),
            ("identifier", "43 1 234 5678"),
            ("identifier", "4312345678"),
        ],
        2: [],
    }


def test_repetition_alone_yields_no_entities_and_edges_do_not_cross_documents(model):
    assert (
        extract_entities(
            model, "Oslo is big. " * 300 + "The " * 300 + "order 12345678, " * 300
        )
        == []
    )
    assert (
        extract_entities(model, "Les, " + "les, " * 300 + "And And " + "and " * 300)
        == []
    )
    graph = GraphBuilder().build(
        pa.array(["we met Dr Quill", "Quill is a pen, dear", "Ada"])
    )
    assert list(model.spans(graph)) == [(0, ("name", 10, 15))]


def test_marginals_approximate_exact_enumeration(model):
    graph = GraphBuilder().build(pa.array(["Dr Ada Quill met Ada Quill and Quill"]))
    scaled_model = SkipChain(model.unary / 8, model.pairwise / 8)
    exact = np.zeros((3, len(graph.text)))
    for labels in map(np.array, product(range(3), repeat=len(graph.text))):
        pairwise_scores = scaled_model.pairwise[
            labels[graph.a], labels[graph.b], graph.kind
        ]
        exact[labels, range(len(labels))] += np.exp(
            scaled_model.unary[labels, graph.features].sum() + pairwise_scores.sum()
        )
    assert len(graph.a) > len(graph.text)
    assert scaled_model.marginals(graph) == pytest.approx(
        exact / exact.sum(axis=0), abs=0.03
    )


def test_held_out_accuracy_of_model_fitted_on_dataframe(spark):
    fitted_model = fit_entity_model(
        spark.createDataFrame(
            [*generate_annotated_examples(), (None, None)],
            f"text string, spans {SPANS_TYPE}",
        )
    )
    held_out = generate_annotated_examples(100, seed=1)
    predicted = set(
        fitted_model.spans(
            GraphBuilder().build(pa.array([text for text, _ in held_out]))
        )
    )
    expected = {
        (row, span) for row, (_, spans) in enumerate(held_out) for span in spans
    }
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_precision_and_recall_on_handwritten_english_examples(spark, model):
    rows = [
        (doc_id, re.sub(r"[][{}]", "", annotated))
        for doc_id, annotated in enumerate(ENGLISH)
    ]
    expected = set()
    for doc_id, annotated in enumerate(ENGLISH):
        for i, span in enumerate(re.finditer(r"(\[)[^]]*.|\{[^}]*.", annotated)):
            start = span.start() - 2 * i
            expected.add(
                (
                    doc_id,
                    "name" if span[1] else "identifier",
                    start,
                    start + len(span[0]) - 2,
                )
            )
    spans = find_personal_data(table(spark, rows), model).selectExpr(
        "doc_id", "inline(spans)"
    )
    predicted = set(map(tuple, spans.collect()))
    assert len(predicted & expected) >= 0.9 * len(predicted) and len(
        predicted & expected
    ) >= 0.8 * len(expected)
    assert {span for span in predicted if span[0] < 4} == {
        span for span in expected if span[0] < 4
    }


def test_names_in_technical_manual_are_rare_and_exclude_stop_words(spark, model):
    rows = find_personal_data(
        table(spark, list(enumerate(topics.values()))), model
    ).collect()
    names = [
        row.text[start:end].lower()
        for row in rows
        for kind, start, end in row.spans
        if kind == "name"
    ]
    assert len(names) < sum(len(text.split()) for text in topics.values()) / 2000
    assert not {"the", "a", "if", "it", "this", "in", "for"} & {
        word for name in names for word in name.split()
    }


def test_corpus_word_usage_suppresses_false_positive_in_short_text(spark, model):
    docs = table(spark, [(1, "Ask your Dr. Otherwise wait.")])
    usage = compute_word_usage(
        table(
            spark,
            [(i, f"we know otherwise {i}") for i in range(30)]
            + edge_case_documents()[:5],
        )
    )
    assert [
        len(find_personal_data(docs, model, usage=word_usage).first().spans)
        for word_usage in (None, usage)
    ] == [1, 0]


def test_sample_report_matches_reference_without_false_positive_names(spark):
    expected = [
        reference_report(*row)
        for row in sample_rows("documents", "doc_id", "text", scale="sf0.01")
    ]
    assert_same_rows(personal_data_report(spark, sample_dir("sf0.01")), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "no capitals")]])
def test_input_without_candidate_tokens_returns_no_spans(spark, model, rows):
    assert [
        row.spans for row in find_personal_data(table(spark, rows), model).collect()
    ] == [[]] * len(rows)
