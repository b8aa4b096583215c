import base64
from collections import Counter
from itertools import groupby
from random import Random
from textwrap import wrap

import zstandard

from demarc.llm.quality import evaluate_quality, quality_report
from tests.llm.corpus import (
    edge_case_documents,
    generate_text,
    sample_dir,
    sample_rows,
    table,
    words,
)
from tests.support.compare import assert_same_rows, collect_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ENGLISH = """The river leaves the hills at a narrow gorge and then wanders for thirty miles through flat meadows.
Farmers have cut it straight in places, but after every wet spring it finds its old bed again. A ferry still
crosses below the mill, where the water is too deep for carts and nobody has found the money for a bridge."""


def reference_counts(doc_id, text):
    tokens = words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_dup_lines = sum(
        bool(words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def generate_noise(n_bytes):
    return " ".join(wrap(base64.b85encode(Random(1).randbytes(n_bytes)).decode(), 12))


def test_counts_match_reference(spark):
    rng, fragments = Random(1), [
        "a ",
        "a ",
        "a ",
        "a ",
        "é#\n",
        "a\r\n",
        "\n",
        " \n",
        "<\U0001f600>\u00a0",
        "\x7f",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 70))) for i in range(400)
    ] + edge_case_documents()
    quality_df = evaluate_quality(table(spark, rows, clashing=["quality", "n_words"]))
    assert_same_rows(
        quality_df.select("doc_id", *(f"quality.{c}" for c in BASE_COLUMNS)),
        [reference_counts(*row) for row in rows],
    )


def test_thresholds_reject_repetition_and_noise_and_keep_prose_of_any_length(spark):
    repetitive_text = " ".join(f"the page {number} is empty" for number in range(500))
    cases = [
        *(
            (generate_text(length, length), None)
            for length in (20, 60, 300, 5000, 100_000)
        ),
        (ENGLISH, None),
        (f"{generate_text(1, 3000)} {generate_noise(1000)}", None),
        (None, "too_short"),
        ("again and " * 40, "repeated_words"),
        (repetitive_text, "repetitive"),
        (generate_noise(4000), "incompressible"),
        (f"{repetitive_text} {generate_noise(9000)}", "odd_chunks"),
    ]
    quality_df = evaluate_quality(
        table(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    expected = [
        (doc_id, reason, reason is None) for doc_id, (_, reason) in enumerate(cases)
    ]
    assert_same_rows(
        quality_df.select("doc_id", "quality.reason", "quality.kept"), expected
    )


def test_rejects_long_noise_run_in_mostly_prose_document(spark):
    # The base64 data is synthetic.
    encoded = base64.b64encode(Random(1).randbytes(33_750)).decode()
    text = generate_text(1, 9000)[:55_000]
    cases = [
        (text + encoded, "odd_chunks"),
        (text + encoded[:6000], None),
        (encoded[:6000] + text, None),
    ]
    quality_df = evaluate_quality(
        table(
            spark,
            [(doc_id, case) for doc_id, (case, _) in enumerate(cases)],
            partitions=1,
        )
    )
    assert_same_rows(
        quality_df.select("doc_id", "quality.reason"),
        enumerate(reason for _, reason in cases),
    )


def test_compression_metrics_match_reference(spark):
    def compression_ratio(content):
        return len(zstandard.compress(content, 3)) / len(content) if content else 1.0

    def reference_metrics(doc_id, text):
        content = (text or "").encode()
        starts = [
            min(offset, len(content) - 2048)
            for offset in range(0, len(content), 2048)
            if len(content) > 2048
        ]
        runs = groupby(
            starts,
            lambda offset: not 0.24
            <= compression_ratio(content[offset : offset + 2048])
            <= 0.72,
        )
        outlier_runs = [list(run) for is_outlier, run in runs if is_outlier]
        longest_run = max(
            ((run[-1] - run[0]) // 2048 + 1 for run in outlier_runs), default=0
        )
        return (
            doc_id,
            compression_ratio(content),
            len(starts),
            sum(map(len, outlier_runs)),
            longest_run,
        )

    rng = Random(2)
    fragments = [
        generate_text(1, 150),
        generate_text(2, 700),
        generate_noise(900),
        generate_noise(5000),
        "é " * 1500,
        "x" * 2048,
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 6))) for i in range(90)
    ] + edge_case_documents()
    metric_columns = (
        f"quality.{name}" for name in ("ratio", "n_chunks", "n_odd_chunks", "odd_run")
    )
    assert_same_rows(
        evaluate_quality(table(spark, rows)).select("doc_id", *metric_columns),
        [reference_metrics(*r) for r in rows],
    )


def test_compression_thresholds_keep_high_quality_sample_documents(spark):
    report = collect_rows(quality_report(spark, sample_dir("sf0.01")))
    docs = sample_rows("documents", "doc_id", "text", scale="sf0.01")
    assert_same_rows(
        [row[:7] for row in report], [reference_counts(*row) for row in docs]
    )
    labels = dict(sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    assert all(
        row.kept != row.base_failed for row in report if labels.get(row.doc_id) == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(table(spark, [])).collect() == []
