"""The "insults" in this module are nonsense words used as test data."""

from collections import Counter
from math import log
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from demarc.llm.key_filter import KeyFilter
from demarc.llm.text import get_case_folding_table
from demarc.llm.toxicity import (
    CLASSES,
    SmoothingConfig,
    drop_toxic,
    fit_toxicity,
    log_likelihood_margin,
    score_toxicity,
    tokenize_texts,
    toxicity_scores,
)
from demarc.operators import joins
from demarc.workspace import setting
from tests.llm.corpus import (
    edge_case_documents,
    generate_text,
    sample_dir,
    sample_rows,
    table,
)
from tests.support.compare import assert_same_rows

LABELS = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
INSULTS = ["grubnik", "Snarfle", "blorgax", "go away"]


def generate_document_text(doc_id):
    """Generate text that is toxic for every fourth ID. Clean texts use "go" and "away" as often, but never as a bigram."""
    rng = Random(doc_id)
    words = generate_text(doc_id, 80).split()
    for phrase in rng.sample(INSULTS, 3) if doc_id % 4 == 0 else ["go on", "far away"]:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


# One toxic document is heavily duplicated; its neutral words must not be learned as toxic.
TRAINING = [(i, generate_document_text(i), int(i % 4 == 0)) for i in range(300)] + [
    (i, generate_document_text(0), 1) for i in range(300, 450)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, toxic) for i, _, toxic in TRAINING] + [
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    return fit_toxicity(
        table(spark, [row[:2] for row in TRAINING] + edge_case_documents()),
        table(spark, labels, LABELS),
    )


@pytest.fixture(scope="module")
def probabilities(model):
    """Return a function yielding per-class ``P(w | v)`` for training words, computing each backoff level explicitly."""
    training_tokens = tokenize_texts(
        pa.array([text for _, text, _ in TRAINING]), get_case_folding_table()
    )
    counts = Counter([*training_tokens.word, *training_tokens.stem])
    stems, words, pairs, histories = (
        dict(zip(frame.index, frame[list(CLASSES)].to_numpy()))
        for frame in (model.stems, model.words, model.pairs, model.histories)
    )

    def iter_probabilities(texts):
        tokens = tokenize_texts(pa.array(texts), get_case_folding_table())
        for stem, word, history, pair in zip(
            tokens.stem, tokens.word, tokens.history, tokens.pair
        ):
            stem_prob = stems.get(
                stem,
                model.stem_backoff.to_numpy()
                * counts[stem]
                / len(training_tokens.word),
            )
            word_prob = words.get(
                word,
                model.word_backoff.to_numpy() * stem_prob * counts[word] / counts[stem],
            )
            yield pairs.get(pair, histories.get(history, 1) * word_prob)

    return iter_probabilities


@pytest.mark.parametrize("history", ["go", "grubnik", "ka"])
def test_probabilities_sum_to_one_for_both_classes(probabilities, history):
    vocabulary = {word for _, text, _ in TRAINING for word in text.lower().split()}
    conditional_probs = list(
        probabilities([f"{history} {word}" for word in vocabulary])
    )[1::2]
    assert sum(conditional_probs) == pytest.approx([1, 1])


def test_margin_is_mean_log_likelihood_ratio(spark, model, probabilities):
    rows = [row[:2] for row in TRAINING[:8]]
    expected = [
        (i, float(np.mean([np.log(p[1] / p[0]) for p in probabilities([text])])))
        for i, text in rows
    ]
    assert_same_rows(
        table(spark, rows).select(
            "doc_id", log_likelihood_margin(spark, model).alias("margin")
        ),
        expected,
    )


def reference_kneser_ney(examples, smoothing):
    """Fit a pure-Python Kneser-Ney model and return a function computing ``P(word | history)`` for a class."""
    counts = [Counter(), Counter()]
    contexts = [set(), set()]
    for _, text, toxic in examples:
        words = ["^", "^", *text.lower().split()]
        counts[toxic]["word", "^"] += 1
        for prev_history, history, word in zip(words, words[1:], words[2:]):
            context_by_key = {
                ("stem", word[:4]): word,
                ("word", word): history,
                ("pair", history, word): prev_history,
            }
            counts[toxic].update(context_by_key.keys())
            contexts[toxic].update(context_by_key.items())
    continuation_counts = [
        Counter(key for key, _ in class_contexts) for class_contexts in contexts
    ]
    n_tokens = [
        sum(n for key, n in class_counts.items() if key[0] == "stem")
        for class_counts in counts
    ]
    n_types = {
        kind: [
            sum(key[0] == kind for key, _ in class_contexts)
            for class_contexts in contexts
        ]
        for kind in ("stem", "word")
    }

    def is_discriminative(counts_by_class, key, totals):
        observed = [class_counts[key] for class_counts in counts_by_class]
        rates = [n / total for n, total in zip(observed, totals)]
        pooled_rate = sum(observed) / sum(totals)
        g_statistic = abs(
            2
            * sum(n * log(rate / pooled_rate) for n, rate in zip(observed, rates) if n)
        )
        return (
            max(rates) >= smoothing.min_ratio * min(rates)
            and g_statistic >= smoothing.min_evidence
        )

    selected_keys = {
        key
        for key, n in (counts[0] + counts[1]).items()
        if key != ("word", "^")
        and n >= smoothing.min_count
        and is_discriminative(counts, key, n_tokens)
        if is_discriminative(
            continuation_counts, key, n_types["stem" if key[0] == "stem" else "word"]
        )
    }
    discounted_probs = [Counter(), Counter()]
    allocated_mass = [Counter(), Counter()]
    for toxic in (0, 1):
        for key in selected_keys & continuation_counts[toxic].keys():
            total = (
                counts[toxic]["word", key[1]]
                if key[0] == "pair"
                else n_types[key[0]][toxic]
            )
            discounted_probs[toxic][key] = (
                continuation_counts[toxic][key] - smoothing.discount
            ) / total
            allocated_mass[toxic][key[:-1]] += discounted_probs[toxic][key]

    def probability(history, word, toxic):
        def interpolate(lower_order_prob, *key):
            return (
                discounted_probs[toxic][key]
                + (1 - allocated_mass[toxic][key[:-1]]) * lower_order_prob
            )

        n_stem, n_word = (
            counts[0][key] + counts[1][key]
            for key in [("stem", word[:4]), ("word", word)]
        )
        word_prob = interpolate(
            interpolate(n_stem / sum(n_tokens), "stem", word[:4]) * n_word / n_stem,
            "word",
            word,
        )
        return interpolate(word_prob, "pair", history, word)

    return probability


@pytest.mark.parametrize(
    "smoothing",
    [SmoothingConfig(), SmoothingConfig(0.6, 0, 1, 1)],
    ids=["pruned", "unpruned"],
)
def test_fitted_model_matches_reference_kneser_ney(spark, smoothing):
    probability = reference_kneser_ney(TRAINING, smoothing)

    def reference_margin(text):
        words = text.lower().split()
        pairs = zip(["^", *words], words)
        return sum(
            log(probability(*pair, 1) / probability(*pair, 0)) for pair in pairs
        ) / len(words)

    docs = table(spark, [row[:2] for row in TRAINING])
    labels = table(spark, [row[::2] for row in TRAINING], LABELS)
    rows = [
        (i, " ".join(text.split()[::step]))
        for i, text, _ in TRAINING[:12]
        for step in (1, -1)
    ]
    margins = table(spark, rows).select(
        "doc_id",
        log_likelihood_margin(spark, fit_toxicity(docs, labels, smoothing)).alias(
            "margin"
        ),
    )
    assert_same_rows(margins, [(i, reference_margin(text)) for i, text in rows])


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 200_000)
    matches = KeyFilter(
        spark.createDataFrame(pa.table({"key": keys[:20_000]})), 20_000
    ).may_hold(keys)
    assert matches[:20_000].all() and matches[20_000:].mean() < 0.002


def test_classifies_unseen_documents_and_keeps_edge_cases(spark, model):
    unseen = [(i, generate_document_text(i)) for i in range(1000, 1100)]
    toxic_phrase_row = (
        2000,
        f"{generate_text(1, 20)} GO AWAY! {generate_text(2, 20)} go away",
    )
    clean_row = (2001, generate_text(0, 80))
    docs = table(
        spark,
        [*unseen, toxic_phrase_row, clean_row, *edge_case_documents()],
        clashing=["score", "margin"],
    )
    expected = [
        *(row for row in unseen if row[0] % 4),
        clean_row,
        *edge_case_documents(),
    ]
    assert_same_rows(
        drop_toxic(docs, model), [(*row, None, "kept", "kept") for row in expected]
    )
    assert all(
        0 <= row.score <= 1
        for row in score_toxicity(docs, model).select("score").collect()
    )


def test_model_retains_rare_insult_despite_heavily_duplicated_documents(spark):
    # The duplicates contain 280,000 unigrams and bigrams, each more frequent in its class than the insult.
    long_examples = [
        (" ".join(f"{prefix}{n}" for n in range(70_000)), toxic)
        for toxic, prefix in enumerate(["aaaa", "bbbb"])
    ]
    short_examples = [
        (f"w{n} {word} v{n}", toxic)
        for n in range(17)
        for toxic, word in enumerate(["", "grubnik"])
    ]
    rows = list(enumerate(long_examples * 20 + short_examples))
    docs = table(spark, [(i, text) for i, (text, _) in rows])
    fitted_model = fit_toxicity(
        docs, table(spark, [(i, toxic) for i, (_, toxic) in rows], LABELS)
    )
    unseen = table(spark, [(1, "what a grubnik"), (2, "what a day")])
    assert [row.doc_id for row in drop_toxic(unseen, fitted_model).collect()] == [2]


def test_scores_are_unchanged_when_model_exceeds_broadcast_threshold(
    spark, model, monkeypatch
):
    rows = [
        (i, generate_document_text(i)) for i in range(1000, 1040)
    ] + edge_case_documents()
    docs = table(spark, rows, clashing=["score", "digest", "key", "_mean"])
    expected_scored = score_toxicity(docs, model).collect()
    expected_filtered = drop_toxic(docs, model).collect()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        labels = table(spark, [row[::2] for row in TRAINING], LABELS)
        distributed_model = fit_toxicity(
            table(spark, [row[:2] for row in TRAINING]), labels
        )
        assert distributed_model.weights.count() == sum(
            map(len, (model.stems, model.words, model.pairs, model.histories))
        )
        assert_same_rows(
            score_toxicity(docs, distributed_model).collect(), expected_scored
        )
        assert_same_rows(
            drop_toxic(docs, distributed_model).collect(), expected_filtered
        )


@pytest.mark.parametrize(
    "labels",
    [[], [(9000, 0), (9005, 0), (9010, 0)]],
    ids=["no labels", "no toxic labels"],
)
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs = table(spark, edge_case_documents())
    assert drop_toxic(
        docs, fit_toxicity(docs, table(spark, labels, LABELS))
    ).count() == len(edge_case_documents())


def test_held_out_accuracy_on_sample_data(spark):
    labels = dict(sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    rows = toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )
