"""Toxicity classification with class-conditional Kneser-Ney bigram models.

Each class (toxic and ordinary) has an interpolated model with absolute discount ``D``::

    P(w | v) = max(n(v w) - D, 0) / count(v) + backoff(v) * P(w)
    P(w)     = max(n(w) - D, 0) / pair types + backoff * P(stem) * pooled(w) / pooled(stem)
    P(stem)  = max(n(stem) - D, 0) / word types + backoff * pooled(stem)

``n`` is the Kneser-Ney continuation count: the number of distinct words in the class that precede a pair (bigram) or
word, or that begin with a stem. A heavily duplicated document therefore counts once. ``pooled`` is the relative
frequency over both classes. An n-gram retains class-specific counts only if the classes differ significantly; the
probability mass of all others, especially rare ones, backs off to ``pooled``. Without this pruning, sampling noise
from thousands of rare words outweighs the few informative ones.

A document's margin is its toxic log-likelihood minus its ordinary log-likelihood, per word.

Model size grows with the labelled data. Small models are broadcast, and texts are scored during the scan. Larger
models are stored as a table and produce the same margins: a Bloom filter on the model's keys selects the few n-grams
of each text that may have weights, and only those are shuffled and joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.kernels.ragged import (
    expand_ranges,
    offsets_to_parent_indices,
    mark_run_starts,
)
from demarc.llm.key_filter import KeyFilter
from demarc.llm.tables import read_documents, read_labels
from demarc.llm.text import (
    GOLDEN,
    to_code_points,
    get_case_folding_table,
    frugal,
    hash_runs,
    mix64,
    slice_batches,
    apply_text_udf,
    sanitised_text,
    find_words,
)
from demarc.operators import joins
from demarc.operators.joins import lookup_join, materialize_lookup, total_bytes_expr
from demarc.workspace import (
    ScratchTables,
    save_with_metrics,
    scratch_table,
    broadcast_with_classes,
)

CLASSES = ("ordinary", "toxic")
THRESHOLD = 0.5
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
STEM_LENGTH = 4

_COUNT_BATCH_BYTES = 1 << 20
# Sentinel key for the start of a text.
_START = 3
# The two lowest bits of a key encode its n-gram order, or mark a word as the history of the next word.
_STEM, _WORD, _PAIR, _HISTORY = range(4)


@dataclass(frozen=True)
class SmoothingConfig:
    """The discount, and the pruning thresholds an n-gram must meet to retain class-specific counts.

    ``min_evidence`` is a G statistic (15.14 corresponds to p = 0.0001), ``min_ratio`` is a ratio of class rates, and
    ``min_count`` is an occurrence count. They are independent of corpus size. Values of 0, 1 and 1 disable pruning.
    """

    discount: float = 0.75
    min_evidence: float = 15.14
    min_ratio: float = 4.0
    min_count: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """In-memory model tables with one column per class, plus the logistic calibration from margins to scores.

    ``stems``, ``words`` and ``pairs`` hold the probabilities of the n-grams that survive pruning, and ``histories``
    holds ``backoff(v)`` where it is not 1. The pooled frequency of any other n-gram cancels out in the margin.
    """

    stems: pd.DataFrame
    words: pd.DataFrame
    pairs: pd.DataFrame
    histories: pd.DataFrame
    stem_backoff: pd.Series
    word_backoff: pd.Series
    slope: float = 1.0
    intercept: float = 0.0


@dataclass(frozen=True)
class StoredToxicityModel:
    """A model too large to broadcast, stored as a table of ``key`` and ``weight``.

    A word's log-likelihood ratio is ``backoff`` plus its stem, word, history and pair weights.
    """

    weights: DataFrame
    backoff: float
    slope: float = 1.0
    intercept: float = 0.0


Model = ToxicityModel | StoredToxicityModel


class Tokens(NamedTuple):
    """Parallel arrays with one entry per word in a batch.

    ``text`` is the index of the source text. The other fields are the keys of the stem, the word, the previous word
    (``history``), the word before that (``earlier``) and the bigram ending at the word (``pair``).
    """

    text: np.ndarray
    stem: np.ndarray
    word: np.ndarray
    history: np.ndarray
    earlier: np.ndarray
    pair: np.ndarray


def tokenize_texts(texts: pa.Array, folding_table: np.ndarray) -> Tokens:
    """Split texts into lowercase alphanumeric words and compute their n-gram keys."""
    chars = to_code_points(texts)
    folded = folding_table.take(chars.codes)
    words = find_words(chars._replace(codes=folded), folded != 0)
    stem_lengths = np.minimum(words.ends - words.starts, STEM_LENGTH)
    stem = _make_ngram_keys(
        hash_runs(folded[expand_ranges(words.starts, stem_lengths)[1]], stem_lengths),
        _STEM,
    )
    text_indices = offsets_to_parent_indices(words.offsets)
    word = _make_ngram_keys(words.hashes, _WORD)
    is_first = mark_run_starts(text_indices)
    history = np.where(is_first, _START, np.roll(word, 1))
    pair = _make_ngram_keys(
        mix64(history.view(np.uint64) * GOLDEN + words.hashes), _PAIR
    )
    return Tokens(
        text_indices,
        stem,
        word,
        history,
        np.where(is_first, _START, np.roll(history, 1)),
        pair,
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> Model:
    """Fit a model on the documents that have a row in ``labels`` (``doc_id``, ``toxic``).

    Null labels and null ids are ignored, and a document with conflicting labels is treated as toxic. Without toxic
    examples, the model rejects nothing.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS is_toxic"))
    )
    labelled = lookup_join(
        docs.select("doc_id", "text"), materialize_lookup(doc_labels), "doc_id", "inner"
    )
    with ScratchTables() as scratch, frugal(docs.sparkSession):
        examples = scratch.table(
            labelled.select("is_toxic", sanitised_text().alias("text"))
        )
        counts, totals = _count_ngrams(examples, smoothing.min_count, scratch)
        candidates = _select_significant_ngrams(
            counts, totals["tokens"], smoothing
        ).select("key")
        continuations = scratch.table(
            _count_continuations(examples, candidates, scratch)
        )
        is_stem = F.expr(f"key & 3 = {_STEM}")
        significant = _select_significant_ngrams(
            continuations.where(is_stem), totals["word_types"], smoothing
        ).union(
            _select_significant_ngrams(
                continuations.where(~is_stem), totals["pair_types"], smoothing
            )
        )
        significant, metrics = save_with_metrics(
            significant, scratch.table, n_bytes=total_bytes_expr(significant)
        )
        required_counts = lookup_join(
            counts,
            significant.selectExpr(
                "explode(array(history, word, stem)) key"
            ).distinct(),
            "key",
            "semi",
        )
        if metrics["n_bytes"] > joins.BROADCAST_BYTES:
            return _calibrate_model(
                _interpolate_stored(
                    significant,
                    scratch.table(required_counts),
                    totals,
                    smoothing.discount,
                ),
                examples,
            )
        significant, required_counts = (
            df.toArrow().to_pandas().set_index("key").sort_index()
            for df in (significant, required_counts)
        )
        return _calibrate_model(
            _interpolate(significant, required_counts, totals, smoothing.discount),
            examples,
        )


def score_toxicity(
    docs: DataFrame, model: Model, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the whole text is toxic.

    A text that is null or has no words gets the same score as one containing only words with no class-specific counts.
    """
    df, margin, temp_cols = _with_margin_columns(docs, model)
    return df.withColumn(output_col, _margin_to_probability(margin, model)).drop(
        *temp_cols
    )


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """Return the rows that score below ``THRESHOLD``, unchanged."""
    df, margin, temp_cols = _with_margin_columns(docs, model)
    return df.where(_margin_to_probability(margin, model) < THRESHOLD).drop(*temp_cols)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with one fifth of the document ids held out, then score every document."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_labels(spark, data_dir).where(f"NOT {HOLDOUT_CONDITION}")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


def _make_ngram_keys(hashes: np.ndarray, order: int) -> np.ndarray:
    return hashes.view(np.int64) & ~3 | order


def _count_ngrams(
    examples: DataFrame, min_count: int, scratch: ScratchTables
) -> tuple[DataFrame, pd.DataFrame]:
    """Return per-class counts for each ``key`` that occurs at least ``min_count`` times.

    Also return each class's total number of tokens, word types and pair types.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding_table = get_case_folding_table()
        for batch in slice_batches(batches, _COUNT_BATCH_BYTES):
            tokens = tokenize_texts(batch["text"], folding_table)
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
            key_indices, keys = pd.factorize(
                np.r_[
                    tokens.stem, tokens.word, tokens.pair, np.full(len(batch), _START)
                ]
            )
            toxic_mask = np.r_[np.tile(is_toxic[tokens.text], 3), is_toxic]
            class_counts = [
                np.bincount(key_indices[mask], minlength=len(keys))
                for mask in (~toxic_mask, toxic_mask)
            ]
            yield pa.record_batch([keys, *class_counts], ["key", *CLASSES])

    partial_counts = examples.mapInArrow(
        count_batches, "key long, ordinary long, toxic long"
    )
    counts = partial_counts.groupBy("key").agg(
        *(F.sum(label).alias(label) for label in CLASSES)
    )
    total_exprs = {
        "tokens": [
            f"zeroifnull(sum(if(key & 3 = {_WORD}, {label}, 0)))" for label in CLASSES
        ],
        "word_types": [
            f"count_if(key & 3 = {_WORD} AND {label} > 0)" for label in CLASSES
        ],
        "pair_types": [
            f"count_if(key & 3 = {_PAIR} AND {label} > 0)" for label in CLASSES
        ],
    }
    frequent_ngrams, totals = save_with_metrics(
        counts,
        lambda df: scratch.table(df.where(f"ordinary + toxic >= {min_count}")),
        **{
            name: f"array({', '.join(class_exprs)})"
            for name, class_exprs in total_exprs.items()
        },
    )
    return frequent_ngrams, pd.DataFrame(totals, CLASSES).clip(lower=1)


def _select_significant_ngrams(
    counts: DataFrame, totals: pd.Series, smoothing: SmoothingConfig
) -> DataFrame:
    """Return the rows whose counts deviate significantly from the class proportions in ``totals``.

    The G statistic is added as ``evidence``.
    """
    proportions = totals / totals.sum()
    lifts = [
        F.col(label) / (F.expr("ordinary + toxic") * float(proportions[label]))
        for label in CLASSES
    ]
    g_statistic = 2 * sum(
        F.zeroifnull(F.col(label) * F.log(lift)) for label, lift in zip(CLASSES, lifts)
    )
    candidates = counts.where(
        F.greatest(*lifts) >= smoothing.min_ratio * F.least(*lifts)
    )
    return candidates.withColumn("evidence", F.abs(g_statistic)).where(
        F.col("evidence") >= smoothing.min_evidence
    )


def _count_continuations(
    examples: DataFrame, keys: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return the continuation counts of ``keys``, with their ``history``, ``word`` and ``stem`` components.

    A component that does not apply to an n-gram is set to the n-gram's own key.
    """
    keys, metrics = save_with_metrics(keys, scratch.table, n_keys="count(*)")
    broadcast_filter = broadcast_with_classes(
        examples.sparkSession, KeyFilter(keys, metrics["n_keys"])
    )
    key_cols = ["key", "context", "history", "word", "stem"]

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding_table = get_case_folding_table()
        for batch in slice_batches(batches):
            text_indices, stem, word, history, prev_history, pair = tokenize_texts(
                batch["text"], folding_table
            )
            for columns in (
                (stem, word, stem, stem),
                (word, history, word, word),
                (pair, prev_history, history, word),
            ):
                matches = np.flatnonzero(broadcast_filter.value.may_hold(columns[0]))
                arrays = [column[matches] for column in (*columns, stem)]
                yield pa.record_batch(
                    [*arrays, batch["is_toxic"].take(text_indices[matches])],
                    [*key_cols, "is_toxic"],
                )

    occurrences = examples.mapInArrow(
        find_occurrences,
        ", ".join([*(f"{name} long" for name in key_cols), "is_toxic boolean"]),
    )
    class_counts = F.expr("count_if(NOT is_toxic) AS ordinary"), F.expr(
        "count_if(is_toxic) AS toxic"
    )
    return lookup_join(
        occurrences.distinct()
        .groupBy("key", "history", "word", "stem")
        .agg(*class_counts),
        keys,
        "key",
        "semi",
    )


def _interpolate(
    ngrams: pd.DataFrame, counts: pd.DataFrame, totals: pd.DataFrame, discount: float
) -> ToxicityModel:
    """Convert continuation counts to probabilities, assigning the remaining mass to the next lower order."""
    order = ngrams.index % 4
    discounted = (ngrams[list(CLASSES)] - discount).clip(lower=0)
    pooled = counts.sum(axis=1).to_frame() / totals["tokens"].sum()

    def lookup(key_col: str, table: pd.DataFrame) -> np.ndarray:
        return table.reindex(ngrams[key_col], fill_value=0).to_numpy()

    stem_mass = discounted[order == _STEM] / totals["word_types"]
    word_mass = discounted[order == _WORD] / totals["pair_types"]
    pair_mass = (discounted / lookup("history", counts).clip(min=1))[order == _PAIR]
    stem_backoff = 1 - stem_mass.sum()
    word_backoff = 1 - word_mass.sum()
    history_backoffs = 1 - pair_mass.groupby(ngrams["history"]).sum()

    stem_probs = lookup("stem", stem_mass) + stem_backoff.to_numpy() * lookup(
        "stem", pooled
    )
    word_probs = lookup(
        "word", word_mass
    ) + word_backoff.to_numpy() * stem_probs * lookup("word", pooled) / lookup(
        "stem", pooled
    )
    pair_probs = (
        pair_mass.reindex(ngrams.index).to_numpy()
        + lookup("history", history_backoffs) * word_probs
    )
    tables = (
        pd.DataFrame(probs, ngrams.index, CLASSES)[order == n]
        for n, probs in enumerate([stem_probs, word_probs, pair_probs])
    )
    return ToxicityModel(*tables, history_backoffs, stem_backoff, word_backoff)


def _interpolate_stored(
    ngrams: DataFrame, counts: DataFrame, totals: pd.DataFrame, discount: float
) -> StoredToxicityModel:
    """Compute the equivalent of ``_interpolate`` using Spark joins.

    An n-gram's weight is its log-likelihood ratio minus the log-likelihood ratio it backs off to.
    """
    order = F.expr("key & 3")

    def per_class_struct(class_expr: Callable[[str], Column]) -> Column:
        return F.struct(*(class_expr(label).alias(label) for label in CLASSES))

    def log_ratio(class_expr: Callable[[str], Column]) -> Column:
        return F.log(class_expr("toxic") / class_expr("ordinary"))

    def discounted_count(count_col: str) -> Column:
        return F.greatest(F.zeroifnull(count_col) - discount, F.lit(0.0))

    def discounted_mass(count_col: str, label: str, total_col: str) -> Column:
        return discounted_count(count_col) / float(totals[total_col][label])

    def pair_mass(label: str) -> Column:
        return discounted_count(label) / F.greatest(f"history_count.{label}", F.lit(1))

    def compute_backoff(ngram_order: int, total_col: str) -> dict[str, float]:
        remaining_mass = per_class_struct(
            lambda label: 1
            - F.zeroifnull(F.sum(discounted_mass(label, label, total_col)))
        )
        return (
            ngrams.where(order == ngram_order).agg(remaining_mass).first()[0].asDict()
        )

    def pooled_prob(key_col: str) -> Column:
        return F.expr(f"{key_col}_count.ordinary + {key_col}_count.toxic") / float(
            totals["tokens"].sum()
        )

    def join_class_values(
        df: DataFrame, table: DataFrame, key_col: str, suffix: str
    ) -> DataFrame:
        values = table.select(
            F.col("key").alias(key_col), F.struct(*CLASSES).alias(f"{key_col}_{suffix}")
        )
        return lookup_join(df, values, key_col)

    stem_backoff = compute_backoff(_STEM, "word_types")
    word_backoff = compute_backoff(_WORD, "pair_types")

    def stem_prob(label: str) -> Column:
        return discounted_mass(
            f"stem_kept.{label}", label, "word_types"
        ) + stem_backoff[label] * pooled_prob("stem")

    def word_backoff_prob(label: str) -> Column:
        return (
            word_backoff[label]
            * stem_prob(label)
            * pooled_prob("word")
            / pooled_prob("stem")
        )

    def word_prob(label: str) -> Column:
        return discounted_mass(
            f"word_kept.{label}", label, "pair_types"
        ) + word_backoff_prob(label)

    def pair_backoff_prob(label: str) -> Column:
        return F.col(f"history_backoff.{label}") * word_prob(label)

    joined = join_class_values(ngrams, counts, "history", "count")
    by_history = joined.where(order == _PAIR).groupBy(F.col("history").alias("key"))
    history_backoffs = by_history.agg(
        *((1 - F.sum(pair_mass(label))).alias(label) for label in CLASSES)
    )
    for table, suffix in (counts, "count"), (ngrams.where(order != _PAIR), "kept"):
        joined = join_class_values(
            join_class_values(joined, table, "stem", suffix), table, "word", suffix
        )
    stem_log_ratio, word_log_ratio = (
        math.log(backoff["toxic"] / backoff["ordinary"])
        for backoff in (stem_backoff, word_backoff)
    )
    weight = (
        F.when(order == _STEM, log_ratio(stem_prob) - stem_log_ratio)
        .when(order == _WORD, log_ratio(word_prob) - log_ratio(word_backoff_prob))
        .otherwise(
            log_ratio(lambda label: pair_mass(label) + pair_backoff_prob(label))
            - log_ratio(pair_backoff_prob)
        )
    )
    weights = join_class_values(joined, history_backoffs, "history", "backoff").select(
        "key", weight.alias("weight")
    )
    weights = weights.union(
        history_backoffs.select(F.expr(f"key | {_HISTORY}"), log_ratio(F.col))
    )
    return StoredToxicityModel(scratch_table(weights), stem_log_ratio + word_log_ratio)


def log_likelihood_margin(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the per-word log-likelihood ratio (toxic versus ordinary) of the ``text`` column."""
    components = (
        model.stem_backoff,
        model.word_backoff,
        model.stems,
        model.words,
        model.histories,
        model.pairs,
    )
    stem_backoff, word_backoff, *tables = (
        np.log(probs["toxic"] / probs["ordinary"]) for probs in components
    )
    broadcast_tables = spark.sparkContext.broadcast(tables)

    def fill_log_ratios(
        table: pd.Series, keys: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        indices = table.index.get_indexer(keys)
        matches = np.flatnonzero(indices >= 0)
        out[matches] = table.to_numpy()[indices[matches]]
        return out

    def make_scorer() -> Callable[[pa.Array], pa.Array]:
        folding_table, (stems, words, histories, pairs) = (
            get_case_folding_table(),
            broadcast_tables.value,
        )

        def compute_margins(texts: pa.Array) -> pa.Array:
            tokens = tokenize_texts(texts, folding_table)
            log_ratios = fill_log_ratios(
                stems, tokens.stem, np.full(len(tokens.word), stem_backoff)
            )
            log_ratios = fill_log_ratios(words, tokens.word, log_ratios + word_backoff)
            log_ratios += fill_log_ratios(
                histories, tokens.history, np.zeros(len(tokens.word))
            )
            totals = np.bincount(
                tokens.text, fill_log_ratios(pairs, tokens.pair, log_ratios), len(texts)
            )
            word_counts = np.bincount(tokens.text, minlength=len(texts))
            return pa.array(
                np.where(
                    word_counts > 0,
                    totals / np.maximum(word_counts, 1),
                    stem_backoff + word_backoff,
                )
            )

        return compute_margins

    return apply_text_udf(make_scorer, "double")


def _with_margin_columns(
    docs: DataFrame, model: Model
) -> tuple[DataFrame, Column, list[str]]:
    """Return ``docs`` with any temporary scoring columns, the margin expression, and the temporary column names."""
    if isinstance(model, ToxicityModel):
        return docs, log_likelihood_margin(docs.sparkSession, model), []

    broadcast_filter = broadcast_with_classes(
        docs.sparkSession, KeyFilter(model.weights, model.weights.count())
    )

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count each text's n-grams that pass the Bloom filter. ``n_words`` is nonzero only on a text's first row."""
        folding_table = get_case_folding_table()
        for batch in slice_batches(batches):
            tokens = tokenize_texts(batch["text"], folding_table)
            keys = np.r_[
                tokens.stem, tokens.word, tokens.history | _HISTORY, tokens.pair
            ]
            is_candidate = broadcast_filter.value.may_hold(keys)
            key_indices, keys = pd.factorize(keys[is_candidate])
            flat_indices, counts = np.unique(
                np.tile(tokens.text, 4)[is_candidate] * len(keys) + key_indices,
                return_counts=True,
            )
            text_indices, key_indices = np.divmod(flat_indices, len(keys))
            columns = {
                "digest": batch["digest"].take(text_indices),
                "key": keys[key_indices],
                "n": counts,
            }
            yield pa.record_batch(
                columns
                | {
                    "n_words": np.bincount(tokens.text)[text_indices]
                    * mark_run_starts(text_indices)
                }
            )

    digest = F.unhex(F.sha2(sanitised_text(), 256))
    texts = docs.select(digest.alias("digest"), sanitised_text().alias("text"))
    weighted = lookup_join(
        texts.mapInArrow(
            count_candidates, "digest binary, key long, n long, n_words long"
        ),
        model.weights,
        "key",
    )
    # Avoid collisions by making the temporary names longer than any column name in ``docs``.
    digest_col, mean_col = (
        name + "_" * max(map(len, docs.columns)) for name in ("_digest", "_mean")
    )
    # Duplicate texts scale both sums equally, so the ratio is unaffected.
    mean_weight = F.expr(f"sum(n * weight) / sum(n_words) AS {mean_col}")
    with frugal(docs.sparkSession):
        means = materialize_lookup(
            weighted.groupBy(F.col("digest").alias(digest_col)).agg(mean_weight)
        )
    return (
        lookup_join(docs.withColumn(digest_col, digest), means, digest_col),
        model.backoff + F.zeroifnull(mean_col),
        [digest_col, mean_col],
    )


def _margin_to_probability(margin: Column, model: Model) -> Column:
    return 1 / (1 + F.exp(-(model.slope * margin + model.intercept)))


def _calibrate_model(model: Model, examples: DataFrame) -> Model:
    """Fit the logistic calibration to a histogram of all training margins, which has at most 40,002 rows."""
    clipped = F.greatest(F.least("margin", F.lit(1.0)), F.lit(-1.0))
    df, margin, _ = _with_margin_columns(examples, model)
    scored = df.withColumn("margin", margin)
    histogram = (
        scored.groupBy(F.round(clipped, 4).alias("margin"), "is_toxic")
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by([("margin", "ascending"), ("is_toxic", "ascending")])
    # Add one ordinary pseudo-example at margin 0 so that the model predicts "not toxic" when there is no signal.
    x, y, weight = (
        np.append(column.to_numpy(), extra)
        for column, extra in zip(histogram.columns, (0.0, 0, 1))
    )
    scale = max(np.sqrt(np.cov(x, fweights=weight, bias=True)), 1e-4)
    features = np.column_stack([x / scale, np.ones(len(x))])
    coefs = np.zeros(2)
    ridge = 0.01
    for _ in range(50):
        predicted = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weight * (predicted - y)) + ridge * coefs
        hessian = (
            features.T * weight * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient)
    return replace(model, slope=float(coefs[0] / scale), intercept=float(coefs[1]))
