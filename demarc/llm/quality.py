"""Text quality filters based on word counts, repetition and compression ratios.

Prose has a typical compression ratio that decreases with length. Text far below the expected band for its length is
repetitive, and text above it is noise, such as encoded data. Both the full text and fixed-size chunks are checked:
the former catches long-range repetition, and the latter catches a mix of filler and noise that averages out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.kernels.ragged import (
    expand_ranges,
    offsets_to_parent_indices,
    mark_run_starts,
)
from demarc.llm.tables import read_documents
from demarc.llm.text import (
    Words,
    to_code_points,
    mix64,
    split_on_whitespace,
    apply_text_udf,
    hash_word_windows,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

_WHITESPACE = " \t\n\v\f\r"
_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_chunks",
    "n_odd_chunks",
    "odd_run",
)
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_FIELDS),
        "ratio double",
        "min_ratio double",
        "max_ratio double",
    ]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. ``bands`` lists byte lengths with their min and max compressed-to-raw size ratios.

    Bounds are interpolated between lengths on a log scale and apply to zstandard at ``level``. Chunks outside their
    band are outliers. A text may have up to ``max_odd_chunk_percent`` percent outliers, and ``max_odd_run`` in a row.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.45, 1.30),
        (256, 0.36, 0.92),
        (1024, 0.28, 0.76),
        (2048, 0.24, 0.72),
        (16384, 0.18, 0.66),
        (262144, 0.14, 0.62),
    )
    level: int = 3
    chunk_bytes: int = 2048
    max_odd_chunk_percent: int = 50
    max_odd_run: int = 3

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        lengths, min_ratios, max_ratios = zip(*sorted(self.bands))
        log_bytes = np.log(np.maximum(n_bytes, 1))
        log_lengths = np.log(lengths)
        return np.interp(log_bytes, log_lengths, min_ratios), np.interp(
            log_bytes, log_lengths, max_ratios
        )


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    output_col: str = "quality",
) -> DataFrame:
    """Add or replace the struct column ``output_col`` with text metrics, ``base_failed``, ``reason`` and ``kept``.

    ``reason`` is the first failed check among ``too_short``, ``repeated_words``, ``repetitive``, ``incompressible``
    and ``odd_chunks``, or null if all pass. Null or empty texts have zero counts and ratio 1, and fail as too short.
    Rows are processed independently, regardless of ids and duplicates.
    """

    def build_metrics_fn() -> Callable[[pa.Array], pa.Array]:
        compressor = zstandard.ZstdCompressor(thresholds.level)

        def compute_metrics(texts: pa.Array) -> pa.Array:
            return pa.record_batch(
                _compute_text_counts(texts)
                | _compute_compression_metrics(texts, compressor, thresholds)
            ).to_struct_array()

        return compute_metrics

    metrics = F.col(output_col)
    too_short = metrics["n_words"] < thresholds.min_words
    too_many_repeats = (
        100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * metrics["n_words"]
    )
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(metrics["ratio"] < metrics["min_ratio"], "repetitive")
        .when(metrics["ratio"] > metrics["max_ratio"], "incompressible")
        .when(
            100 * metrics["n_odd_chunks"]
            > thresholds.max_odd_chunk_percent * metrics["n_chunks"],
            "odd_chunks",
        )
        .when(metrics["odd_run"] > thresholds.max_odd_run, "odd_chunks")
    )
    result = metrics.withField("base_failed", too_short | too_many_repeats).withField(
        "reason", reason
    )
    metrics_df = docs.withColumn(
        output_col, apply_text_udf(build_metrics_fn, _METRICS_SCHEMA)
    )
    return metrics_df.withColumn(output_col, result.withField("kept", reason.isNull()))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the filters."""
    report_fields = [*_COUNT_FIELDS[:5], "base_failed", "kept", "reason", "ratio"]
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *(f"quality.{name}" for name in report_fields)
    )


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    chars = to_code_points(texts)
    words = split_on_whitespace(chars)
    text_idx = offsets_to_parent_indices(words.offsets)
    is_symbol = np.isin(np.arange(128), [*map(ord, SYMBOLS)]).take(
        chars.codes, mode="clip"
    )
    lines_per_text = (
        [line for line in text.split("\n") if line.strip(_WHITESPACE)]
        for text in texts.to_pylist()
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.bincount(
            text_idx, words.ends - words.starts, len(texts)
        ).astype(np.int64),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol), chars.offsets)),
        "n_dup_lines": np.fromiter(
            (len(lines) - len(set(lines)) for lines in lines_per_text), np.int64
        ),
        "n_repeat_words": _count_repeated_words(words, text_idx),
    }


def _count_repeated_words(words: Words, text_idx: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    hashes, window_sizes = hash_word_windows(words, REPEAT_WINDOW)
    window_starts = np.flatnonzero(window_sizes == REPEAT_WINDOW)
    keys = hashes[window_starts] + mix64(text_idx[window_starts])
    sorted_keys = np.sort(keys)
    window_starts = window_starts[
        np.isin(keys, sorted_keys[~mark_run_starts(sorted_keys)])
    ]
    newly_covered = np.minimum(
        np.diff(window_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(
        text_idx[window_starts], newly_covered, len(words.offsets) - 1
    ).astype(np.int64)


def _compute_compression_metrics(
    texts: pa.Array, compressor: zstandard.ZstdCompressor, thresholds: QualityThresholds
) -> dict[str, np.ndarray]:
    """Compute compression metrics for full texts and their chunks. The last chunk is aligned to the end of the text."""
    encoded = texts.cast(pa.binary()).to_pylist()
    chunk_bytes = thresholds.chunk_bytes
    sizes = np.fromiter(map(len, encoded), np.int64)
    compressed_sizes = np.fromiter(
        (len(compressor.compress(data)) for data in encoded), np.int64
    )
    n_chunks = np.where(sizes > chunk_bytes, -(-sizes // chunk_bytes), 0)
    text_idx, chunk_idx = expand_ranges(np.zeros_like(sizes), n_chunks)
    starts = np.minimum(chunk_idx * chunk_bytes, sizes[text_idx] - chunk_bytes)
    chunks = (
        encoded[row][start : start + chunk_bytes]
        for row, start in zip(text_idx.tolist(), starts.tolist())
    )
    chunk_ratios = (
        np.fromiter((len(compressor.compress(chunk)) for chunk in chunks), np.int64)
        / chunk_bytes
    )
    (min_ratios, max_ratios), (min_chunk_ratio, max_chunk_ratio) = thresholds.band(
        sizes
    ), thresholds.band(chunk_bytes)
    is_outlier = (chunk_ratios < min_chunk_ratio) | (chunk_ratios > max_chunk_ratio)
    run_starts = np.flatnonzero(mark_run_starts(text_idx, is_outlier))
    longest_run = np.zeros_like(sizes)
    # Measure runs by the bytes they cover, because the last chunk overlaps the previous one.
    run_bytes = (
        np.maximum.reduceat(starts, run_starts) + chunk_bytes - starts[run_starts]
    )
    np.maximum.at(
        longest_run,
        text_idx[run_starts],
        run_bytes // chunk_bytes * is_outlier[run_starts],
    )
    return {
        "n_chunks": n_chunks,
        "n_odd_chunks": np.bincount(text_idx[is_outlier], minlength=len(sizes)),
        "odd_run": longest_run,
        "ratio": np.where(sizes > 0, compressed_sizes / np.maximum(sizes, 1), 1.0),
        "min_ratio": min_ratios,
        "max_ratio": max_ratios,
    }
