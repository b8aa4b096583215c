"""Word casing statistics for distinguishing proper names from capitalised ordinary words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarc.llm.text import (
    to_code_points,
    get_case_folding_table,
    frugal,
    slice_batches,
    sanitised_text,
    find_words,
)
from demarc.workspace import ScratchTables, save_with_metrics

# Usage classes: ordinary words are mostly lowercase, and function words are very frequent ordinary words.
UNKNOWN, ORDINARY, FUNCTION_WORD = range(3)

_LOWER_PER_CAPITAL = 3
_FUNCTION_SHARE, _FUNCTION_COUNT = 1e-3, 20
_COUNTING_BYTES = 1 << 20


def compute_usage(
    n_lower: np.ndarray, n_capital: np.ndarray, n_words: np.ndarray | int
) -> np.ndarray:
    """Classify words by their lowercase and capitalised occurrence counts, out of ``n_words`` total words."""
    is_ordinary = n_lower >= _LOWER_PER_CAPITAL * np.maximum(n_capital, 1)
    is_frequent = n_lower >= np.maximum(_FUNCTION_SHARE * n_words, _FUNCTION_COUNT)
    return is_ordinary * np.where(is_frequent, FUNCTION_WORD, ORDINARY)


def compute_word_usage(docs: DataFrame, min_frequency: float = 1e-6) -> pd.Series:
    """Return the usage class of each frequent ordinary word, indexed by word hash.

    A word is included if its lowercase occurrences make up at least ``min_frequency`` of the corpus, so there are at
    most ``1 / min_frequency`` entries. Null and empty texts are ignored, and rows are not deduplicated.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding_table = get_case_folding_table()
        for batch in slice_batches(batches, _COUNTING_BYTES):
            chars = to_code_points(batch["text"])
            folded = folding_table.take(chars.codes)
            words = find_words(chars._replace(codes=folded), folded != 0)
            word_idx, hashes = pd.factorize(words.hashes.view(np.int64))
            n_capital = np.bincount(
                word_idx[folded[words.starts] != chars.codes[words.starts]],
                minlength=len(hashes),
            )
            yield pa.record_batch(
                {
                    "word": hashes,
                    "n_lower": np.bincount(word_idx) - n_capital,
                    "n_capital": n_capital,
                }
            )

    counts = docs.select(sanitised_text().alias("text")).mapInArrow(
        count_words, "word long, n_lower long, n_capital long"
    )
    counts = counts.groupBy("word").agg(
        F.sum("n_lower").alias("n_lower"), F.sum("n_capital").alias("n_capital")
    )
    with ScratchTables() as scratch, frugal(docs.sparkSession):
        ordinary_words, metrics = save_with_metrics(
            counts,
            lambda df: scratch.table(
                df.where(f"n_lower >= {_LOWER_PER_CAPITAL} * greatest(n_capital, 1)")
            ),
            n_words="zeroifnull(sum(n_lower + n_capital))",
        )
        frequent_words = ordinary_words.where(
            F.col("n_lower") >= min_frequency * metrics["n_words"]
        ).toArrow()
    hashes, n_lower, n_capital = (
        column.to_numpy() for column in frequent_words.columns
    )
    return pd.Series(
        compute_usage(n_lower, n_capital, metrics["n_words"]),
        hashes.view(np.uint64),
        np.int8,
    )
