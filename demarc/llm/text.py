"""Utilities for processing text batches as flat NumPy arrays of code points and word hashes."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from demarc.kernels.ragged import iter_bounded_slices, counts_to_offsets
from demarc.workspace import eager_shuffle_cleanup, setting

WHITESPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITESPACE}]+"

# Bytes of text per NumPy call: large enough to amortise the call overhead, small enough to fit in the CPU cache.
SLICE_BYTES = 1 << 18
BATCH_BYTES = 1 << 22

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Characters(NamedTuple):
    """Concatenated texts: ``codes[offsets[i]:offsets[i + 1]]`` holds text ``i`` and a trailing line feed."""

    codes: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word positions in ``Characters.codes``, with hashes. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size and clean up shuffle files eagerly while running resource-intensive actions."""
    with setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    ), eager_shuffle_cleanup(spark):
        yield


def sanitised_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def apply_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    returns: str,
    column: str = "text",
) -> Column:
    """Apply an Arrow UDF to a text column.

    Each task calls ``make_transform`` once, then applies the returned function to slices of whole texts.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            yield pa.concat_arrays(
                [transform(texts[chunk]) for chunk in iter_text_slices(texts)]
            )

    # Mark the UDF as nondeterministic, or Catalyst would re-evaluate it for every filter on its result.
    return F.arrow_udf(transform_batches, returns).asNondeterministic()(
        sanitised_text(column)
    )


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``n_bytes``, exceeding that by at most one text. Texts are never split."""
    return iter_bounded_slices(pc.binary_length(texts).to_numpy() + 1, n_bytes)


def slice_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying ``iter_text_slices`` to their ``text`` column."""
    # Workers are reused, and Arrow's allocator would otherwise retain the memory used by earlier tasks.
    pa.default_memory_pool().release_unused()
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_text_slices(batch["text"], n_bytes)
    )


def to_code_points(texts: pa.Array) -> Characters:
    strings = texts.to_pylist()
    codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    return Characters(
        codes, counts_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
    )


def get_case_folding_table() -> np.ndarray:
    """Return a lookup table that maps alphanumeric code points to lower case and all others to 0."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = table.view("U1")
    table[~np.strings.isalnum(chars)] = 0
    upper_codes = np.flatnonzero(np.strings.isupper(chars))
    table[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + GOLDEN
    values ^= values >> 30
    values *= _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def hash_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each consecutive run of ``values``, given the run ``lengths``. Runs must be non-empty."""
    run_starts = counts_to_offsets(lengths)[:-1]
    positions = np.arange(len(values))
    positions -= np.repeat(run_starts, lengths)
    terms = mix64(np.arange(lengths.max(initial=0))).take(positions)
    terms *= values
    return mix64(np.add.reduceat(terms, run_starts) + lengths.astype(np.uint64))


def find_words(chars: Characters, in_word: np.ndarray) -> Words:
    """Return the maximal runs of characters selected by the ``in_word`` mask, which must exclude line feeds."""
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        starts,
        ends,
        hash_runs(chars.codes[in_word], ends - starts),
        np.searchsorted(starts, chars.offsets),
    )


def split_on_whitespace(chars: Characters) -> Words:
    """Split texts on ASCII whitespace, which is equivalent to matching ``WORD``."""
    return find_words(
        chars, (chars.codes != 0x20) & ((chars.codes < 0x09) | (chars.codes > 0x0D))
    )


def hash_word_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and length of the ``width``-word window starting at each word, truncated at the end of its text."""
    n_words = len(words.hashes)
    window_lengths = np.minimum(
        np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(n_words), width
    )
    padded = np.pad(words.hashes, (0, width))
    hashes = np.zeros(n_words, np.uint64)
    for offset, factor in enumerate(mix64(np.arange(width)) | 1):
        hashes += padded[offset : offset + n_words] * (window_lengths > offset) * factor
    return mix64(hashes), window_lengths
