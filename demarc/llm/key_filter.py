"""A size-bounded Bloom filter for dropping most non-matching rows before a join shuffles them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 22
# Each key sets three bits in one word. These bit offsets into the key select the three bits and the word index.
_BIT_PLACES, _WORD_PLACE = (8, 14, 20), 26


class KeyFilter:
    """A Bloom filter over a ``key`` column of 64-bit hashes.

    Allocates at least one word per key, up to 32 MB. Beyond that, the false positive rate increases.
    """

    def __init__(self, keys: DataFrame, n_keys: int):
        self._words = np.zeros(
            min(1 << max(n_keys.bit_length(), 10), MAX_WORDS), np.int64
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_PLACES
        )
        word_index = F.expr(
            f"shiftright(key, {_WORD_PLACE}) & {len(self._words) - 1} AS word"
        )
        word_masks = (
            keys.groupBy(word_index)
            .agg(F.expr(f"bit_or({mask_expr}) AS bits"))
            .toArrow()
        )
        self._words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        words = self._words.take(keys >> _WORD_PLACE & len(self._words) - 1)
        return (
            np.bitwise_and.reduce(
                [words >> (keys >> shift & 63) for shift in _BIT_PLACES]
            )
            & 1
            == 1
        )
