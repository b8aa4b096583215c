"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from demarc.kernels.ragged import nest, unnest
from demarc.llm.text import iter_text_slices

REMEMBERED_BYTES = 32 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Limit the input per call: the tokenizer's result objects use on the order of a hundred bytes per token.
_BYTES_PER_CALL = 1 << 16
_WORDS_PER_TEXT = 128
_MARKER = "\x01"
# Latin letters, whose lowercasing is context-independent, followed by optional trailing punctuation.
_PLAIN_WORD_PATTERN = "^([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&)*,.:;?]*)$"


class Encoder:
    """Encodes texts as token id lists terminated by ``end_id``. Broadcast it so that each worker loads it once.

    ``by_word`` encodes each distinct word once and caches the result, up to ``REMEMBERED_BYTES``, producing the same
    ids several times faster. It requires a lowercase vocabulary that drops whitespace and never merges across
    whitespace or from letters into punctuation.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False):
        self.definition = Path(path).read_text("utf-8")
        self.end_id = end_id
        self.by_word = by_word
        self._tokenizer: Tokenizer | None = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.by_word:
            ids, offsets = unnest(
                _encode_by_word(
                    texts,
                    lambda words: _encode_by_word(
                        _normalise_word_forms(words), self._recall
                    ),
                )
            )
        else:
            ids, offsets = unnest(self._compute(texts))
        return nest(
            np.insert(ids.to_numpy(), offsets[1:], self.end_id),
            offsets + np.arange(len(offsets)),
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding only the cache misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._compute_words(words.take(misses))])
        if self._words.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_indices)

    def _compute_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per text, each followed by a marker, to reduce the tokenizer's per-text overhead."""
        offsets = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
        packed_texts = pc.binary_join(
            nest(pc.binary_join_element_wise(words, _MARKER, " "), offsets), " "
        )
        marker_ids, ids = (
            self._compute(texts).flatten().to_numpy()
            for texts in (pa.array([_MARKER]), packed_texts)
        )
        word_ends = np.flatnonzero(np.isin(ids, marker_ids))
        if len(marker_ids) != 1 or len(word_ends) != len(words):
            return self._compute(words)
        return nest(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _compute(self, texts: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            # Disable tokenizer parallelism because Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self.definition)
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for text_slice in iter_text_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


def load_word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the lowercase word BPE (49,408 ids, end id 1) from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoder(os.path.join(directory, "word_bpe_49k.json"), end_id=1, by_word=True)


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``encode`` to the distinct words in ``texts`` and reassemble the token ids for each text."""
    words, word_offsets = unnest(pc.ascii_split_whitespace(texts))
    words = pc.dictionary_encode(words)
    ids, id_offsets = unnest(encode(words.dictionary).take(words.indices))
    return nest(ids, id_offsets[word_offsets])


def _normalise_word_forms(words: pa.Array) -> pa.Array:
    """Normalise "Word," to "word ," so that case and punctuation variants share one cache entry."""
    separated = pc.replace_substring_regex(words, _PLAIN_WORD_PATTERN, r"\1 \2")
    return pc.if_else(pc.equal(separated, words), words, pc.utf8_lower(separated))
