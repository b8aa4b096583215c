"""A skip-chain conditional random field for detecting names and identifiers (Sutton and McCallum, 2004).

Candidates are tokens that are capitalised or contain a digit, and tokens in a caseless script next to a cue such as
"Dr" or "passport". They and their repeats are variables; other tokens are fixed as "no entity" and serve as context.
Words that are mostly lower case in the corpus or the text itself are not candidates at the start of a sentence, the
most frequent of them are never candidates, and none of them propagates a label to its lower-case occurrences.

Chain edges connect adjacent variables. Skip edges connect distant mentions of a token, ignoring case and a trailing
"s": each candidate to the previous one, and every mention to the first that follows a cue or matches a pattern.
The graph has cycles, so both training and inference compute marginals with loopy belief propagation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from demarc.kernels.links import find_connected_components
from demarc.kernels.ragged import (
    argmax_per_group,
    expand_ranges,
    counts_to_offsets,
    offsets_to_parent_indices,
    mark_run_starts,
)
from demarc.llm.text import (
    Characters,
    Words,
    to_code_points,
    get_case_folding_table,
    hash_runs,
    mix64,
    find_words,
)
from demarc.llm.word_usage import ORDINARY, UNKNOWN, compute_usage

ENTITY_KINDS = ("name", "identifier")

# Cue words that precede an entity, appear between such a word and the entity, or follow a name.
CUES = {
    "title": "mr mrs ms dr prof herr frau monsieur madame mme señor señora".split(),
    "person": "dear name signed regards sincerely author patient".split(),
    "record": "passport ssn iban account customer employee id".split(),
    "filler": "is by no nr number".split(),
    "speech": "said says wrote writes".split(),
}

Span = tuple[str, int, int]

_N_LABELS = 1 + len(ENTITY_KINDS)
# A neighbour's role is one of: none, a cue class, a lower-case title, a capitalised word in mid-sentence, or such a
# word before a speech verb.
_N_ROLES = 4 + len(CUES)
_TITLE, _PERSON, _RECORD, _FILLER, _SPEECH, _SMALL_TITLE, _PROPER, _SPEAKER = range(
    1, _N_ROLES
)
_CAPITALISED, _COMMON, _INITIAL, _PARTICLE, _SHORT_NUMBER, _LONG_NUMBER, _REPEAT = (
    _SHAPES
) = range(7)
_JOINED, _FULL_STOP, _COLON, _APART = _GAPS = range(4)
_CHAIN, _SKIP, _SKIP_FROM_CUE = _EDGES = range(3)
# Feature templates combine a token's shape with: nothing; the preceding role and gap; two preceding roles and that gap;
# the following role and gap; the following role and whether the token is short and sentence-initial, like a pronoun.
_NEIGHBOUR_DIMS = (_N_ROLES, len(_GAPS))
_TEMPLATES = [
    (len(_SHAPES), *dims)
    for dims in (
        (),
        _NEIGHBOUR_DIMS,
        (_N_ROLES, *_NEIGHBOUR_DIMS),
        _NEIGHBOUR_DIMS,
        (_N_ROLES, 2),
    )
]
_FEATURE_OFFSETS = counts_to_offsets(
    np.array([np.prod(template) for template in _TEMPLATES])
)
_PARTICLE_LENGTH = 3
_BRIEF_LENGTH = 4
_LONG_NUMBER_LENGTH = 6
_N_SWEEPS = 6


class Graph(NamedTuple):
    """Variables with their text index, span, features per template and cue flag; edges ``a - b`` with a ``kind``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    is_cued: np.ndarray
    a: np.ndarray
    b: np.ndarray
    kind: np.ndarray


class NumberSpan(NamedTuple):
    """A span treated as one token regardless of separators between its ``digits``. A pattern match counts as cued."""

    text: int
    start: int
    end: int
    digits: str
    is_matched: bool


class GraphBuilder:
    """Builds one graph per batch, with no edges between texts. ``usage`` is a corpus's ``compute_word_usage`` result."""

    def __init__(self, usage: pd.Series | None = None) -> None:
        self._corpus_usage = usage
        self._folding = get_case_folding_table()
        cues = to_code_points(pa.array([" ".join(words) for words in CUES.values()]))
        words = find_words(cues, self._folding[cues.codes] != 0)
        self._cue_words = pd.Index(words.hashes)
        self._cue_classes = np.append(
            np.repeat(np.arange(len(CUES)) + 1, np.diff(words.offsets)), 0
        )

    def build(self, texts: pa.Array, numbers: Sequence[NumberSpan] = ()) -> Graph:
        chars = to_code_points(texts)
        folded = self._folding.take(chars.codes)
        words = _tokenize(chars, folded, numbers)
        cue = self._cue_classes[self._cue_words.get_indexer(words.hashes)]
        has_digit, is_matched = np.zeros((2, len(cue)), bool)
        has_digit[
            np.searchsorted(words.ends, np.flatnonzero(_is_digit(folded)), "right")
        ] = True

        text_idx = offsets_to_parent_indices(words.offsets)
        length = words.ends - words.starts
        stem_length = length - ((length > 3) & (folded[words.ends - 1] == ord("s")))
        key = hash_runs(
            folded[expand_ranges(words.starts, stem_length)[1]], stem_length
        )
        for number in numbers:
            number_idx = np.searchsorted(
                words.ends, chars.offsets[number.text] + number.start, "right"
            )
            key[number_idx], is_matched[number_idx] = (
                int(number.digits),
                number.is_matched,
            )
        key += mix64(text_idx)

        def neighbour(values: np.ndarray, distance: int) -> np.ndarray:
            return np.roll(values, -distance) * in_bounds[distance]

        position = np.arange(len(cue)) - words.offsets[text_idx]
        n_tokens = np.diff(words.offsets)[text_idx]
        in_bounds = {
            distance: (position >= -distance) & (position < n_tokens - distance)
            for distance in (-2, -1, 1, 2)
        }
        first_char = chars.codes[words.starts]
        gap = np.where(position > 0, _classify_preceding_gaps(chars, words), _FULL_STOP)
        gap[is_matched] = _COLON
        has_capital = folded[words.starts] != first_char
        is_lower = np.strings.islower(first_char.view("U1"))
        cue[(cue == _TITLE) & is_lower] = _SMALL_TITLE
        usage = self._usage(words, text_idx, has_capital)
        after_title = neighbour(cue == _TITLE, -1) & (gap <= _FULL_STOP)
        # Any word can be capitalised at the start of a sentence.
        starts_sentence = (
            np.isin(gap, [_FULL_STOP, _APART])
            & ~after_title
            & ~neighbour(has_capital & (length == 1), -1)
        )
        is_proper = (
            has_capital
            & (cue == 0)
            & ((usage == UNKNOWN) | (usage == ORDINARY) & ~starts_sentence)
        )
        is_initial = (
            has_capital
            & (length == 1)
            & (is_proper | (neighbour(gap, 1) == _FULL_STOP))
        )

        is_short_lower = (
            is_lower & (length <= _PARTICLE_LENGTH) & (cue == 0) & ~has_digit
        )
        precedes_name = is_short_lower & neighbour(is_proper & (gap == _JOINED), 1)
        is_particle = (
            is_short_lower
            & after_title
            & (precedes_name | neighbour(precedes_name & (gap == _JOINED), 1))
        )
        is_particle |= precedes_name & neighbour(is_particle, -1)

        # A cue applies only within its sentence. The full stop of an abbreviation is not a sentence boundary.
        role = np.where(is_proper & ~starts_sentence, _PROPER, cue)
        role[
            (role == _FILLER)
            & neighbour(role == _RECORD, -1)
            & neighbour(role == _FILLER, 1)
        ] = _RECORD
        prev_role, next_role = neighbour(role, -1), neighbour(
            role * (gap == _JOINED), 1
        )
        prev_role = np.where(
            is_matched,
            _RECORD,
            prev_role
            * (~starts_sentence | (prev_role == _FILLER) & (gap == _FULL_STOP)),
        )
        next_role[(next_role == _PROPER) & neighbour(next_role == _SPEECH, 1)] = (
            _SPEAKER
        )
        prev2_role = neighbour(prev_role * (gap == _JOINED), -1) * ~is_matched
        prev2_role *= (prev_role == _FILLER) | (prev_role == _TITLE) & (
            prev2_role == _PROPER
        )
        leading_role = np.where(prev2_role > 0, prev2_role, prev_role)
        is_cued = np.isin(leading_role, [_TITLE, _PERSON, _RECORD, _SPEECH]) | (
            next_role == _SPEECH
        )
        is_caseless = (
            np.strings.isalpha(first_char.view("U1")) & ~is_lower & ~has_capital
        )
        is_candidate = (
            is_proper
            | is_initial
            | is_particle
            | (has_digit | is_caseless & is_cued) & (cue == 0)
        )
        # A single lower-case letter is a word such as "a", not a repeat of an initial.
        is_repeat = pd.Index(key).isin(key[is_candidate & ~is_particle]) & (
            (length > 1) | is_caseless
        )
        token_idx = np.flatnonzero(
            is_candidate | is_repeat & (cue == 0) & (usage == UNKNOWN)
        )

        number_shape = np.where(
            length >= _LONG_NUMBER_LENGTH, _LONG_NUMBER, _SHORT_NUMBER
        )
        shape = np.select(
            [
                mask[token_idx]
                for mask in (
                    ~is_candidate,
                    has_digit,
                    is_initial,
                    is_particle,
                    has_capital & (usage > 0),
                )
            ],
            [_REPEAT, number_shape[token_idx], _INITIAL, _PARTICLE, _COMMON],
            _CAPITALISED,
        )
        next_gap = np.where(in_bounds[1], np.roll(gap, -1), _FULL_STOP)[token_idx]
        is_short = length[token_idx] <= _BRIEF_LENGTH
        text_idx = text_idx[token_idx]
        start = words.starts[token_idx]
        end = words.ends[token_idx]
        key = key[token_idx]
        gap = gap[token_idx]
        # Common words can also follow cues, so a repeat gets its evidence only from the other mentions.
        prev2_role, prev_role, next_role, is_cued = (
            (context * is_candidate)[token_idx]
            for context in (prev2_role, prev_role, next_role, is_cued)
        )
        contexts = (
            (),
            (prev_role, gap),
            (prev2_role, prev_role, gap),
            (next_role, next_gap),
            (next_role, is_short & starts_sentence[token_idx]),
        )
        features = np.stack(
            [
                np.ravel_multi_index((shape, *context), dims)
                for context, dims in zip(contexts, _TEMPLATES)
            ]
        )
        features += _FEATURE_OFFSETS[:-1, None]

        continues_phrase = (gap[1:] == _JOINED) | (gap[1:] == _FULL_STOP) & (
            shape[:-1] == _INITIAL
        )
        chained = np.flatnonzero(
            continues_phrase & (np.diff(token_idx) == 1) & (np.diff(text_idx) == 0)
        )
        # Chain repeats only if the same bigram occurs in a cued phrase. Any other run would just reinforce itself.
        bigram = mix64(key[chained]) + key[chained + 1]
        is_candidate_pair = (shape[chained] != _REPEAT) & (
            shape[chained + 1] != _REPEAT
        )
        is_cued_pair = (
            is_candidate_pair
            & _in_cued_phrase(is_cued, chained[is_candidate_pair])[chained]
        )
        chained = chained[is_candidate_pair | np.isin(bigram, bigram[is_cued_pair])]
        edges = [
            (chained, chained + 1),
            *_build_skip_edges(text_idx, key, is_cued, chained, shape != _REPEAT),
        ]
        a, b = map(np.concatenate, zip(*edges))
        kind = np.repeat(_EDGES, [len(sources) for sources, _ in edges])
        return Graph(
            text_idx,
            start - chars.offsets[text_idx],
            end - chars.offsets[text_idx],
            features,
            is_cued,
            a,
            b,
            kind,
        )

    def _usage(
        self, words: Words, text_idx: np.ndarray, has_capital: np.ndarray
    ) -> np.ndarray:
        """Return each token's usage level in its own text or in the corpus, whichever is higher."""
        word_ids, distinct = pd.factorize(words.hashes + mix64(text_idx))
        counts = (
            np.bincount(word_ids[mask], minlength=len(distinct))[word_ids]
            for mask in (~has_capital, has_capital)
        )
        text_usage = compute_usage(*counts, np.diff(words.offsets)[text_idx])
        if self._corpus_usage is None:
            return text_usage
        return np.maximum(
            text_usage,
            self._corpus_usage.reindex(words.hashes, fill_value=UNKNOWN).to_numpy(),
        )


@dataclass(frozen=True)
class SkipChain:
    """The CRF's log-potentials: ``unary[label, feature]`` and ``pairwise[label of a, label of b, edge kind]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        steps: int = 120,
        l2_penalty: float = 0.1,
    ) -> SkipChain:
        """Maximise the L2-regularised likelihood of texts labelled with ``ENTITY_KINDS`` spans, using AdaGrad."""
        graph = GraphBuilder().build(
            pa.array([text for text, _ in examples], pa.string())
        )
        labels = np.zeros(len(graph.text), int)
        bounds = np.searchsorted(graph.text, range(len(examples) + 1))
        for (_, spans), first, last in zip(examples, bounds, bounds[1:]):
            for kind, start, end in spans:
                labels[
                    slice(
                        *first + np.searchsorted(graph.start[first:last], [start, end])
                    )
                ] = 1 + ENTITY_KINDS.index(kind)
        one_hot = np.eye(_N_LABELS)[:, labels]
        observed = _compute_feature_totals(
            graph, one_hot, one_hot[:, None, graph.a] * one_hot[None, :, graph.b]
        )

        weights, grad_sq_sums = (
            [np.zeros(totals.shape) for totals in observed] for _ in range(2)
        )
        for _ in range(steps):
            model = cls(*weights)
            beliefs, from_a, from_b = model._propagate(graph)
            joint = (
                np.exp(model.pairwise)[:, :, graph.kind]
                * from_a[:, None]
                * from_b[None, :]
            )
            expected = _compute_feature_totals(
                graph, beliefs, joint / joint.sum(axis=(0, 1))
            )
            for weight, grad_sq_sum, observed_totals, expected_totals in zip(
                weights, grad_sq_sums, observed, expected
            ):
                gradient = observed_totals - expected_totals - l2_penalty * weight
                grad_sq_sum += gradient**2
                weight += gradient / np.sqrt(grad_sq_sum + 1e-8)
        return cls(*weights)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the label probabilities of each variable, with "no entity" first."""
        return self._propagate(graph)[0]

    def spans(self, graph: Graph) -> Iterator[tuple[int, Span]]:
        """Yield the text index and span of each entity. Chained variables with the same label merge into one span.

        Mentions that only reinforce each other are not evidence, so a connected component with no cue has no entities.
        """
        component = find_connected_components(len(graph.text), graph.a, graph.b)
        labels = self.marginals(graph).argmax(axis=0) * np.isin(
            component, component[graph.is_cued]
        )
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[
            graph.b[(graph.kind == _CHAIN) & (labels[graph.a] == labels[graph.b])]
        ] = True
        entity_idx = np.flatnonzero(labels)
        for first, last in zip(
            entity_idx[~continues_span[entity_idx]],
            entity_idx[~continues_span[entity_idx + 1]],
        ):
            yield int(graph.text[first]), (
                ENTITY_KINDS[labels[first] - 1],
                int(graph.start[first]),
                int(graph.end[last]),
            )

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the variables' beliefs and, per edge, its endpoints' beliefs excluding that edge's own messages.

        The number of iterations is fixed, so a text's result does not depend on the other texts in its batch.
        """
        unary_scores = sum(
            self.unary.take(feature, axis=1) for feature in graph.features
        )
        potentials = np.exp(self.pairwise).take(graph.kind, axis=2)
        beliefs, to_a, to_b = unary_scores, 0.0, 0.0
        for _ in range(_N_SWEEPS):
            from_a = _softmax(beliefs.take(graph.a, 1) - to_a)
            from_b = _softmax(beliefs.take(graph.b, 1) - to_b)
            to_a = np.log(np.einsum("ije,je->ie", potentials, from_b))
            to_b = np.log(np.einsum("ije,ie->je", potentials, from_a))
            beliefs = (
                unary_scores
                + _sum_by(graph.a, to_a, len(graph.text))
                + _sum_by(graph.b, to_b, len(graph.text))
            )
        return _softmax(beliefs), from_a, from_b


def _is_digit(codes: np.ndarray) -> np.ndarray:
    return codes - np.uint32(ord("0")) < 10


def _tokenize(
    chars: Characters, folded: np.ndarray, numbers: Sequence[NumberSpan]
) -> Words:
    """Split texts into alphanumeric runs, keeping grouped digits and names such as O'Neill as single tokens."""
    in_word, codes = folded != 0, chars.codes
    after_digit = np.flatnonzero(_is_digit(folded[:-2])) + 1
    in_word[
        after_digit[
            np.isin(codes[after_digit], [*b" -"]) & _is_digit(folded[after_digit + 1])
        ]
    ] = True
    apostrophes = np.flatnonzero((codes == ord("'")) | (codes == ord("’")))
    in_word[
        apostrophes[
            in_word[apostrophes - 1]
            & in_word[apostrophes + 1]
            & (folded[apostrophes + 1] != codes[apostrophes + 1])
        ]
    ] = True
    for number in numbers:
        in_word[chars.offsets[number.text] :][number.start : number.end] = True
    return find_words(chars._replace(codes=folded), in_word)


def _classify_preceding_gaps(chars: Characters, words: Words) -> np.ndarray:
    """Classify the separator between each token and the previous one."""
    start = np.roll(words.ends, 1)
    first_char = chars.codes[start]
    length = words.starts - start

    def matches_gap(separators: str, max_length: int) -> np.ndarray:
        return np.isin(first_char, [*map(ord, separators)]) & (length <= max_length)

    is_colon = matches_gap(":,# ", 3) & np.isin(
        chars.codes[words.starts - 1], [*b":,# \t\n"]
    )
    return np.select(
        [matches_gap(" -", 1), matches_gap(".", 2), is_colon],
        [_JOINED, _FULL_STOP, _COLON],
        _APART,
    )


def _in_cued_phrase(is_cued: np.ndarray, chained: np.ndarray) -> np.ndarray:
    starts_phrase = np.ones(len(is_cued), bool)
    starts_phrase[chained + 1] = False
    phrase_ids = np.cumsum(starts_phrase) - 1
    return (np.bincount(phrase_ids, is_cued) > 0)[phrase_ids]


def _build_skip_edges(
    text_idx: np.ndarray,
    key: np.ndarray,
    is_cued: np.ndarray,
    chained: np.ndarray,
    is_candidate: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build edges between successive candidates of a key, and from its first mention in a cued phrase to all others."""
    is_cued = _in_cued_phrase(is_cued, chained)
    order = np.lexsort((key, text_idx))
    is_first = mark_run_starts(text_idx[order], key[order])
    group = np.cumsum(is_first) - 1
    candidates = order[is_candidate[order]]
    successors = np.flatnonzero(~mark_run_starts(text_idx[candidates], key[candidates]))
    anchor = order[argmax_per_group(group, is_cued[order])][group]
    has_anchor = is_cued[anchor] & (anchor != order)
    return [
        (candidates[successors - 1], candidates[successors]),
        (anchor[has_anchor], order[has_anchor]),
    ]


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def _sum_by(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(index, row, size) for row in rows])


def _compute_feature_totals(
    graph: Graph, beliefs: np.ndarray, joint: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unary = sum(
        _sum_by(feature, beliefs, _FEATURE_OFFSETS[-1]) for feature in graph.features
    )
    return unary, np.stack([_sum_by(graph.kind, rows, len(_EDGES)) for rows in joint])
