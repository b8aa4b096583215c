"""Detect the licences declared in each document and score how restrictive they are.

Texts are normalised to lowercase words, so line breaks, comment markers and punctuation inside a notice do not affect
matching. An Aho-Corasick automaton then finds all notice phrases and SPDX tags in a single pass. The text after a tag
is parsed as a licence expression, as are notices connected by "or", "and" or "with". All expressions in a document
are combined with AND. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from demarc.llm.licence_terms import (
    PRECEDENCE,
    RESERVED,
    UNKNOWN,
    LicencePolicy,
    family_of,
    restriction_score,
    to_postfix,
)
from demarc.llm.tables import read_documents
from demarc.llm.text import to_code_points, apply_text_udf

SPDX_TAGS = ("SPDX-License-Identifier", "SPDX-Licence-Identifier")

# Map notice phrases to licence families. The report counts the basic notices separately.
BASIC_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": RESERVED,
}
_COMMONS_TERMS = {
    "sa": "sharealike",
    "nd": "noderivatives",
    "nc": "noncommercial",
    "nc-sa": "noncommercial sharealike",
    "nc-nd": "noncommercial noderivatives",
}
NOTICES = {
    **BASIC_NOTICES,
    **{f"cc by {suffix}": f"cc-by-{suffix}" for suffix in _COMMONS_TERMS},
    **{
        f"creative commons attribution {words}": f"cc-by-{suffix}"
        for suffix, words in _COMMONS_TERMS.items()
    },
    **{
        f"{name} license": name
        for name in ("mit", "isc", "bsd", "zlib", "apache", "artistic")
    },
    **{
        f"{name}v{version}": name
        for name in ("gpl", "lgpl", "agpl")
        for version in (2, 3)
    },
    **{f"gnu {name}": name for name in ("gpl", "lgpl", "agpl")},
    "creative commons attribution": "cc-by",
    "cc0 1.0": "cc0",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "free and unencumbered software released into the public domain": "unlicense",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "bsd-style license": "bsd",
    "apache 2.0 license": "apache",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "common development and distribution license": "cddl",
    "open font license": "ofl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "european union public licence": "eupl",
    "open database license": "odbl",
    "server side public license": "sspl",
    "business source license": "busl",
    "classpath exception": "exception",
    "runtime library exception": "exception",
    "alle rechte vorbehalten": RESERVED,
    "tous droits réservés": RESERVED,
    "todos los derechos reservados": RESERVED,
}

# "All rights reserved" often precedes a licence grant, so it is ignored if a grant is within this many characters.
PREFACE_CHARACTERS = 200

_SCAN_SCHEMA = """n_words long, expression string, postfix array<string>,
    findings array<struct<kind:string,phrase:string,label:string,word:long,start:long,end:long>>"""
_SPACE = ord(" ")
_ASCII_FOLDED = np.array(
    [ord(chr(code).lower()) if chr(code).isalnum() else _SPACE for code in range(128)],
    np.uint32,
)
# Matches the words allowed between two notices in the same expression.
_CONNECTOR_PATTERN = re.compile(
    r" (?:(?:version|v?[0-9]+|only|licen[cs]e|or (?:any )?later) )*(?:and )?(?P<operator>or|and|with) "
    r"(?:(?:at your option|under|the|terms of|gnu|a) )*"
)
_TAG_SEPARATOR_PATTERN = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?)")


class Finding(NamedTuple):
    """A ``notice`` or a tag's ``identifier`` at word index ``word``. Offsets are in code points, end exclusive."""

    kind: str
    phrase: str
    label: str | None
    word: int
    start: int
    end: int


class _Hit(NamedTuple):
    """A finding with the offsets of its surrounding spaces in the normalised text."""

    finding: Finding
    before: int
    after: int


class _Statement(NamedTuple):
    start: int
    end: int
    tokens: list[str]


def scan_licences(
    docs: DataFrame,
    policy: LicencePolicy = LicencePolicy(),
    notices: Mapping[str, str] = NOTICES,
    output_col: str = "licence",
) -> DataFrame:
    """Add or replace the struct column ``output_col`` with the licence terms found anywhere in ``text``.

    - ``n_words``: the word count, where a word is a run of ASCII letters, digits and non-ASCII characters
    - ``findings``: every ``Finding`` in text order, including notices nested inside longer ones
    - ``expression`` and ``postfix``: the effective terms, expressed as licence families. The longest match wins for
      nested notices. A tag without a valid expression contributes all of its identifiers plus ``unknown``.
    - ``score`` and ``is_permitted``: the ``restriction_score`` under ``policy``, and whether the policy allows it

    Texts without licence terms, including null or empty ones, get no findings, an empty expression and score 0. Rows
    are processed independently, regardless of ids, duplicates and other columns. Empty input gives empty output.
    """
    patterns = {
        _normalise_phrase(phrase): ("notice", phrase, label)
        for phrase, label in notices.items()
    }
    patterns |= {_normalise_phrase(tag): ("tag", tag, None) for tag in SPDX_TAGS}
    if " " in patterns:
        raise ValueError("Every notice needs at least one word.")
    return_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    def build_scanner() -> Callable[[pa.Array], pa.Array]:
        automaton = ahocorasick.Automaton()
        for pattern, metadata in patterns.items():
            automaton.add_word(pattern, (pattern, metadata))
        automaton.make_automaton()
        return partial(_scan_texts, automaton=automaton, returns=return_type)

    licence = F.col(output_col)
    return (
        docs.withColumn(output_col, apply_text_udf(build_scanner, _SCAN_SCHEMA))
        .withColumn(
            output_col,
            licence.withField("score", restriction_score(licence["postfix"], policy)),
        )
        .withColumn(
            output_col,
            licence.withField("is_permitted", licence["score"] <= policy.permitted),
        )
    )


def drop_restricted(
    docs: DataFrame, policy: LicencePolicy = LicencePolicy()
) -> DataFrame:
    """Return the rows permitted by ``policy``, unchanged. Null texts and texts without licence terms are kept."""
    wrapped_df = docs.select(F.struct("*").alias("row"), "text")
    return (
        scan_licences(wrapped_df, policy).where("licence.is_permitted").select("row.*")
    )


def summarise_licences(scanned_df: DataFrame) -> DataFrame:
    """Summarise each ``scan_licences`` row with its ``BASIC_NOTICES`` positions, labels, expression and score."""

    def join_labels(findings: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(findings["label"])), ",")

    findings = F.col("licence.findings")
    basic_findings = F.filter(
        findings, lambda finding: finding["phrase"].isin(*BASIC_NOTICES)
    )
    return scanned_df.select(
        "doc_id",
        "licence.n_words",
        F.size(basic_findings).cast("long").alias("n_base"),
        F.array_min(basic_findings["word"]).alias("first_word"),
        F.array_max(basic_findings["word"]).alias("last_word"),
        join_labels(basic_findings).alias("base_labels"),
        join_labels(findings).alias("labels"),
        "licence.score",
        "licence.expression",
        "licence.is_permitted",
    )


def licence_report(
    spark: SparkSession, data_dir: str, policy: LicencePolicy = LicencePolicy()
) -> DataFrame:
    """Report the licence terms and restriction score of each document."""
    return summarise_licences(scan_licences(read_documents(spark, data_dir), policy))


def _normalise_words(codes: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the lowercased words surrounded by single spaces, and their start and end offsets in ``codes``."""
    folded = np.where(
        codes < len(_ASCII_FOLDED), _ASCII_FOLDED.take(codes, mode="clip"), codes
    )
    keep_mask = folded != _SPACE
    starts, ends = np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
    keep_mask[ends] = True
    return " " + folded[keep_mask].tobytes().decode("utf-32-le"), starts, ends


def _normalise_phrase(phrase: str) -> str:
    return _normalise_words(to_code_points(pa.array([phrase])).codes)[0]


def _scan_texts(
    texts: pa.Array, automaton: ahocorasick.Automaton, returns: pa.DataType
) -> pa.Array:
    chars = to_code_points(texts)
    normalised, starts, ends = _normalise_words(chars.codes)
    space_offsets = np.cumsum(ends - starts + 1)
    word_offsets = np.searchsorted(starts, chars.offsets)
    hits_by_row = defaultdict(list)
    for after, (pattern, metadata) in automaton.iter(normalised):
        last_word = space_offsets.searchsorted(after)
        first_word = last_word + 2 - pattern.count(" ")
        row = word_offsets.searchsorted(last_word, "right") - 1
        if first_word >= word_offsets[row]:
            location = (
                first_word - word_offsets[row],
                starts[first_word] - chars.offsets[row],
                ends[last_word] - chars.offsets[row],
            )
            hits_by_row[row].append(
                _Hit(
                    Finding(*metadata, *map(int, location)),
                    after + 1 - len(pattern),
                    after,
                )
            )

    scans = [(n_words, "", [], []) for n_words in np.diff(word_offsets).tolist()]
    for row, hits in hits_by_row.items():
        hits.sort(key=lambda hit: (hit.before, -hit.after))
        statements, findings = _parse_statements(texts[row].as_py(), normalised, hits)
        scans[row] = (scans[row][0], *_build_conjunction(statements), findings)
    return pa.array(scans, returns)


def _parse_statements(
    text: str, normalised: str, hits: list[_Hit]
) -> tuple[list[_Statement], list[Finding]]:
    statements = []
    findings = [hit.finding for hit in hits if hit.finding.label]
    prev_notice_end = None
    next_tag_starts = iter(
        [hit.finding.start for hit in hits if not hit.finding.label][1:]
    )
    for finding, before, after in hits:
        if not finding.label:
            tokens = list(
                _iter_tag_tokens(text, finding, next(next_tag_starts, len(text)))
            )
            findings += [token for token in tokens if token.kind == "identifier"]
            statements.append(
                _Statement(
                    finding.start,
                    [finding, *tokens][-1].end,
                    [token.label for token in tokens],
                )
            )
            prev_notice_end = None
        elif not statements or finding.end > statements[-1].end:
            if prev_notice_end and (
                connector := _CONNECTOR_PATTERN.fullmatch(
                    normalised, prev_notice_end, before + 1
                )
            ):
                statements[-1].tokens.extend(
                    [connector["operator"].upper(), finding.label]
                )
                statements[-1] = statements[-1]._replace(end=finding.end)
            else:
                statements.append(
                    _Statement(finding.start, finding.end, [finding.label])
                )
            prev_notice_end = after
    return statements, sorted(findings, key=lambda f: (f.start, -f.end))


def _iter_tag_tokens(text: str, tag: Finding, limit: int) -> Iterator[Finding]:
    """Yield the tokens after a tag, stopping at a line end, an invalid character or a non-operator after an operand."""
    position = _TAG_SEPARATOR_PATTERN.match(text, tag.end).end()
    after_operand = False
    while token := _TOKEN_PATTERN.match(text, position, limit):
        word, position = token[1].upper(), token.end()
        if after_operand and word not in (*PRECEDENCE, ")"):
            return
        after_operand = word not in (*PRECEDENCE, "(")
        kind, label = (
            ("identifier", family_of(word.lower()))
            if after_operand and word != ")"
            else ("syntax", word)
        )
        yield Finding(kind, token[1], label, tag.word, *token.span(1))


def _build_conjunction(statements: list[_Statement]) -> tuple[str, list[str]]:
    """Combine the distinct statements with ``AND``, returning the expression string and its postfix tokens."""
    terms = {}
    for i, (start, end, tokens) in enumerate(statements):
        grants = (
            other
            for other in statements[max(i - 1, 0) : i + 2]
            if RESERVED not in other.tokens
        )
        if tokens == [RESERVED] and any(
            max(g.start - end, start - g.end) <= PREFACE_CHARACTERS for g in grants
        ):
            continue
        if postfix := to_postfix(tokens):
            terms[" ".join(tokens).replace("( ", "(").replace(" )", ")")] = postfix
        else:
            terms |= {
                token: [token]
                for token in [*tokens, UNKNOWN]
                if token not in (*PRECEDENCE, "(", ")")
            }
    infix_terms = (
        f"({text})" if postfix[-1] == "OR" and len(terms) > 1 else text
        for text, postfix in terms.items()
    )
    postfix_tokens = (
        token
        for i, postfix in enumerate(terms.values())
        for token in postfix + ["AND"] * (i > 0)
    )
    return " AND ".join(infix_terms), list(postfix_tokens)
