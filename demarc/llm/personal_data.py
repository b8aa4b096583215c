"""Detect personal data (PII) with validated regex matches and a skip-chain CRF for free-form entities.

Both run per document, so texts are never shuffled. A preliminary pass collects word usage statistics.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarc.llm.entity_examples import generate_annotated_examples
from demarc.llm.skip_chain import (
    ENTITY_KINDS,
    GraphBuilder,
    NumberSpan,
    SkipChain,
    Span,
)
from demarc.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, Rule, build_span_report
from demarc.llm.tables import read_documents
from demarc.llm.text import apply_text_udf, sanitised_text
from demarc.llm.word_usage import compute_word_usage

_NUMBER_PATTERN = re.compile(r"[0-9](?:(?!\.\x20)[\x20().-]*+[0-9])*+")


def _is_ipv4_address(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card_number(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


# Map each rule to its validator. Invalid matches are dropped without retrying their substrings.
PATTERNS: dict[Rule, Callable[[str], bool]] = {
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        skip=r"[A-Za-z0-9._%+-]+",
    ): bool,
    Rule(
        "ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", skip=r"[0-9]+"
    ): _is_ipv4_address,
    Rule("card", r"[0-9]([\x20-]?[0-9])+"): _is_card_number,
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]"): _is_phone_number,
}


def fit_entity_model(annotated_df: DataFrame, max_chars: int = 5_000_000) -> SkipChain:
    """Fit the CRF on ``text`` and ``spans``, using a hash sample of whole texts totalling about ``max_chars``."""
    training_df = annotated_df.select(
        sanitised_text().alias("text"),
        F.filter("spans", lambda span: span["kind"].isin(*ENTITY_KINDS)),
    )
    n_chars = training_df.agg(F.sum(F.length("text"))).first()[0] or 1
    sample_df = training_df.where(
        F.pmod(F.xxhash64("text"), F.lit(n_chars)) < max_chars
    ).distinct()
    return SkipChain.fit(
        sorted(
            (text, [*map(tuple, spans or [])]) for text, spans in sample_df.collect()
        )
    )


def find_personal_data(
    docs: DataFrame,
    model: SkipChain | None = None,
    output_col: str = "spans",
    usage: pd.Series | None = None,
) -> DataFrame:
    """Add or replace ``output_col`` with the ``kind``, ``start`` and ``end`` of every PII span in ``text``.

    All valid regex matches are kept, even if different kinds overlap. ``model`` (trained on templates by default) adds
    names and identifiers that overlap no regex match. It uses ``usage``, by default ``compute_word_usage(docs)``, to
    distinguish names from ordinary words. Null or empty texts have no spans. Ids and other columns are ignored,
    duplicate rows get the same spans, and empty input gives empty output.
    """
    model = model or SkipChain.fit(generate_annotated_examples())
    usage_broadcast = docs.sparkSession.sparkContext.broadcast(
        compute_word_usage(docs) if usage is None else usage
    )

    def build_detector() -> Callable[[pa.Array], pa.Array]:
        builder = GraphBuilder(usage_broadcast.value)

        def detect_spans(texts: pa.Array) -> pa.Array:
            matched, entities = ([[] for _ in range(len(texts))] for _ in range(2))
            for rule, is_valid in PATTERNS.items():
                for row, match in rule.matches(texts):
                    if is_valid(match[0]):
                        matched[row].append((rule.kind, *match.span()))
            for row, span in model.spans(
                builder.build(texts, [*_find_repeated_numbers(texts, matched)])
            ):
                entities[row].append(span)
            return pa.array(map(_merge_spans, matched, entities), ARROW_SPANS_TYPE)

        return detect_spans

    return docs.withColumn(output_col, apply_text_udf(build_detector, SPANS_TYPE))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    return build_span_report(
        find_personal_data(read_documents(spark, data_dir)),
        [rule.kind for rule in PATTERNS],
        ENTITY_KINDS,
    )


def _find_repeated_numbers(
    texts: pa.Array, matched: list[list[Span]]
) -> Iterator[NumberSpan]:
    """Yield all mentions of phone and card numbers whose digits also appear in a format that no pattern matched."""
    for row, spans in enumerate(matched):
        if matched_bounds := {
            (start + (kind == "phone"), end)
            for kind, start, end in spans
            if kind in ("phone", "card")
        }:
            text = texts[row].as_py()
            mentions = sorted(
                matched_bounds
                | {match.span() for match in _NUMBER_PATTERN.finditer(text)}
            )
            numbers = [
                NumberSpan(
                    row,
                    *bounds,
                    re.sub("[^0-9]", "", text[slice(*bounds)]),
                    bounds in matched_bounds,
                )
                for bounds in mentions
            ]
            variants = {(number.digits, number.is_matched) for number in numbers}
            yield from (
                number
                for number in numbers
                if (number.digits, not number.is_matched) in variants
            )


def _merge_spans(matched: list[Span], entities: list[Span]) -> list[Span]:
    matched = sorted(matched, key=lambda span: span[1])
    starts = [span[1] for span in matched]
    max_ends = [*accumulate((span[2] for span in matched), max, initial=0)]
    non_overlapping = [
        (kind, start, end)
        for kind, start, end in entities
        if max_ends[bisect_left(starts, end)] <= start
    ]
    return sorted(matched + non_overlapping, key=lambda span: span[1])
