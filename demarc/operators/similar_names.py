"""Fuzzy join on names within an edit distance of two, using blocking keys to avoid comparing all pairs.

Each name is split into six segments. Two edits change at most two segments and shift the rest by a known offset, so
names are indexed by every combination of two omitted segments, and looked up by every combination and possible shift.
This finds every match with a fixed number of keys per name, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarc.operators.joins import lookup_join

MAX_EDITS = 2
_SEGMENTS = 6

# ASCII transliterations of German umlauts and the sharp s.
_TRANSLITERATIONS = str.maketrans({"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"})


def normalize_name(name_column: str) -> Column:
    """Normalize a name to lowercase Unicode NFC, trim surrounding spaces and transliterate umlauts."""

    def convert(names: pd.Series) -> pd.Series:
        return (
            names.astype("string")
            .str.normalize("NFC")
            .str.lower()
            .str.strip(" ")
            .str.translate(_TRANSLITERATIONS)
        )

    return F.pandas_udf(convert, "string")(name_column)


def fuzzy_match_names(
    names: DataFrame, known_names: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the distinct ``on``, ``name``, ``known_name`` and ``edit_distance`` for all pairs within ``MAX_EDITS``.

    Both inputs must have the join keys ``on``. ``names`` also needs ``name``, and ``known_names`` needs ``known_name``.
    """
    offsets = range(-MAX_EDITS, MAX_EDITS + 1)
    shifts = [
        (middle, end)
        for middle in offsets
        for end in offsets
        if abs(middle) + abs(end - middle) <= MAX_EDITS
    ]
    candidates = lookup_join(
        _with_blocking_keys(names, on, "name", shifts),
        _with_blocking_keys(known_names, on, "known_name", [(0, 0)]),
        [*on, "key"],
        "inner",
    )
    scored = candidates.drop("key").withColumn(
        "edit_distance", F.levenshtein("name", "known_name").cast("bigint")
    )
    return scored.where(f"edit_distance <= {MAX_EDITS}").distinct()


def _with_blocking_keys(
    rows: DataFrame, on: Sequence[str], name_column: str, shifts: list[tuple[int, int]]
) -> DataFrame:
    """Explode each distinct name into its blocking keys for every (middle, end) offset pair in ``shifts``."""
    variant_structs = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'middle', {middle}, 'tail', {end})"
        for i, j in combinations(range(_SEGMENTS), 2)
        for middle, end in shifts
    )
    target_length = f"(length({name_column}) - tail)"

    def segment_start(segment: str) -> str:
        return f"int({target_length} * ({segment}) div {_SEGMENTS})"

    substrings = (
        f"left({name_column}, {segment_start('i')})",
        f"substring({name_column}, {segment_start('i + 1')} + middle + 1, {segment_start('j')} - {segment_start('i + 1')})",
        f"right({name_column}, {target_length} - {segment_start('j + 1')})",
    )
    variants = (
        rows.select(*on, name_column)
        .dropna(subset=name_column)
        .distinct()
        .selectExpr("*", f"inline(array({variant_structs}))")
    )
    return variants.selectExpr(
        *on,
        name_column,
        f"xxhash64({target_length}, i, j, {', '.join(substrings)}) AS key",
    )
